"""License statements in texts, found with ordered signature rules.

Texts are read as words: A-Z lowered, then runs of digits, letters and characters beyond
ASCII. Every rule belongs to a trigger word ("mit", "apache", "general"); only texts that
mention licensing or terms of use ("released under") are searched, as no rule fits any
other, and only the rules of a trigger that occurs are tried, on the few words around it. Rules are tried in order and the first that fits wins
the trigger. A detection that lies inside a stronger one is dropped, so "GNU Lesser General
Public License" is reported as LGPL and not as GPL too.

Everything is built from Spark's own functions on one scan without a shuffle; the work for
a text is in proportion to its length and independent of all other texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]++"

# Words that offer something under the terms named next.
OFFER = (r"(licensed|released|distributed|published|available|provided|covered|redistributed|used)"
         r"( by us| to you)? (under|by|with)")
# Every text that a rule or phrase fits contains this.
MENTION = r"(?i)licen[sc]|spdx|" + OFFER.replace(" ", BETWEEN)

# Words on either side of a trigger that a rule may look at.
CONTEXT = 14

# Phrases that are always reported under these labels, wherever they stand.
PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"],
           "gpl": ["general", "public", "license"]}

# label; trigger word; pattern of the words before it; pattern of the words after it.
SIGNATURES = """
0bsd; 0bsd; ;
afl-3.0; academic; ; free( licen[sc]e)?( version)?( v?3( 0)?)?
afl-3.0; afl; ; 3 0
agpl-3.0; affero; (gnu )?; general public( licen[sc]e)?( version)?( v?3( 0)?)?
agpl-3.0; agpl; (gnu )?; ( v?3( 0)?)?( only| or later)?
apache-1.1; apache; ; ( software)?( licen[sc]e)?( version)? v?1 1
apache-2.0; apache; (asl )?; ( software)?( licen[sc]e)?( version)? v?2( 0)?
apache; apache; ; ( software)?
apsl-2.0; apple; ; public source( licen[sc]e)?( version)?( 2 0)?
artistic-1.0; artistic; ; ( licen[sc]e)?( version)? 1 0
artistic-2.0; artistic; (the )?; ( licen[sc]e)?( version)?( 2( 0)?)?
beerware; beerware; ;
beerware; beer; ; ware
blueoak-1.0.0; oak; blue ; ( model)?( licen[sc]e)?( 1 0 0)?
bsd-2-clause; bsd; (simplified |freebsd |2 clause |two clause ); ( style)?
bsd-2-clause; bsd; ; ( 2 clause| two clause| simplified)
bsd-3-clause; bsd; (new |modified |revised |3 clause |three clause ); ( style)?
bsd-3-clause; bsd; ; ( 3 clause| three clause| new)
bsd-4-clause; bsd; (original |old |4 clause |four clause ); ( style)?
bsd; bsd; ; ( style| type)?
bsl-1.0; boost; ; ( software)?( licen[sc]e)?( version)?( 1 0)?
bsl-1.0; bsl; ; 1 0
busl-1.1; business; ; source( licen[sc]e)?( version)?( 1 1)?
busl-1.1; busl; ; ( 1 1)?
cc0-1.0; cc0; (cc )?; ( 1 0)?( universal)?
cc-by-4.0; by; cc ; ( 4 0)?( international)?
cc-by-sa-4.0; sa; cc by ; ( 4 0)?( international)?
cc-by-nc-4.0; nc; cc by ; ( 4 0)?( international)?
cc-by-nc-sa-4.0; sa; cc by nc ; ( 4 0)?( international)?
cc-by-nc-nd-4.0; nd; cc by nc ; ( 4 0)?( international)?
cc-by-nd-4.0; nd; cc by ; ( 4 0)?( international)?
cc-by-nc-4.0; noncommercial; (creative commons )?attribution (non )?; ( 4 0)?( international)?
cc-by-sa-4.0; sharealike; (creative commons )?attribution ; ( 4 0)?( international)?
cc-by-4.0; attribution; creative commons ; ( 4 0)?( international)?
cc; commons; creative ;
cddl-1.0; cddl; ; ( v?1( 0)?)?
cddl-1.0; common; ; development and distribution
cecill-2.1; cecill; ; ( v?2( 1)?)?
cpal-1.0; cpal; ; ( 1 0)?
ecl-2.0; educational; ; community( licen[sc]e)?( version)?( 2 0)?
epl-2.0; eclipse; ; public( licen[sc]e)?( version)?( v?2( 0)?)?
epl-2.0; epl; ; ( v?2( 0)?)?
eupl-1.2; eupl; ; ( v?1 2)?
eupl-1.2; european; ; union public( licen[sc]e)?( version)?( 1 2)?
gfdl-1.3; documentation; (gnu )?free ; ( licen[sc]e)?( version)?( 1 3)?
gfdl-1.3; gfdl; (gnu )?; ( 1 3)?
gpl-2.0; general; (gnu )?; public( licen[sc]e)?( version)? v?2( 0)?( only| or later)?
gpl-3.0; general; (gnu )?; public( licen[sc]e)?( version)? v?3( 0)?( only| or later)?
gpl-2.0; gpl; (gnu )?; ( version)? v?2( 0)?( only| or later)?
gpl-3.0; gpl; (gnu )?; ( version)? v?3( 0)?( only| or later)?
gpl-2.0; gplv2; (gnu )?;
gpl-3.0; gplv3; (gnu )?;
gpl; general; (gnu )?; public
gpl; gpl; (gnu )?;
hpnd; permission; historical ; notice and disclaimer
isc; isc; ;
json; json; (the )?;
lgpl-2.1; lesser; (gnu )?; general public( licen[sc]e)?( version)? v?2( 1)?
lgpl-3.0; lesser; (gnu )?; general public( licen[sc]e)?( version)?( v?3( 0)?)?
lgpl-2.0; library; (gnu )?; general public( licen[sc]e)?( version)?( v?2( 0)?)?
lgpl-2.1; lgpl; (gnu )?; ( version)? v?2 1
lgpl-3.0; lgpl; (gnu )?; ( version)?( v?3( 0)?)?
lppl-1.3c; latex; ; project public( licen[sc]e)?( version)?( 1 3c?)?
mit-0; mit; ; ( 0| no attribution)
mit; mit; (the )?; ( x11| expat)?
mit; expat; ;
mit; x11; ;
mpl-1.1; mozilla; ; public( licen[sc]e)?( version)? v?1 1
mpl-2.0; mozilla; ; public( licen[sc]e)?( version)?( v?2( 0)?)?
mpl-2.0; mpl; ; ( version)?( v?2( 0)?)?
ms-pl; microsoft; ; public
ms-rl; microsoft; ; reciprocal
mulan-2.0; mulan; ; ( psl| permissive software)( licen[sc]e)?( v?2)?
ncsa; ncsa; (university of illinois )?; ( open source)?
odbl-1.0; odbl; ; ( v?1 0)?
odbl-1.0; database; open (data commons open )?; ( licen[sc]e)?( v?1 0)?
ofl-1.1; ofl; (sil )?; ( 1 1)?
ofl-1.1; font; (sil )?open ; ( licen[sc]e)?( version)?( 1 1)?
openssl; openssl; ;
osl-3.0; osl; ; 3 0
php-3.01; php; ; ( licen[sc]e)?( version)?( 3 01)?
postgresql; postgresql; ;
psf-2.0; python; ; ( software foundation)?
ruby; ruby; ;
sspl-1.0; sspl; ; ( v?1)?
sspl-1.0; server; ; side public( licen[sc]e)?( version)?( v?1)?
unlicense; unlicense; (the )?;
upl-1.0; universal; ; permissive
vim; vim; ;
w3c; w3c; ; ( software)?( notice and)?
wtfpl; wtfpl; (the )?; ( version 2)?
zlib; zlib; ; ( libpng)?
zpl-2.1; zope; ; public( licen[sc]e)?( version)?( 2 1)?
"""

# Forms of a statement, strongest first: score, words before the name, words after it.
FORMS = [
    (1.0, r"spdx license identifier ", ""),
    (0.95, OFFER + r"( the)?( terms of)?( the)? ", "( licen[sc]e)?"),
    (0.9, "", " licen[sc]e"),
    (0.7, r"licen[sc]e (is |as )?(the )?", ""),
]
PHRASE_SCORE = 0.8


def signature_rules() -> list[tuple[str, str, str, str, float]]:
    """(trigger, pattern that ends before it, pattern that starts at it, label, score) of
    every rule, in the order in which they are tried."""
    rules = []
    for score, opening, closing in FORMS:
        for line in SIGNATURES.strip().splitlines():
            label, trigger, before, after = (part.strip(" ") for part in line.split(";"))
            before = before if not before or before.endswith((" ", "?", ")")) else before + " "
            after = after if not after or after.startswith("(") else " " + after
            rules.append((trigger, f" {opening}{before}$", f"^{trigger}{after}{closing} ", label, score))
    return rules


def _rules_by_trigger() -> Column:
    by: dict[str, list[Column]] = {}
    for trigger, before, after, label, score in signature_rules():
        by.setdefault(trigger, []).append(F.struct(
            F.lit(before).alias("before"), F.lit(after).alias("after"),
            F.lit(label).alias("label"), F.lit(score).alias("score")))
    return F.create_map(*[x for trigger, rules in by.items() for x in (F.lit(trigger), F.array(*rules))])


def _n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(words: Column, label: str, phrase: list[str]) -> Column:
    """Places where the words of ``phrase`` stand one after the other, with its label."""
    def at(word: Column, i: Column) -> Column:
        fits = word == phrase[0]
        for k, other in enumerate(phrase[1:], 1):
            fits = fits & (F.get(words, i + k) == other)
        return F.when(fits, i)
    places = F.filter(F.transform(words, at), lambda i: i.isNotNull())
    return F.transform(places, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))


def _detections(words: Column, triggers: Column, rules: Column) -> Column:
    """For each trigger place the first rule that fits: start, end (exclusive), label, score."""
    def around(i: Column) -> Column:
        left = F.array_join(F.slice(words, F.greatest(i - CONTEXT, F.lit(0)) + 1,
                                    F.least(i, F.lit(CONTEXT))), " ")
        right = F.array_join(F.slice(words, i + 1, CONTEXT), " ")
        return F.struct(i.alias("i"), F.concat(F.lit(" "), left, F.when(i > 0, " ").otherwise("")).alias("left"),
                        F.concat(right, F.lit(" ")).alias("right"), F.get(words, i).alias("word"))

    def first_fit(x: Column) -> Column:
        rule = F.get(F.filter(F.element_at(rules, x["word"]), lambda r:
                              F.regexp_like(x["right"], r["after"]) & F.regexp_like(x["left"], r["before"])), F.lit(0))
        return F.struct(x.alias("x"), rule.alias("rule"))

    def span(y: Column) -> Column:
        x, rule = y["x"], y["rule"]
        return F.struct(
            (x["i"] + 1 - _n_spaces(F.regexp_substr(x["left"], rule["before"]))).alias("start"),
            (x["i"] + _n_spaces(F.regexp_substr(x["right"], rule["after"]))).alias("end"),
            rule["label"].alias("label"), rule["score"].alias("score"))

    found = F.transform(F.transform(triggers, around), first_fit)
    return F.transform(F.filter(found, lambda y: y["rule"].isNotNull()), span)


def _keep_outermost(found: Column) -> Column:
    """Drop what lies inside a longer detection, or inside an equal span of a higher score.

    There is one detection for each trigger word and none spans more than twice CONTEXT
    words, so one that contains another is at most that many entries away.
    """
    near = 2 * CONTEXT

    def kept(d: Column, k: Column) -> Column:
        around = F.slice(found, F.greatest(k - near, F.lit(0)) + 1, F.lit(2 * near + 1))
        longer = lambda e: (e["end"] - e["start"] > d["end"] - d["start"]) | (
            (e["end"] == d["end"]) & (e["start"] == d["start"]) & (e["score"] > d["score"]))
        return ~F.exists(around, lambda e: (e["start"] <= d["start"]) & (e["end"] >= d["end"]) & longer(e))

    return F.filter(found, kept)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add to every row of ``docs`` what its text says about licenses.

    New columns: ``n_words``; ``phrases``, the places of the fixed phrases (start,
    label); ``detections``, the spans found by the rules (start, end, label, score).
    Places count words from 0. A null or empty text has no words and empty arrays. Rows
    are independent, so repeated rows get equal results. Columns of ``docs`` with these
    names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    mentions = F.regexp_like(body, F.lit(MENTION))
    lowered = F.when(mentions, F.translate(body, UPPER, LOWER)).otherwise(body)
    rules = _rules_by_trigger()
    triggers = sorted({r[0] for r in signature_rules()})
    place = lambda w, i: F.when(w.isin(triggers), i)
    words = docs.withColumn("_mentions", mentions).withColumn(
        "_words", F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)))
    all_words = F.col("_words")
    words = words.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_words", F.when(F.col("_mentions"), all_words).otherwise(F.array().cast("array<string>")))
    phrases = F.array_sort(F.concat(*[
        _phrase_places(all_words, label, phrase) for label, phrase in PHRASES.items()]))
    places = F.filter(F.transform(all_words, place), lambda i: i.isNotNull())
    return (words.withColumn("phrases", phrases)
            .withColumn("detections", _detections(all_words, places, rules))
            .withColumn("detections", _keep_outermost(F.col("detections")))
            .drop("_mentions", "_words"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases, labels and a confidence for every document."""
    found = scan_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places, labels = F.col("phrases.start"), F.col("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.col("detections.label"))).alias("labels"),
        F.greatest(F.coalesce(F.array_max("detections.score"), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, PHRASE_SCORE).otherwise(0.0)).alias("score"),
        "detections")
