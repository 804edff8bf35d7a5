"""Secrets in texts: known forms, and strings too random to be writing.

Known forms are assignments to names such as ``password``, cloud access keys and long
hexadecimal runs. Beyond those, every unbroken run of letters, digits and ``+/_-`` that
holds a letter is put to a battery of randomness tests. (Runs without any letter are
numbers, dates and rules; no test tells a random number from another.) Its encoding is inferred from its characters; then a
chi-squared test asks whether the alphabet is used evenly, a runs test whether its upper
and lower half alternate as chance has them, and a serial test whether neighbours are
unrelated. Names made of words often have no digit, so runs without one are also asked
whether they prefer the letters that are common in writing. Writing fails these tests, keys pass. Since a text may hold many candidates,
the failures are decided together by the Benjamini-Hochberg rule, which bounds the
expected share of real keys among the strings dismissed as writing. A candidate's part of
that allowance is in proportion to its length, as longer strings tell more.

Only Spark's own functions are used, on one scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

# Known forms: kind, pattern, a cheaper pattern that every text with a match contains, the
# group whose length counts, and its least length.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = [
    ("assign", ASSIGNMENT, r"(?i)(?:passw(?:or)?d|secret|token|api_?key)[\"']?\x20*[:=]", 2, 8),
    ("access", r"()AKIA[A-Z0-9]+", "AKIA", 0, 16),
    ("hex", r"()[0-9a-f]{32,}", r"[0-9a-f]{32}", 0, 32),
]
KINDS = ["assign", "access", "hex", "random"]

RUN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest: pattern of the whole string, its alphabet in order.
ENCODINGS = [
    (r"^[a-z]+$", LOWER),
    (r"^[A-Z]+$", LOWER.upper()),
    (r"^[A-Za-z]+$", LOWER.upper() + LOWER),
    (r"^[A-Za-z+/_-]+$", LOWER.upper() + LOWER + "+/_-"),
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", LOWER.upper() + "234567"),
    (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Z]+$", DIGITS + LOWER.upper()),
    (r"^[0-9A-Za-z]+$", LOWER.upper() + LOWER + DIGITS),
    (r"^", LOWER.upper() + LOWER + DIGITS + "+/_-"),
]
# Letters from the rarest in writing to the most common.
BY_USE = "zqxjkvbpygfwmucldrhsnioate"
FALSE_DISMISSALS = 0.05


SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in characters from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.length(value).alias("n"), value.alias("value")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["n"]).alias("end"), x["value"].alias("value"))
        return F.struct((start + x["n"]).alias("at"), F.array_append(state["spans"], span).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                       lambda state: state["spans"])


def _as_spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"))).cast(SPANS)


def _known(text: Column, kind: str, pattern: str, sign: str, group: int, least: int) -> Column:
    """Spans of one known form whose value is long enough."""
    found = F.filter(_matches(text, pattern),
                     lambda m: F.length(F.regexp_extract(m["value"], pattern, group)) >= least)
    return F.when(F.regexp_like(text, F.lit(sign)), _as_spans(found, kind)).otherwise(F.array().cast(SPANS))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _with_alphabet(m: Column) -> Column:
    body = F.regexp_replace(m["value"], "=+$", "")
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.regexp_like(body, F.lit(pattern)), F.lit(letters)).otherwise(alphabet)
    return F.struct(m["start"].alias("start"), m["end"].alias("end"), body.alias("body"),
                    alphabet.alias("alphabet"), F.length(body).cast("double").alias("n"),
                    F.length(alphabet).cast("double").alias("k"))


def _with_sums(m: Column) -> Column:
    """Squared character counts; changes between the alphabet's halves and products of
    neighbours, both over the string's character codes centred on their mean; for strings
    without digits how far their letters are above the middle of BY_USE, in deviations."""
    count = lambda c: m["n"] - F.length(F.replace(m["body"], c, F.lit("")))
    squares = F.aggregate(F.split(m["alphabet"], ""), F.lit(0.0),
                          lambda total, c: total + count(c) * count(c))
    codes = F.transform(F.split(m["body"], ""),
                        lambda c: F.position(c, m["alphabet"]) - (m["k"] + 1) / 2)

    def step(state: Column, x: Column) -> Column:
        turned = F.when(state["last"] * x < 0, 1.0).otherwise(0.0)
        return F.struct(x.alias("last"), (state["turns"] + turned).alias("turns"),
                        (state["products"] + state["last"] * x).alias("products"))

    letters = F.regexp_replace(F.lower(m["body"]), "[^a-z]", "")
    middle, spread = (len(BY_USE) + 1) / 2, ((len(BY_USE) ** 2 - 1) / 12) ** 0.5
    use = F.aggregate(F.split(letters, ""), F.lit(0.0), lambda total, c: total + F.position(c, F.lit(BY_USE)) - middle)
    wordy = F.when(~F.contains(m["alphabet"], F.lit("0")), use / (spread * F.sqrt(F.length(letters))))
    zero = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("products"))
    return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["n"].alias("n"), m["k"].alias("k"),
                    squares.alias("squares"), F.aggregate(codes, zero, step).alias("order"), wordy.alias("wordy"))


def _with_p(m: Column) -> Column:
    """The chance that a random string looks at least as uneven, over all its tests, for
    each share of the allowance that the string's length gives it."""
    n, k, free = m["n"], m["k"], m["k"] - 1
    chi = k / n * m["squares"] - n
    uneven = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    runs = F.abs(m["order"]["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.abs(m["order"]["products"]) / ((k * k - 1) / 12 * F.sqrt(n - 1))
    tests = F.when(m["wordy"].isNull(), 3).otherwise(4)
    # The least of the tests that were made: least() passes over null.
    p = tests * F.least(_upper_tail(uneven), 2 * _upper_tail(runs), 2 * _upper_tail(serial), _upper_tail(m["wordy"]))
    return F.struct(m["start"].alias("start"), m["end"].alias("end"), n.alias("n"), p.alias("p"))


def _random_runs(tested: Column) -> Column:
    """The runs that the tests, taken together, do not dismiss as writing."""
    mean = F.aggregate(tested, F.lit(0.0), lambda total, m: total + m["n"]) / F.size(tested)
    share = lambda m: m["p"] * mean / m["n"]
    ordered = F.array_sort(F.transform(tested, share))
    passed = F.transform(ordered, lambda p, i: F.when(
        p <= (i + 1) * FALSE_DISMISSALS / F.size(tested), p).otherwise(-1.0))
    line = F.array_max(passed)
    judged = F.transform(tested, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                    share(m).alias("share")))
    return F.struct(judged.alias("runs"), line.alias("line"))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: spans (start, kind, end) in characters from 0, sorted.

    ``kind`` is a place in KINDS. Known forms are always reported; "random" spans may
    overlap them. A null or empty text has none. Each row is judged by itself, so equal
    texts get equal spans. A column of ``docs`` named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lettered = lambda m: F.regexp_like(m["value"], F.lit("[A-Za-z]"))
    runs = F.when(F.regexp_like(body, F.lit(RUN)), F.filter(_matches(body, RUN), lettered))
    scanned = docs.withColumn("_runs", runs)
    for step in (_with_alphabet, _with_sums, _with_p):
        scanned = scanned.withColumn("_runs", F.transform("_runs", step))
    scanned = scanned.withColumn("_runs", F.when(F.size("_runs") > 0, _random_runs(F.col("_runs"))))
    random = F.filter(F.col("_runs.runs"), lambda m: m["share"] > F.col("_runs.line"))
    found = [_known(body, *form) for form in FORMS]
    found.append(F.coalesce(_as_spans(random, "random"), F.array().cast(SPANS)))
    return scanned.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_runs")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones by a single mask.

    Rows and columns stay as they are; null stays null.
    """
    def merge(state: Column, span: Column) -> Column:
        last = F.get(state, F.size(state) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        return F.when((F.size(state) > 0) & (span["start"] < last["end"]),
                      F.array_append(F.slice(state, F.lit(1), F.size(state) - 1), joined)
                      ).otherwise(F.array_append(state, own))

    found = scan_secrets(docs.withColumn("_text", F.col(text)), "_text")
    merged = found.withColumn("_spans", F.aggregate(
        "secrets", F.array().cast("array<struct<start:int,end:int>>"), merge))
    spans = F.col("_spans")
    before = lambda span, i: F.substring(F.col("_text"), F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0) + 1,
                                         span["start"] - F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0))
    pieces = F.transform(spans, lambda span, i: F.concat(before(span, i), F.lit(mask)))
    rest = F.substring(F.col("_text"), F.element_at(spans, -1)["end"] + 1, F.length("_text"))
    masked = F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(F.col("_text"))
    return merged.withColumn(text, masked).select(*docs.columns)


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets of every document."""
    found = scan_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
