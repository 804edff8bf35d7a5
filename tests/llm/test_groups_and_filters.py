"""Fingerprint groups, vector clusters and the filter audit against plain Python."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
import xxhash

from meterline.llm import clusters, filter_audit, fingerprints
from tests.helpers import write_table

WORD = r"[^\x20\x09-\x0D]+"


# ---------------------------------------------------------------- fingerprints


def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Smallest id reachable from each (id, fingerprint) through differences of four bits or fewer."""
    group, changed = [key for key, _ in prints], True
    while changed:
        changed = False
        for i, j in itertools.combinations(range(len(prints)), 2):
            if group[i] != group[j] and (prints[i][1] ^ prints[j][1]).bit_count() <= 4:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return group


def test_fingerprint_groups_match_brute_force(spark, workdir):
    rng = random.Random(3)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, "ÀB cd\x0bE f g h"), (1005, "one")]
    for family in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 40, 400]))]
        for _ in range(6):
            rows.append((len(rows), " ".join(w if rng.random() > 0.004 else "X" for w in words)))
    rows.append((2000, " ".join(f"{i % 977} {i % 13}" for i in range(70_000))))
    write_table(spark, workdir, "documents", [(*row, "mine", 7) for row in rows],
                "doc_id long, text string, print string, component_id long")
    prints = [(key, plain_fingerprint(text)) for key, text in rows]
    want = [(key, f"{value:016x}", group) for (key, value), group in zip(prints, smallest_reachable(prints))]
    found = fingerprints.fingerprint_report(spark, workdir)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert len({group for *_, group in want}) < len(rows) - 20


@pytest.mark.parametrize("block", [7, 50_000])
def test_chains_of_near_fingerprints_hang_together(spark, monkeypatch, block):
    # Any two neighbours of a walk differ in four bits at most, its ends in many more.
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    rng, prints = random.Random(5), []
    for _ in range(8):
        at = rng.getrandbits(64)
        for _ in range(40):
            prints.append(at)
            for bit in rng.sample(range(64), rng.choice([1, 4, 5])):
                at ^= 1 << bit
    links = fingerprints.similar_fingerprints(spark.createDataFrame(
        [(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")).collect()
    number, group = {p: i for i, p in enumerate(prints)}, list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            i, j = (number[x % (1 << 64)] for x in (a, b))
            assert (prints[i] ^ prints[j]).bit_count() <= 4
            group[i] = group[j] = min(group[i], group[j])
    assert group == smallest_reachable(list(enumerate(prints)))


def test_links_of_a_crowded_bucket_grow_with_its_size():
    prints = np.array([1 << a | 1 << b for a in range(13, 64) for b in range(a)], np.uint64)
    found = fingerprints.spanning_links(prints, 0)
    assert sum(len(a) for a, _ in found) == len(prints) - 1


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.fingerprint_groups(empty).collect() == []


# ---------------------------------------------------------------- clusters


def plain_clusters(rows):
    kept = [(key, [math.floor(256 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centres = [v for _, v in first[:40]]

    def assigned():
        gaps = [[sum((x - y) ** 2 for x, y in zip(v, c)) for c in centres] for _, v in kept]
        return [min((gap, i) for i, gap in enumerate(row)) for row in gaps]

    for _ in range(5):
        members = [[] for _ in centres]
        for (_, v), (_, i) in zip(kept, assigned()):
            members[i].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    final = assigned()
    inertia = [sum(gap for gap, j in final if j == i) for i in range(len(centres))]
    return [(key, i, gap, inertia[i], sum(inertia), hashlib.sha256(",".join(map(str, centres[i])).encode()).hexdigest())
            for (key, _), (gap, i) in zip(kept, final)]


@pytest.mark.parametrize("n", [0, 3, 400])
def test_clusters_match_plain_rounds(spark, workdir, n):
    rng = np.random.default_rng(n)
    vectors = (rng.integers(0, 6, n)[:, None] * 0.2 + rng.normal(0, 0.15, (n, 64))).astype(np.float32).tolist()
    rows = list(enumerate(vectors)) + [(n + i, v) for i, v in enumerate(vectors[:30])]
    rows += [(9000, None), (9001, []), (9002, [0.5] * 32), (9003, [None] + [0.1] * 63), (9004, [math.nan] + [0.1] * 63),
             (9005, [-math.inf] + [0.1] * 63)]
    write_table(spark, workdir, "embeddings", [(*row, 1) for row in rows], "vec_id long, embedding array<float>, cluster int")
    found = clusters.cluster_report(spark, workdir)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows))


def test_coefficients_keep_distances_and_come_coarse_to_fine():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2000, 2000, (2, 5, 64))
    gaps = clusters.coefficients(a) - clusters.coefficients(b)
    assert (np.square(gaps).sum(axis=1) == 64 * np.square(a - b).sum(axis=1)).all()
    coarse = clusters.coefficients(a)
    assert (coarse[:, 0] == a.sum(axis=1)).all()
    assert (coarse[:, 1] == a[:, :32].sum(axis=1) - a[:, 32:].sum(axis=1)).all()


# ---------------------------------------------------------------- filter audit


def plain_audit(docs, labels):
    labels = {key: marks for key, *marks in labels}
    texts, failed = {}, {}
    for key, text, _ in docs:
        texts.setdefault(text or "", []).append(key)
    for key, text, _ in docs:
        text = text or ""
        words = re.findall(WORD, text)
        failed[key] = {letter for letter, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
            "E": key > min(texts[text])}.items() if fails}
    rows = []
    for part in {lang or "" for *_, lang in docs}:
        keys, removed_by, steps = [key for key, _, lang in docs if (lang or "") == part], dict.fromkeys("ABCDE", 0), []
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(keys)
            for step, letter in enumerate(order, 1):
                out = {key for key in left if letter in failed[key]}
                late = sum(letter in failed[key] for key in keys) - len(out)
                left -= out
                removed_by[letter] += len(out)
                steps.append((letter, part, order, step, len(left), len(out), late, sum(failed[key] == {letter} for key in keys),
                              sum(labels.get(key, (0, 0))[0] == 1 for key in out), sum(labels.get(key, (0, 0))[1] == 1 for key in out)))
        rows += [(*row, removed_by[letter]) for letter, *row in steps]
    return rows


def test_audit_matches_plain_counts(spark, workdir):
    rng, docs = random.Random(8), []
    for key in range(150):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 60) for _ in range(rng.choice([20, 99, 100, 150]))]
        text = rng.choice([" ", "\n\t"]).join(words) + rng.choice(["", "", " #", " " + "A" * 900])
        docs.append((key, text, rng.choice(["en", "de", "", None])))
    docs += [(200 + i, rng.choice(docs)[1], rng.choice(["en", "fr"])) for i in range(60)]
    docs += [(300, None, "en"), (301, "", None), (302, " \x0b", "de"), (303, " ".join(map(str, range(50_000))), "en")]
    labels = [(key, rng.choice([0, 1, None]), rng.choice([0, 1])) for key in range(0, 260, 2)]
    write_table(spark, workdir, "documents", [(*row, 1, "x") for row in docs],
                "doc_id long, text string, lang string, mask int, part string")
    write_table(spark, workdir, "labels", labels, "doc_id long, quality int, toxic int")
    found = filter_audit.filter_audit_report(spark, workdir)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit(docs, labels))


def test_audit_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (2, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(row.kept, row.removed) for row in first] == [(3, 1)]
    assert filter_audit.audit_filters(docs.limit(0), labels).collect() == []
