"""Reports over a small corpus, digests included, against plain Python."""

import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import bpe, decontamination, repeated_passages, secrets, token_files

SPACED, ALNUM = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
digest = lambda text: sha256(text.encode()).hexdigest()
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)


def corpus() -> tuple[dict[int, str | None], dict[str, str | None]]:
    """Made-up documents and benchmark items: shared passages, near copies, one long text."""
    rng = random.Random(8)
    words = lambda n: [rng.choice("Ab cd é ef, gh. ij 中文 x7 \n".split(" ")) + str(rng.randrange(300)) for _ in range(n)]
    passage, item = words(70), words(20)
    texts = {k: " ".join(words(rng.randrange(150))) for k in range(20)}
    texts |= {30: " ".join(words(5) + passage + words(9)), 31: " ".join(passage[3:] + words(30)),
              32: " ".join(words(90) + passage + passage), 33: " ".join(words(40) + item + words(3)),
              34: None, 35: "", 36: " \n ", 37: "One", 38: texts[3], 39: texts[4] + " more",
              40: " ".join(words(60_000) + passage + item)}
    # Keys that were made up for this test.
    texts |= {50: 'é API_KEY = "abcdEFGH1234" and token:short, secret: 0123456789abcdef0123456789abcdef',
              51: "AKIAABCDEFGHIJKL AKIA1 " + "0f" * 20 + " password=password=longer.than/8"}
    return texts, {"b": " ".join(item), "a": " ".join(item[2:18]).upper(), "c": "one", "d": None, "e": ". ."}


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """The corpus, the benchmark, and the folder that holds both, with columns to spare."""
    texts, items = corpus()
    base = str(tmp_path_factory.mktemp("corpus"))
    clashing = "n_words string, hits string, secrets string, key string, score string, token_ids string"
    rows = [(k, t, *["own"] * 6) for k, t in texts.items()]
    spark.createDataFrame(rows, f"doc_id long, text string, {clashing}").repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return texts, items, base


def results(found, *columns):
    rows = found.select("doc_id", *columns).collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_report(spark, made, library):
    want = {}
    for key, text in made[0].items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[key] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert results(bpe.encoding_report(spark, made[2]), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_token_file_report(spark, made, library):
    want, start = {}, 0
    for key, text in sorted(made[0].items()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[key] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert results(token_files.token_file_report(spark, made[2]), "start", "n_tokens", "ids_crc32") == want


def test_repeated_passage_report(spark, made):
    seen, want = set(), {}
    for key, text in sorted(made[0].items()):
        words = re.findall(SPACED, text or "")
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        want[key] = (len(words), len(gone), digest(" ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sum(n > 0 for _, n, _ in want.values()) >= 3
    assert results(repeated_passages.repeated_passage_report(spark, made[2]), "n_words", "n_removed", "kept_sha256") == want


def test_secret_report(spark, made):
    forms = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32)]
    want = {}
    for key, text in made[0].items():
        spans = [(m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(forms)
                 for m in re.finditer(pattern, text or "", re.A | (re.I if kind == 0 else 0)) if len(m[group]) >= least]
        counts = [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        want[key] = (*counts, digest(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))))
    assert want[50][:3] == (2, 0, 1) and want[51][:3] == (1, 1, 1)
    assert results(secrets.secret_report(spark, made[2]), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_contamination_report(spark, made):
    texts, items, base = made
    windows = {}
    for item, text in items.items():
        words = re.findall(ALNUM, lower(text or ""))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    want = {}
    for key, text in texts.items():
        words, hit, found = re.findall(ALNUM, lower(text or "")), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        want[key] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), 0 < len(hit) and 20 * len(hit) >= len(words))
    assert want[33][4] and want[37][4] and want[40][1] and not want[40][4]
    assert results(decontamination.contamination_report(spark, base),
                   "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
