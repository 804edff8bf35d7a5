"""Near duplicates, repeated passages, tokens and vectors against brute force."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterline.llm import bpe, piece_table, rans, repeated_passages, token_files
from meterline.llm.components import components

DOCS = "doc_id long, text string"


def variants(seed: int, families: int, n: int) -> list[tuple[int, str]]:
    """Made-up texts, each of them with copies in which a few words differ."""
    rng, rows = random.Random(seed), []
    for _ in range(families):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 200))]
        for _ in range(n):
            rows.append((len(rows), " ".join(w if rng.random() > 0.01 else "new" for w in words)))
    return rows


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 120)}}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 40), " ".join(rng.choice("ab") for _ in range(rng.randint(0, 30)))) for _ in range(60)]
    rows += [(5, None), (6, "")]
    first = {}
    for key, text in rows:
        words = (text or "").split()
        for i in range(len(words) - 7):
            window = tuple(words[i:i + 8])
            first[window] = min(first.get(window, key), key)
    want = []
    for key, text in rows:
        words = (text or "").split()
        gone = {j for i in range(len(words) - 7) if first[tuple(words[i:i + 8])] < key for j in range(i, i + 8)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        want.append((key, len(words), len(gone), kept if 0 < len(gone) < len(words) else ""))
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS), 8).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept or "") for r in found) == sorted(want)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_library(spark, vocabulary):
    rng = random.Random(5)
    parts = [*"ab c  \n\t.,'sdé ½²中🎉_-\r\x00\x1c\x85\xa0", "<|endoftext|>", "'ll", "  ", "the", " hello", " \n "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += ["a" * 5000, "theing" * 300, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    library = Tokenizer.from_str(vocabulary)
    for lexicon in (None, bpe.share_lexicon(docs, vocabulary, 50)):
        coded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary, lexicon), vocabulary)
        for row in coded.collect():
            want = library.encode(row.text or "", add_special_tokens=False).ids
            assert (row.token_ids, row.decoded) == (want, library.decode(want, skip_special_tokens=False))


def test_words_spread_thinly_are_counted(spark):
    docs = spark.range(0, 8, 1, 8).selectExpr("if(id = 0, 'thin thick thick', 'thin') as text")
    assert bpe.frequent_words(docs, 5) == [" thin", " thick"]


@pytest.mark.parametrize("n", [0, 1, 127, 129, 32_769, 100_000])
def test_entropy_coding_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_257).astype(np.uint32)
    assert (rans.decode(rans.encode(ids)) == ids).all()


def test_entropy_coding_of_large_ids():
    ids = np.array([7, 1 << 31, 7, (1 << 32) - 1], np.uint32)
    assert (rans.decode(rans.encode(ids)) == ids).all()


def test_damaged_segment_is_noticed():
    # Deliberately corrupted data.
    data = bytearray(rans.encode(np.arange(50_000, dtype=np.uint32) % 999))
    data[len(data) // 2] ^= 1
    with pytest.raises(ValueError):
        rans.decode(bytes(data))


def made_up_texts(seed: int) -> list[str | None]:
    """Random strings with white space, marks and letters in unusual places."""
    rng = random.Random(seed)
    parts = [*"ab c  \n\t.,('sdé ½²中🎉_-\r\x00\x1c\x85\xa0\u2003\u3000", "<|endoftext|>", "'ll", "the", " hello", " été", ".\nNew"]
    return [*("".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(5000)), None, "", "a" * 5000]


@pytest.mark.parametrize("same_hash", [False, True])
def test_ids_from_pieces_equal_the_library(vocabulary, monkeypatch, same_hash):
    if same_hash:
        monkeypatch.setattr(piece_table, "byte_hashes", lambda data, starts, ends: np.ones(len(starts), np.uint64))
    library, texts = Tokenizer.from_str(vocabulary), made_up_texts(6)
    token_files._encoder.cache_clear()
    found = token_files._encoder(vocabulary).column(pa.array(texts))
    token_files._encoder.cache_clear()
    kind = token_files._pack(vocabulary)
    assert [np.frombuffer(x, kind).tolist() for x in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_each_piece_is_encoded_once_and_with_others(vocabulary):
    token_files._encoder.cache_clear()
    encoder, calls = token_files._encoder(vocabulary), []
    encode = encoder.encode
    encoder.encode = lambda pieces: calls.append(pieces) or encode(pieces)
    for _ in range(2):
        encoder.column(pa.array(["one two, three.\nTwo (two) four", "two one three"]))
    token_files._encoder.cache_clear()
    assert [sorted(c) for c in calls] == [sorted(["one", " two", ",", " three", ".", "\n", "Two", " (", "two", ")", " four", " one"])]


def test_token_files_round_trip(spark, vocabulary, workdir):
    rows = [(3, "three words here"), (1, None), (2, ""), (3, "again"), (None, "no id")]
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), f"{workdir}/ids", vocabulary, segment=4)
    found = token_files.read_token_files(spark, f"{workdir}/ids").orderBy("start").collect()
    library = Tokenizer.from_str(vocabulary)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 3]
    ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in found]
    assert sorted(ids) == sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows)
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
