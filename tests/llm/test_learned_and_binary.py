"""Operators with numpy inside tasks: brute force, exact round trips and held-out accuracy."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from colophon.llm import byte_bpe, language_id, language_model, near_duplicates, repeated_bytes, token_records

SCHEMA = "doc_id long, text string, signature string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def _words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(1), [None, "", "two words", "Two words", "one"]
    for _ in range(6):
        words = _words(rng, "abcdefgh", 200).split()
        for edits in (0, 0, 1, 2, 4, 6, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(200)] = "edited"
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(_docs(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].kept for i in range(len(texts))] == [i == r for i, r in enumerate(root)]


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    test_near_duplicates_equal_brute_force(spark)


def test_every_text_of_a_repeated_id_is_linked(spark):
    rng = random.Random(8)
    one, two = (_words(rng, "abcdefgh", 200) for _ in range(2))
    rows = [(5, one), (5, two), (5, two), (8, one + " end"), (9, two + " end"), (None, one), (10, "alone")]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (5, 5), (5, 5), (5, 5), (8, 5), (9, 5), (10, 10)]


def test_repeated_bytes_equal_brute_force(spark):
    rng = random.Random(2)
    base = _words(rng, "abcdé", 200)
    texts = [None, "", "a" * 500, base[:400] + "x" + base[401:], base[100:299], "é" * 150, base[5:210] * 2]
    texts += [_words(rng, "yz", 20) + base[300 + i : 560 + 2 * i] + _words(rng, "yz", 30) for i in range(8)]
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(_docs(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    counts = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    for k, x in enumerate(data):
        gone = {j for i in range(len(x) - 199) if counts[x[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(got[k].kept) == bytes(b for j, b in enumerate(x) if j not in gone)
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(x), len(gone), sum(j - 1 not in gone for j in gone))


@pytest.mark.parametrize("together", [1, 3])
def test_repeated_bytes_of_frequent_grams(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "SORTED_TOGETHER", together)
    test_repeated_bytes_equal_brute_force(spark)


def test_multikey_quicksort_leaves_suffixes_that_agree():
    rng = random.Random(6)
    text = bytes(rng.choice(b"ab") for _ in range(40)) * 20 + bytes(rng.choice(b"ab") for _ in range(2000))
    starts = np.arange(len(text) - 40)
    groups = starts % 3
    kinds = {}
    for start in starts.tolist():
        kinds.setdefault((start % 3, text[start : start + repeated_bytes.SHALLOW]), []).append(start)
    found = repeated_bytes.multikey_quicksort(text, starts, groups)
    assert sorted(sorted(x.tolist()) for x in found) == sorted(x for x in kinds.values() if len(x) > 1)


def test_blind_trie_sorts():
    rng = random.Random(3)
    strings = [bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(80)]
    groups = repeated_bytes.blind_trie(strings)
    assert [strings[g[0]] for g in groups] == sorted(set(strings))
    assert all(len({strings[i] for i in g}) == 1 for g in groups)


def test_byte_bpe_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(path))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=coder.ranks, special_tokens={})
    rng = random.Random(4)
    odd = ["".join(rng.choice(" \n\t\x1c 　ab's9é中😀") for _ in range(80)) for _ in range(500)]
    for text in [*odd, "a" * 20_000, "", "   x  y \n z"]:
        ids = coder.encode(text).tolist()
        assert ids == library.encode_ordinary(text) and coder.decode(ids) == text.encode()
    encoded = byte_bpe.encode_documents(_docs(spark, [None, "hello  world"]), path)
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode_documents(encoded, path).collect()}
    assert decoded == {0: b"", 1: b"hello  world"}


def test_token_records_read_back(spark, out_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [None, "Hello, wide  world's end", "<|endoftext|>", "Été " * 50, ""]
    manifest = token_records.write_records(_docs(spark, texts), out_dir, path, end_id=2)
    start = 0
    for row in sorted(token_records.read_records(manifest, out_dir).collect()):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    record = bytearray(token_records.frame(b"body"))
    assert token_records.read_frame(memoryview(bytes(record)), 0) == b"body"
    record[13] ^= 1  # deliberately damaged
    try:
        token_records.read_frame(memoryview(bytes(record)), 0)
        raise AssertionError("damage was not noticed")
    except ValueError:
        pass


def test_language_network_learns(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde ", "bb": "éèàuv ", "cc": "xyzkw "}
    rows = [(i, _words(rng, letters[lang], 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", None), (902, "", "bb")], "doc_id long, text string, lang string")
    network = language_id.train(df.where("doc_id < 120 or doc_id >= 900"))
    got = {r.doc_id: r for r in language_id.predict(df, network).collect()}
    held_out = [r for r in rows if r[0] >= 120]
    assert sum(got[i].lang_pred == lang for i, _, lang in held_out) >= 0.95 * len(held_out)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_language_model_counts_and_beats_single_words(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice((["the cat", "sat on"], ["der hund", "lag da"])[i % 2]) for _ in range(80)) for i in range(200)] + [None, "", "new"]
    docs = _docs(spark, texts)
    model, counts = language_model.train(docs.where("doc_id < 150"))
    got = {r.doc_id: r for r in language_model.score(docs, model, counts).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    known = Counter(w for t in tokens[:150] for w in t)
    total = sum(known.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in own)
        assert got[i].n_tokens == len(own) and got[i].n_known == sum(w in known for w in own) and abs(got[i].base_score - base) < 1e-6
    assert sum(got[i].score for i in range(150, 200)) > sum(got[i].base_score for i in range(150, 200))
