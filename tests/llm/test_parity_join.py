"""The parity-sketch join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from colophon.llm import parity_join
from colophon.llm.near_duplicates import shingles


def _set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(texts, size, percent):
    sets = [_set(t, size) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def _varied(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 3
    return " ".join(words)


@pytest.mark.parametrize("size, percent", [(5, 80), (3, 85), (2, 50)])
def test_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    word = lambda: "".join(rng.choices("abcdefghij", k=3))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \n", "one", "ONE", "one two", "One two three four", "x " * 3000]
    for _ in range(40):
        base = " ".join(word() for _ in range(rng.choice([3, 6, 12, 40, 150, 700])))
        texts += [_varied(rng, base, rng.randrange(0, 1 + len(base.split()) // 15)) for _ in range(rng.randrange(1, 6))]
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randrange(1, 25)))}" for _ in range(130)]  # mostly common text
    texts += [_varied(rng, texts[40] + passage, 3) for _ in range(60)]
    rng.shuffle(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as bucket", "2 as rep")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.join_similar(df, shingle_words=size, similarity=percent / 100).collect()}
    assert got == _expected(texts, size, percent)


def test_similar_sets_share_a_segment_and_few_bits():
    """Whichever hashes are common, two sets at the threshold always meet."""
    rng = np.random.default_rng(3)
    for n in [1, 2, 4, 5, 9, 10, 30, 99, 400, 3000]:
        for share in (0, 0.5, 0.97, 1):
            own = np.unique(rng.integers(0, 1 << 63, n, dtype="u8") * np.uint64(2))
            gone = n // 9  # 8/9 n shared of 10/9 n together: exactly 0.8
            other = np.unique(np.append(own[: n - gone] if rng.random() < 0.5 else own[gone:], rng.integers(0, 1 << 63, gone, dtype="u8")))
            common = rng.random(n) < share
            rare = [own[~common], other[~np.isin(other, own[common])]]
            keys = [parity_join.segment_keys(s, r, 80) for s, r in zip((own, other), rare)]
            assert np.intersect1d(*keys).size, (n, share)
            sketches = [parity_join.parity_sketch(s) for s in (own, other)]
            low = min(map(len, sketches))
            differing = np.bitwise_count(np.bitwise_xor(*(parity_join.folded(s, low) for s in sketches))).sum()
            assert differing <= np.setxor1d(own, other).size <= parity_join.most_differences(2 * n, 80)


def test_odd_ids_and_empty_tables(spark):
    text = "some words that stand in several rows of this table"
    rows = [(None, text), (7, text), (7, "quite another text of the same id"), (9, "quite another text of the same id"), (9, None), (3, text), (3, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles > 0, r.component_id) for r in parity_join.join_similar(df).collect())
    assert got == [(0, True, None), (3, True, 3), (3, True, 3), (7, True, 3), (7, True, 3), (9, False, 9), (9, True, 3)]
    assert parity_join.join_similar(df.limit(0)).count() == 0
    assert len(shingles([text], 5)[0]) == 6
