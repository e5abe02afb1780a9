"""Tokenizer alignment against both tokenizers run on whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from colophon.llm import token_alignment
from colophon.llm.jobs import tokenizer_alignment


def _tokens(text, a, b):
    """The ids and bytes of both token lists of a whole text, decoded token by token."""
    table = token_alignment.byte_alphabet()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    pieces = [b.id_to_piece(i) for i in ids_b]
    left = [bytes(table[c] for c in a.id_to_token(i)) for i in ids_a]
    right = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
    same = b"".join(left) == b"".join(right) == (" " + text).encode()
    return (list(zip(ids_a, left)), list(zip(ids_b, right))) if text and same else ([], [])


def _groups(left, right):
    """Tokens are added to whichever side is shorter; where both are equally long, a group ends."""
    groups, own, other, i, j, n, m = [], [], [], 0, 0, 0, 0
    while i < len(left) or j < len(right):
        if n <= m:
            own.append(left[i][0])
            n, i = n + len(left[i][1]), i + 1
        else:
            other.append(right[j][0])
            m, j = m + len(right[j][1]), j + 1
        if n == m:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_alignment_matches_whole_texts(spark, out_dir):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    rng = random.Random(5)
    texts = [
        None, "", " ", "a", "  two  spaces \n\n and\tmore ", "a▁b", "<|endoftext|> <s> </s> <0x41> <unk>", "日本語 éè \U0001f600‍",
        "=" * 3000, "x" * 5000 + " y", "it's 12,345.678 o'clock's", "\x00\x1c \x85 \xa0 b", "the same words the same words", "the same words the same words",
    ]
    texts += ["".join(rng.choices("ab ctheion'1\n.é<|", k=rng.randrange(400))) for _ in range(150)]
    groups = [_groups(*_tokens(t or "", a, b)) for t in texts]
    links = [Counter((x, y) for own, other in g for x in own for y in other) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (x, _), n in docs.items():
        highest[x] = max(highest[x], n)

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as a", "2 as row", "3 as n_a")
    df.write.parquet(f"{out_dir}/documents.parquet")
    got = {r.doc_id: r for r in tokenizer_alignment(spark, out_dir).collect()}
    assert len(got) == len(texts)
    for i, (g, found) in enumerate(zip(groups, links)):
        shown = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in g)
        best = sum(n for pair, n in found.items() if docs[pair] == highest[pair[0]])
        assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")) == (
            sum(len(own) for own, _ in g), sum(len(other) for _, other in g), len(g), found.total(), best, sum(n * docs[p] for p, n in found.items())
        ), texts[i]
        assert got[i].groups_sha256 == (hashlib.sha256(shown.encode()).hexdigest() if g else ""), texts[i]


def test_galloping_finds_all_common_ends():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(200), rng.randrange(1, 150))) for _ in range(2))
        found = token_alignment.common_ends(np.array(a), np.array(b))
        assert list(zip(*(places.tolist() for places in found))) == [(a.index(x), b.index(x)) for x in a if x in set(b)]


def test_an_empty_table_gives_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert token_alignment.with_corpus_counts(aligned).count() == 0
