"""The Merkle manifest against a plain Python tree."""

import hashlib
import zlib

import pytest

from colophon.llm import merkle
from colophon.llm.jobs import merkle_manifest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _proofs(leaves):
    """The root, and for each leaf its siblings on every level; without leaves, no root."""
    if not leaves:
        return None, []
    paths, nodes = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(([h for h, _ in run[:k]], [h for h, _ in run[k + 1 :]]))
        nodes = [(_sha("".join(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], paths


def _fold(leaf, path):
    for before, after in path:
        leaf = _sha("".join([*before, leaf, *after]))
    return leaf


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _proofs([_leaf(*r) for r in sorted(groups[g], key=lambda r: r[0])]) for g in order}
    root, tops = _proofs([trees[g][0] for g in order])
    for g, top in zip(order, tops):
        for row, path in zip(sorted(groups[g], key=lambda r: r[0]), trees[g][1]):
            *fields, text = row
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = _fold(_leaf(*fields, text), path + top)
            beside = _sha("".join(h for before, after in path + top for h in before + after))
            yield row[0], (_leaf(*row), trees[g][0], root, beside, folded, folded == root)


@pytest.mark.parametrize("n", [0, 1, 9, 5000])
def test_proofs_match_a_plain_tree(spark, out_dir, n):
    langs = [None, "en", "de", "é", "", "fr", "nl", "pt", "sv", "zz"]
    texts = [None, "", "plain", "Some CAPITALS É", "x" * 70_000]
    rows = [(i * 7 % 100_003, [None, "web"][i % 2], langs[0 if i % 3 else i % 10], i, texts[i % 5 if i < 50 else 3]) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    df.selectExpr("*", "1 as tree", "2 as at").write.parquet(f"{out_dir}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in merkle_manifest(spark, out_dir).collect()}
    assert got == dict(_expected(rows))


def test_some_proofs_need_few_nodes(spark):
    assert list(merkle.missing_nodes(range(8), 8)) == []
    assert list(merkle.missing_nodes([9], 10)) == [(0, 8), (1, 0)]
    rows = [(i, None) for i in range(600)] + [(None, None), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, lang string")
    manifest = merkle.build_manifest(df, merkle.record_hash(df.doc_id))
    some = merkle.prove(manifest, manifest.leaves.where("doc_id in (7, 599) or doc_id is null"))
    found = some.select("doc_id", "root", merkle.fold(some.leaf, some.proof).alias("folded")).collect()
    assert len(found) == 4 and {r.root for r in found} == {r.folded for r in found} and len({r.root for r in found}) == 1
