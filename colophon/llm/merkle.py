"""Merkle manifest of a dataset, with proofs for many records at once.

Every record is a leaf.  The leaves of one group (a language, a source) form a tree in order of id,
and the roots of all groups form the tree above.  Whoever knows the root can check any record with
the hashes beside its path.  Proofs are made block by block: a block of leaves works out which nodes
it can't derive from its own leaves, fetches each of them once, and derives the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from colophon.llm.frames import stored

#: Neighbouring nodes that are hashed together.
ARITY = 8
#: Levels that one task derives from its own block of nodes, and the size of such a block.
STEP = 4
BLOCK = ARITY**STEP
#: The number of the tree whose leaves are the roots of the others.
TOP = -1

NODE = "tree long, level int, at long, size long, hash string"
PROOF = "array<struct<before:string,after:string>>"


class Manifest(NamedTuple):
    """``leaves``: the input rows with ``leaf`` and their place: ``tree``, ``at`` in it, its ``size``, number of
    ``trees``.  ``nodes``: every node of every tree by ``tree``, ``level`` and ``at``."""

    leaves: DataFrame
    nodes: DataFrame


def record_hash(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text; null is ``-``."""
    texts = (v.cast("string") for v in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _sha(hashes: Iterable[str]) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its group, and ``size``, the group's rows.

    Rows are sorted in ranges over all tasks, so one large group is spread like many small ones.
    """
    by = [group, *order]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("range", F.shiftright("row", 33)), "ordered-leaves")
    ranges = ranged.groupBy(F.col(group).alias("own_group"), F.col("range").alias("own_range")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    in_group = Window.partitionBy("own_group")
    before = F.sum("n").over(in_group.orderBy("own_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("own_group", "own_range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(in_group).alias("size"))
    placed = ranged.join(ranges, F.col(group).eqNullSafe(F.col("own_group")) & (F.col("range") == F.col("own_range")))
    return placed.select(*rows.columns, (F.col("row") + F.col("shift")).alias("at"), "size")


def _hash_blocks(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes on the next ``STEP`` levels above ``nodes``, which are all of ``level`` that aren't roots."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        table = table.sort_by("at")
        size = table.column("size")[0].as_py()
        hashes, width, found = table.column("hash").to_pylist(), -(-size // ARITY**level), []
        for up in range(1, STEP + 1):
            if width == 1:
                break
            hashes = [_sha(hashes[i : i + ARITY]) for i in range(0, len(hashes), ARITY)]
            width = -(-width // ARITY)
            first = block * ARITY ** (STEP - up)
            found += ((tree, level + up, first + i, size, h) for i, h in enumerate(hashes))
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()))], ["tree", "level", "at", "size", "hash"])

    block = F.floor(F.col("at") / BLOCK).alias("block")
    return nodes.select("tree", "at", "size", "hash", block).groupBy("tree", "block").applyInArrow(run, NODE)


def _is_root() -> Column:
    """Whether a node is the only one on its level."""
    return F.col("size") <= F.pow(F.lit(ARITY), F.col("level"))


def _grow(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees that stand on ``leaves`` (nodes of level 0)."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    grown, base, level = [leaves], leaves, 0
    while ARITY**level < largest:
        grown.append(stored(_hash_blocks(base.where(~_is_root()), level), "merkle-nodes"))
        level += STEP
        base = grown[-1].where(F.col("level") == level)
    return reduce(DataFrame.union, grown)


def build_manifest(docs: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", **more: Column) -> Manifest:
    """Hash every row to a ``leaf`` (see ``record_hash``) and build a tree for each group, and one over all groups.

    Leaves ascend by id, groups by name, both with null first; rows of one id are put in order of their
    hash, so neither repeated rows nor the order of the input change the root.  ``more`` columns stay
    with the leaves, other columns do not.  An empty table has no leaves and no nodes.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("group"), leaf.alias("leaf"), *(c.alias(n) for n, c in more.items()))
    placed = stored(_numbered(stored(rows, "leaves"), "group", ["doc_id", "leaf"]), "placed-leaves")
    groups = placed.select("group").distinct().withColumn("all", F.lit(0))
    trees = stored(_numbered(groups, "all", ["group"]).select(F.col("group").alias("own_group"), F.col("at").alias("tree"), F.col("size").alias("trees")), "trees")
    leaves = placed.join(trees, F.col("group").eqNullSafe(F.col("own_group"))).drop("own_group")
    node = lambda df, tree, at, size, hash: df.select(tree.alias("tree"), F.lit(0).alias("level"), F.col(at).alias("at"), F.col(size).alias("size"), F.col(hash).alias("hash"))
    below = _grow(node(leaves, F.col("tree"), "at", "size", "leaf"))
    roots = stored(below.where(_is_root()).join(trees.select("tree", "trees"), "tree"), "group-roots")
    return Manifest(leaves, below.union(_grow(node(roots, F.lit(TOP).cast("long"), "tree", "trees", "hash"))))


def _runs(known: Iterable[int], width: int) -> Iterator[tuple[int, range]]:
    """The parents of the ``known`` nodes on a level ``width`` nodes wide, each with the places of its children."""
    for parent in sorted({at // ARITY for at in known}):
        yield parent, range(parent * ARITY, min(parent * ARITY + ARITY, width))


def missing_nodes(places: Iterable[int], width: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes that together with the leaves at ``places`` give the root."""
    level, known = 0, set(places)
    while width > 1:
        runs = dict(_runs(known, width))
        yield from ((level, at) for run in runs.values() for at in run if at not in known)
        level, known, width = level + 1, set(runs), -(-width // ARITY)


def open_paths(leaves: dict[int, str], width: int, fetched: dict[tuple[int, int], str]) -> tuple[str, list[dict[int, tuple[str, str]]]]:
    """The root, and for each level the hashes before and after every known node in its run."""
    levels, known = [], leaves
    while width > 1:
        parents, beside = {}, {}
        for parent, run in _runs(known, width):
            hashes = [known[at] if at in known else fetched[len(levels), at] for at in run]
            parents[parent] = _sha(hashes)
            for i, at in enumerate(run):
                if at in known:
                    beside[at] = "".join(hashes[:i]), "".join(hashes[i + 1 :])
        levels.append(beside)
        known, width = parents, -(-width // ARITY)
    (root,) = set(known.values())
    return root, levels


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to the ``wanted`` rows of ``manifest.leaves``, by default to all.

    A proof lists, from the leaf up to the root, the joined hashes ``before`` and ``after`` the path.
    """
    wanted = (manifest.leaves if wanted is None else wanted).withColumn("block", F.floor(F.col("at") / BLOCK))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        size, trees = (table.column(c)[0].as_py() for c in ("size", "trees"))
        nodes = [(tree, *n) for n in missing_nodes(table.column("at").to_pylist(), size)] + [(TOP, *n) for n in missing_nodes([tree], trees)]
        columns = zip(*((tree, block, *n) for n in nodes)) if nodes else [[]] * 5
        names = ["tree", "block", "of", "level", "at"]
        return pa.table([pa.array(c, pa.int32() if n == "level" else pa.int64()) for n, c in zip(names, columns)], names)

    place = wanted.select("tree", "block", "at", "size", "trees")
    asked = place.groupBy("tree", "block").applyInArrow(ask, "tree long, block long, of long, level int, at long")
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "at", "hash")
    fetched = asked.join(nodes, ["of", "level", "at"]).select("tree", "block", "of", "level", "at", "hash")

    def expand(key: tuple[pa.Scalar, ...], leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        size, trees = (leaves.column(c)[0].as_py() for c in ("size", "trees"))
        own, top = {}, {}
        for of, level, at, found in zip(*(fetched.column(c).to_pylist() for c in ("of", "level", "at", "hash"))):
            (top if of == TOP else own)[level, at] = found
        places = leaves.column("at").to_pylist()
        subroot, levels = open_paths(dict(zip(places, leaves.column("leaf").to_pylist())), size, own)
        root, above = open_paths({tree: subroot}, trees, top)
        shared = [beside for level in above for beside in level.values()]
        steps = [step for at in places for step in (*(beside[at // ARITY**k] for k, beside in enumerate(levels)), *shared)]
        before, after = zip(*steps) if steps else ((), ())
        depth = len(levels) + len(shared)
        proof = pa.ListArray.from_arrays(
            pa.array(range(0, depth * len(places) + 1, depth) if depth else [0] * (len(places) + 1), pa.int32()),
            pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]),
        )
        same = lambda value: pa.array([value] * len(places), pa.string())
        return leaves.append_column("subroot", same(subroot)).append_column("root", same(root)).append_column("proof", proof)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema)
    blocks = wanted.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
    return blocks.applyInArrow(expand, f"{columns}, subroot string, root string, proof {PROOF}").drop("block")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))

