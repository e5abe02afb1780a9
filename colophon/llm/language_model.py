"""Language-model scoring with a hashed maximum-entropy model.

The probability of a word is a product: a softmax over word classes, a softmax over the members of
the class, and the word's share of its member's training tokens.  Both softmaxes see hashed features of
the text before: the last word and, skipping it, the word before.  Each task makes gradient
steps on its own documents, and the weights of all tasks are averaged, each row by how often it was
seen.  Word counts stay in Spark: scoring sends frequent words to every task and joins the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from colophon.llm.frames import stored
from colophon.llm.words import hash_words, mix

CLASSES = MEMBERS = 32
LEAVES = CLASSES * MEMBERS
#: Rows of the weight table: buckets of the last word and of the one before, then the members of each
#: class by themselves and with the last word; the last row holds the classes by themselves.
LAST, BEFORE, OWN, WITH_LAST = 4096, 4096, CLASSES, 8192
FIRST = np.cumsum([0, LAST, BEFORE, OWN])
ROWS = LAST + BEFORE + 2 * OWN + WITH_LAST
ALWAYS = ROWS - 1
ONES, NOTHING = np.ones(CLASSES, "f4"), np.zeros((1, CLASSES), "f4")
#: Weight rows that travel together.
BLOCK = 64
TRIANGLE = np.tril(np.ones((BLOCK, BLOCK), "f4"))
#: Tokens of a gradient step, its length, and weights that are averaged at a time.
BATCH, STEP, FAN_IN = 4096, 0.5, 256
#: So many of the most frequent words are known to every task (a few MB).
FREQUENT = 100_000
#: Tokens whose counts are put together before they leave a task.
GATHER = 2_000_000

#: The class of each word ending.
ENDING_CLASS = mix(np.arange(1 << 16, dtype="u8")) % np.uint64(CLASSES)


def token_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One key for each word and text end, and where each text starts.

    The low ten bits are the word's class and member, the others a hash.
    """
    words = hash_words(texts)
    keys = words.hashes & np.uint64(~(LEAVES - 1) & (1 << 64) - 1 | 31) | ENDING_CLASS[words.endings] << np.uint64(5)
    return keys, np.append(0, words.ends[:-1] + 1)


class Features(NamedTuple):
    class_rows: list[np.ndarray]  # weight rows that speak for a class, per token
    member_rows: list[np.ndarray]  # those that speak for a member of it
    classes: np.ndarray
    members: np.ndarray


def features(keys: np.ndarray, starts: np.ndarray) -> Features:
    """The weight rows and the outcome of every token; each text starts without a past."""
    last = np.roll(keys, 1)
    last[starts] = 0
    before = np.roll(last, 1)
    before[starts] = 0
    classes, members = keys >> np.uint64(5) & np.uint64(31), keys & np.uint64(31)
    bucket = lambda h, n, k: ((h >> np.uint64(20)) % np.uint64(n) + np.uint64(FIRST[k])).astype("u2")
    with_last = (last ^ classes << np.uint64(40)) * np.uint64(0xD6E8FEB86659FD93)
    return Features(
        [bucket(last, LAST, 0), bucket(before, BEFORE, 1)],
        [(classes + np.uint64(FIRST[2])).astype("u2"), bucket(with_last >> np.uint64(8), WITH_LAST, 3)],
        classes.astype("i8"), members.astype("i8"),
    )


def _odds(weights: np.ndarray, rows: list[np.ndarray], base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unnormalised probabilities of all outcomes, and their sums; ``base`` holds for all tokens."""
    total = weights.take(rows[0], axis=0)
    total += base
    for r in rows[1:]:
        total += weights.take(r, axis=0)
    np.exp(np.clip(total, -40, 40, out=total), out=total)
    return total, total @ ONES


def log_leaf(weights: np.ndarray, f: Features) -> np.ndarray:
    """Natural log of the probability of each token's class and member, given the text before."""
    out = np.zeros(len(f.classes))
    for i in range(0, len(out), BATCH):
        s = slice(i, i + BATCH)
        for rows, outcome, base in ((f.class_rows, f.classes[s], weights[ALWAYS]), (f.member_rows, f.members[s], NOTHING)):
            odds, total = _odds(weights, [r[s] for r in rows], base)
            out[s] += np.log(odds[np.arange(len(outcome)), outcome] / total)
    return out


def _running_sums(rows: np.ndarray) -> np.ndarray:
    """Sums of all rows so far, by matrix products over blocks of rows."""
    blocks = np.zeros((-(-len(rows) // BLOCK) * BLOCK, CLASSES), "f4")
    blocks[: len(rows)] = rows
    sums = np.matmul(TRIANGLE, blocks.reshape(-1, BLOCK, CLASSES))
    sums[1:] += np.cumsum(sums[:-1, -1], axis=0)[:, None]
    return sums.reshape(-1, CLASSES)


class Trainer:
    """Gradient steps on one task's share of the corpus, each weight row with its own step length."""

    def __init__(self) -> None:
        self.weights = np.zeros((ROWS, CLASSES), "f4")
        self.power = np.full(ROWS, 1e-3, "f4")
        self.seen = np.zeros(ROWS, "f4")

    def _start(self, f: Features) -> None:
        """Begin with the shares of classes and members in the first texts, without regard to context."""
        counts = np.bincount(f.classes * MEMBERS + f.members, minlength=LEAVES).reshape(CLASSES, MEMBERS)
        self.weights[ALWAYS] = np.log(counts.sum(axis=1) + 0.1) - np.log(len(f.classes))
        self.weights[FIRST[2] : FIRST[3]] = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * MEMBERS))
        self.seen[ALWAYS] = len(f.classes)
        self.seen[FIRST[2] : FIRST[3]] = 1

    def learn(self, f: Features) -> None:
        if not self.seen[ALWAYS]:
            self._start(f)
        for i in range(0, len(f.classes), BATCH):
            s = slice(i, i + BATCH)
            self._step([r[s] for r in f.class_rows], f.classes[s], self.weights[ALWAYS])
            self._step([r[s] for r in f.member_rows], f.members[s], NOTHING)

    def _step(self, rows: list[np.ndarray], outcome: np.ndarray, base: np.ndarray) -> None:
        error, total = _odds(self.weights, rows, base)
        error /= total[:, None]
        error[np.arange(len(outcome)), outcome] -= 1
        for r in rows:  # add up the errors of each row: running sums, less those before the row
            order = np.argsort(r, kind="stable")
            sorted_rows = r[order]
            last = np.flatnonzero(np.append(sorted_rows[1:] != sorted_rows[:-1], True))
            slope = np.diff(_running_sums(error.take(order, axis=0)).take(last, axis=0), axis=0, prepend=NOTHING)
            row = sorted_rows[last]
            power = self.power[row] + (slope * slope) @ ONES
            self.power[row] = power
            self.weights[row] -= slope * (STEP / np.sqrt(power))[:, None]
            self.seen[row] += np.diff(last, prepend=-1)


class Model(NamedTuple):
    weights: np.ndarray
    #: Sorted keys of frequent words, and their counts.
    keys: np.ndarray
    counts: np.ndarray
    #: Log10 of the training tokens in each leaf, one added for each of its words and for unknown ones.
    log_leaf_tokens: np.ndarray
    n_tokens: int
    n_words: int


def train(docs: DataFrame, text_col: str = "text") -> tuple[Model, DataFrame]:
    """Learn from every token of all texts in one pass: the model, and the table of word counts.

    Null texts are empty and hold an end only; without any row the model gives even probabilities.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "part", "key", "n", "sums"]
        trainer, part, held, size = Trainer(), TaskContext.get().partitionId(), [], 0

        def counts() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            nothing = pa.nulls(len(keys), pa.int32())
            return pa.RecordBatch.from_arrays([nothing, nothing, pa.array(keys.view("i8")), pa.array(n), pa.nulls(len(keys), pa.binary())], names)

        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                keys, starts = token_keys(batch.column(0).slice(i, 100).to_pylist())
                trainer.learn(features(keys, starts))
                held.append(keys)
                size += len(keys)
                if size > GATHER:
                    yield counts()
                    held, size = [], 0
        if held:
            yield counts()
        if trainer.seen.any():
            sums = np.hstack([trainer.weights * trainer.seen[:, None], trainer.seen[:, None]]).reshape(-1, BLOCK * (CLASSES + 1))
            n = len(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(n), pa.int32()), pa.array([part] * n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array([x.tobytes() for x in sums], pa.binary())], names
            )

    learned = stored(docs.select(F.col(text_col).alias("text")).mapInArrow(learn, "block int, part int, key long, n long, sums binary"), "language-model")
    counts = stored(learned.where("block is null").groupBy("key").agg(F.sum("n").alias("c")), "word-counts")

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, "f4") for x in table.column("sums").to_pylist()], axis=0, dtype="f4")
        return pa.table({"block": table.column("block")[:1], "part": pa.array([table.column("part")[0].as_py() // FAN_IN], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})

    blocks = learned.where("block is not null").select("block", "part", "sums")
    for _ in range(3):  # enough for 16 million tasks
        blocks = blocks.groupBy("block", F.floor(F.col("part") / FAN_IN)).applyInArrow(add, "block int, part int, sums binary")
    weights = np.zeros((ROWS, CLASSES), "f4")
    for row in blocks.collect():
        sums = np.frombuffer(bytes(row.sums), "f4").reshape(BLOCK, CLASSES + 1)
        weights[row.block * BLOCK : (row.block + 1) * BLOCK] = sums[:, :-1] / np.maximum(sums[:, -1:], 1)

    leaf = F.col("key").bitwiseAND(LEAVES - 1).cast("int")
    leaf_tokens, n_tokens, n_words = np.ones(LEAVES), 0, 0
    for row in counts.groupBy(leaf.alias("leaf")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect():
        leaf_tokens[row.leaf] += row.c + row.v
        n_tokens, n_words = n_tokens + row.c, n_words + row.v
    top = counts.orderBy(F.desc("c"), "key").limit(FREQUENT).toArrow()
    keys, n = top.column("key").to_numpy(), top.column("c").to_numpy()
    order = np.argsort(keys)
    return Model(weights, keys[order], n[order], np.log10(leaf_tokens), n_tokens, n_words), counts


def score(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the log10 probability of its whole text.

    Columns: ``doc_id``, ``n_tokens`` (the end included), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words counted one by one, with one added to each count) and
    ``score`` (this model).  A null text is an empty one; repeated rows and ids have a row each; an empty
    table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, n = shared.value, TaskContext.get().partitionId() << 33, 0
        log_counts = np.log10(own.counts + 1.0)
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                rows = batch.slice(i, 100)
                keys, starts = token_keys(rows.column(1).to_pylist())
                sizes = np.diff(starts, append=len(keys))
                context = log_leaf(own.weights, features(keys, starts)) / np.log(10) - own.log_leaf_tokens[(keys & np.uint64(LEAVES - 1)).astype("i8")]
                signed = keys.view("i8")
                if len(own.keys):
                    at = np.minimum(np.searchsorted(own.keys, signed), len(own.keys) - 1)
                    frequent = own.keys[at] == signed
                    log_count = np.where(frequent, log_counts[at], 0)
                else:
                    frequent, log_count = np.zeros(len(keys), bool), np.zeros(len(keys))
                rare = [np.unique(signed[s : s + k][~frequent[s : s + k]], return_counts=True) for s, k in zip(starts, sizes)]
                columns = [
                    pa.array(range(part + n, part + n + rows.num_rows), pa.int64()), rows.column(0), pa.array(sizes, pa.int64()),
                    pa.array(np.add.reduceat(frequent.astype("i8"), starts)), pa.array(np.add.reduceat(log_count, starts)),
                    pa.array(np.add.reduceat(context, starts)),
                    pa.array([k for k, _ in rare], pa.list_(pa.int64())), pa.array([c.astype("i4") for _, c in rare], pa.list_(pa.int32())),
                ]
                n += rows.num_rows
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_frequent", "log_counts", "context", "keys", "times"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, n_frequent long, log_counts double, context double, keys array<long>, times array<int>"
    partly = stored(rows.mapInArrow(run, schema), "language-model-scores")

    rare = partly.select("row", F.explode(F.arrays_zip("keys", "times")).alias("w")).select("row", F.col("w.keys").alias("key"), F.col("w.times").alias("times"))
    found = rare.join(counts, "key").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("log_rare")
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return partly.drop("keys", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.lit(float(np.log10(model.n_tokens + model.n_words + 1)))).alias("base_score"),
        (log_counts + F.col("context")).alias("score"),
    )
