"""Small DataFrame and Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from colophon.session import scratch_location

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Tables up to this many rows of a few numbers each may be sent whole to every executor (tens of MB).
BROADCAST_ROWS = 250_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, safe from lost executors."""
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows`` rows; else it is shuffled."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


_worker_state: dict = {}


def worker_state(key: object, make: Callable[[], object]) -> object:
    """What a Python worker keeps between tasks: the result of ``make``, until another ``key`` is asked for.

    Executors keep their workers.  Holding the state of one operator at a time keeps vocabularies and word
    caches of earlier jobs out of the memory of later ones.
    """
    if key not in _worker_state:
        _worker_state.clear()
        _worker_state[key] = make()
    return _worker_state[key]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, also where ``body`` uses it inside other lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, blanks: str = BLANKS, pattern: str = "[ \\t-\\r]+") -> Column:
    """The words between runs of ``blanks`` (``pattern`` matches such a run); null text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(blanks))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, pattern))
