"""Line dedup: passages of whole lines that repeat anywhere in the corpus are kept once.

Lines are grouped into chunks whose borders depend only on the lines around them, so a shared
passage is cut alike in every document, wherever it stands.  A chunk at the edge of a passage also holds
lines from around it, so every shortest run of lines with enough words is looked up too, from each line
on and up to each line: together these runs cover a longer passage from its first line to its last.
All are matched by hash first and removed only after their text was compared with that of the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from colophon.llm.frames import let, sized, split_words, stored

#: A chunk ends after one in so many lines, as the hash over the last two line hashes says.
BORDER_EVERY = 4
#: A line of this many characters is a passage by itself and forms its own chunk.
PASSAGE_CHARS = 200
#: Whole lines of more words than this are a passage wherever they begin and end.
PASSAGE_WORDS = 50
#: Numbers that are added up together; an array that grows by one is copied each time, so it is kept short.
SUM_BLOCK = 64


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), (end - start).cast("int").alias("n"))


def line_chunks(lines: Column, border_every: int = BORDER_EVERY, passage_chars: int = PASSAGE_CHARS) -> Column:
    """Cut lines into chunks: an array of ``start`` (line number) and ``n`` (lines)."""

    def border(line: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        rolling = F.pmod(F.xxhash64(before, line), F.lit(border_every)) == 0
        return (i == 0) | (F.char_length(line) >= passage_chars) | (F.char_length(before) >= passage_chars) | rolling

    starts = F.filter(F.transform(lines, lambda x, i: F.when(border(x, i), i)), lambda i: i.isNotNull())
    return let(starts, lambda s: F.transform(s, lambda b, k: _span(b, F.coalesce(F.get(s, k + 1), F.size(lines)))))


def running_sums(values: Column, levels: int = 2) -> Column:
    """The sums of the numbers before each place, and of all: within blocks first, then over the blocks' sums."""
    if not levels:
        return F.aggregate(values, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))
    block = lambda k: running_sums(F.slice(values, k * SUM_BLOCK + 1, SUM_BLOCK), 0)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / SUM_BLOCK).cast("int")), block)

    def joined(parts: Column, before: Column) -> Column:
        shifted = lambda part, k: F.transform(F.slice(part, 1, F.size(part) - 1), lambda x: x + F.get(before, k))
        return F.array_append(F.flatten(F.transform(parts, shifted)), F.element_at(before, -1))

    totals = lambda parts: let(F.transform(parts, lambda part: F.element_at(part, -1)), lambda sums: running_sums(sums, levels - 1))
    return let(blocks, lambda parts: let(totals(parts), lambda before: joined(parts, before)))


def shortest_runs(lines: Column, passage_words: int = PASSAGE_WORDS) -> Column:
    """The fewest lines with more than ``passage_words`` words from each line on and up to each line, where there are so many."""
    before = let(F.transform(lines, lambda line: F.size(split_words(line))), lambda words: running_sums(words))
    powers = F.filter(F.array(*(F.lit(1 << k) for k in range(30, -1, -1))), lambda p: p <= F.size(lines) + 1)

    def runs(sums: Column, steps: Column) -> Column:
        # By binary search, how many of the sums are at most ``most``.
        up_to = lambda most: F.aggregate(steps, F.lit(0), lambda n, p: F.when(F.get(sums, n + p - 1) <= most, n + p).otherwise(n))
        onward = F.transform(sums, lambda words, i: _span(i, up_to(words + passage_words)))
        backward = F.transform(sums, lambda words, i: _span(up_to(words - passage_words - 1) - 1, i))
        return F.concat(F.filter(onward, lambda s: s["start"] + s["n"] <= F.size(lines)), F.filter(backward, lambda s: s["start"] >= 0))

    return let(before, lambda sums: let(powers, lambda steps: runs(sums, steps)))


def passages(text: Column, border_every: int, passage_chars: int, passage_words: int) -> Column:
    """All passages of a text that may be repeated: an array of ``start``, ``n`` (lines) and ``hash``."""

    def found(lines: Column) -> Column:
        long = lambda c: (c["n"] > 1) | (F.char_length(F.get(lines, c["start"])) >= passage_chars)
        spans = F.concat(F.filter(line_chunks(lines, border_every, passage_chars), long), shortest_runs(lines, passage_words))
        hashed = lambda h: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["n"].alias("n"), F.xxhash64(F.slice(h, s["start"] + 1, s["n"])).alias("hash")))
        return let(F.transform(lines, lambda line: F.xxhash64(line)), hashed)

    return let(F.split(text, "\n"), found)


def repeated_lines(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """The lines of each row (``doc_id``, ``row``) that stand in an earlier place too, as ``drops``.

    ``spans`` has the passages of the rows.
    """
    # A passage that is found in two ways is still one place.
    at = F.xxhash64("doc_id", "row", "start")
    repeated = stored(spans.groupBy("hash").agg(F.min(at).alias("a"), F.max(at).alias("b")).where("a < b").select("hash"), "repeated-passages")
    found = stored(spans.join(sized(repeated), "hash"), "passage-places")
    place = F.struct("doc_id", "row", "start")
    first = stored(found.groupBy("hash").agg(F.min(place).alias("first")), "first-places")
    again = found.join(sized(first), "hash").where(~place.eqNullSafe(F.col("first")))

    # Where a passage overlaps its own first occurrence, only the lines after that one are repeated.
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row") == F.col("first.row"))
    inside = F.when(own, F.greatest(F.col("first.start") + F.col("n") - F.col("start"), F.lit(0))).otherwise(0)
    span = F.struct((F.col("start") + inside).alias("start"), (F.col("n") - inside).alias("n"))
    shift = (F.col("start") - F.col("first.start")).alias("shift")
    again = again.select("doc_id", "row", F.col("first.doc_id").alias("from_id"), F.col("first.row").alias("from_row"), shift, span.alias("span"))

    # Passages that lie side by side in both rows are compared as one run of lines.
    runs = again.groupBy("doc_id", "row", "from_id", "from_row", "shift").agg(
        F.min("span.start").alias("low"), F.max(F.col("span.start") + F.col("span.n")).alias("high"), F.collect_set("span").alias("spans")
    )
    runs = stored(runs.withColumn("source", F.struct((F.col("low") - F.col("shift")).alias("low"), (F.col("high") - F.col("low")).alias("n"))), "repeated-runs")
    texts = rows.select("doc_id", "row", "text")

    def of_row(table: DataFrame, id_col: str, row_col: str) -> DataFrame:
        """``table`` with the lines of the row that it names."""
        named = table.withColumnsRenamed({id_col: "named_id", row_col: "named_row"})
        some = texts.join(sized(named.select("named_row").distinct()), F.col("row") == F.col("named_row"), "left_semi").dropDuplicates(["doc_id", "row"])
        met = some.join(named, (F.col("row") == F.col("named_row")) & F.col("doc_id").eqNullSafe(F.col("named_id")))
        return met.withColumn("lines", F.split("text", "\n")).drop("named_id", "named_row", "text")

    sources = stored(runs.groupBy("from_id", "from_row").agg(F.collect_set("source").alias("sources")), "run-sources")
    cut = F.transform("sources", lambda s: F.struct(s.alias("source"), F.slice("lines", s["low"] + 1, s["n"]).alias("first_lines")))
    cut = of_row(sources, "from_id", "from_row").select(F.col("doc_id").alias("s_id"), F.col("row").alias("s_row"), F.inline(cut))
    cut = cut.withColumnRenamed("source", "s")
    same = (F.col("from_row") == F.col("s_row")) & F.col("from_id").eqNullSafe(F.col("s_id")) & (F.col("source") == F.col("s"))
    wanted = runs.join(cut, same).groupBy("doc_id", "row").agg(F.collect_list(F.struct("low", "spans", "first_lines")).alias("runs"))
    wanted = stored(wanted, "runs-to-compare")

    def equal(run: Column) -> Column:
        first_lines = lambda s: F.slice(run["first_lines"], s["start"] - run["low"] + 1, s["n"])
        return F.filter(run["spans"], lambda s: F.slice("lines", s["start"] + 1, s["n"]) == first_lines(s))

    lines = F.transform(F.flatten(F.transform("runs", equal)), lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1))
    return of_row(wanted, "doc_id", "row").select("doc_id", "row", F.array_distinct(F.flatten(lines)).alias("drops"))


def remove_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", border_every: int = BORDER_EVERY,
    passage_chars: int = PASSAGE_CHARS, keep_columns: bool = False, passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``text`` without repeated passages, ``n_lines`` and ``n_removed`` (lines).

    A passage is any run of whole lines with more than ``passage_words`` words, a line of ``passage_chars``
    or more, or a chunk of several lines.  The occurrence in the smallest document id, and there the
    first, stays; null ids come first.  Exact copies of a document lose all such passages and may end up
    empty; a null text stays null and has no lines.  Rows that share an id and a text are copies of one
    row: all of them keep what the first keeps.  Rows that share an id or have none, but differ in text,
    are documents of their own.  An empty table gives no rows.  Other columns are left out, or with
    ``keep_columns`` put into a struct ``other``.
    """
    own = [F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")]
    others = [c for c in docs.columns if c not in (id_col, text_col)] if keep_columns else []
    rows = docs.select(*own, *([F.struct(*(F.col(f"`{c}`") for c in others)).alias("other")] if others else []))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    found = passages(F.col("text"), border_every, passage_chars, passage_words)
    drops = stored(repeated_lines(rows, stored(rows.select("doc_id", "row", F.inline(found)), "passages")), "dropped-lines")
    drops = drops.select(F.col("doc_id").alias("drop_id"), F.col("row").alias("drop_row"), "drops")

    joined = rows.join(sized(drops), (F.col("row") == F.col("drop_row")) & F.col("doc_id").eqNullSafe(F.col("drop_id")), "left")
    lines = F.split("text", "\n")
    left = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("drops")), lambda i: F.get(x, i))
    return joined.select(
        "doc_id",
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(let(lines, left), "\n")).alias("text"),
        F.greatest(F.coalesce(F.size(lines), F.lit(0)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_removed"),
        *(["other"] if others else []),
    )
