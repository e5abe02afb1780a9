"""Quality rules: a threshold table compiled into one Spark projection, without user functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from colophon.llm.frames import let, split_words

#: Words of a repeated passage; a text in which more than 30 % of the words lie in such passages fails.
PASSAGE_WORDS = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be by this at from or an have not "
    "le la les de des du un une et en que qui dans pour par sur est au aux avec il elle "
    "der die das und den dem ein eine ist nicht mit von zu auf im sich für des "
    "el los las y del por con para se lo como su al no es"
).split()


class Rule(NamedTuple):
    """A document passes if ``at_least <= measure <= at_most``; None leaves a side open."""

    measure: str
    at_least: float | None
    at_most: float | None


RULES = (
    Rule("n_words", 20, None),
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_share", None, 0.1),
    Rule("shout_share", None, 0.1),
    Rule("upper_share", None, 0.4),
    Rule("stop_share", 0.06, None),
    Rule("dup_line_share", None, 0.5),
    Rule("repeat_share", None, 0.3),
)


def repeated_words(words: Column, size: int = PASSAGE_WORDS) -> Column:
    """Number of words in runs of ``size`` words that occur at least twice in the array, the first included."""

    def runs(h: Column) -> Column:
        at = lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, size)))
        return F.when(F.size(h) < size, F.array().cast("array<bigint>")).otherwise(F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - size + 1, F.lit(0))), at))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - s, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(pairs: Column) -> Column:
        same = lambda p, i, step: F.coalesce(F.get(pairs, i + step)["h"] == p["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda p, i: same(p, i, -1) | same(p, i, 1)), lambda p: p["i"]))

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(let(pairs, repeated), covered))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), runs), count)


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and ratios of every whole text; a null text measures as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")).cast("long")
    per = lambda count, of: F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .select("doc_id", "text", split_words(F.col("text")).alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            chars(r"[^#*$%&|<>]+").alias("n_symbols"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            chars(r"[^!?]+").alias("n_shouts"),
            chars(r"[^\p{Lu}]+").alias("n_upper"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )
        .withColumns({
            "mean_word_chars": per("word_chars", "n_words"), "symbol_share": per("n_symbols", "n_words"),
            "shout_share": per("n_shouts", "n_words"), "upper_share": per("n_upper", "word_chars"),
            "stop_share": per("n_stop_words", "n_words"), "dup_line_share": per("n_dup_lines", "n_lines"),
            "repeat_share": per("n_repeat_words", "n_words"),
        })
    )


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the measures whose rule a row breaks, as one array column."""
    def broken(rule: Rule) -> Column:
        low = F.lit(False) if rule.at_least is None else F.col(rule.measure) < rule.at_least
        high = F.lit(False) if rule.at_most is None else F.col(rule.measure) > rule.at_most
        return F.when(low | high, F.lit(rule.measure))

    return F.array_compact(F.array(*map(broken, rules)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the measures that broke a rule.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated passages.  ``kept``: the base
    passed and no rule is broken.  Null and empty texts have no words and fail; every row is judged
    by itself, so repeated rows get equal verdicts; an empty table gives no rows; other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality_measures(docs, id_col, text_col).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size(compile_rules(rules)) == 0)).alias("kept"),
        compile_rules(rules).alias("broken_rules"),
    )
