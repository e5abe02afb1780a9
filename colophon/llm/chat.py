"""Chat formatting: one training text per conversation, with a loss mask, in Spark expressions only.

A block ``<|im_start|>role<|im_sep|>text<|im_end|>`` holds a run of adjacent turns of one role;
``<|im_part|>`` stands between the turns of a block.  Control strings inside texts and roles are
escaped by one backslash after the ``<``, so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, SEP, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_part|>", "<|im_end|>"
#: A place inside a text where a control string ends or begins.
EDGE = r"(?:(?<=<\|im_(?:start|sep|part|end)\|>)|(?=<\|im_(?:start|sep|part|end)\|>))(?!\z)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Return ``conv_id``, ``formatted`` and ``loss_runs`` per conversation.

    ``loss_runs`` covers ``formatted`` from left to right: each run has its length in characters and
    whether a model learns from it (the texts of ``learned_role`` only).  Turns go by number; null
    numbers come first and equal ones by role, then text; repeated rows are separate turns.  Null
    roles and texts count as empty, a null ``conv_id`` is a conversation of its own.
    An empty table gives no rows; other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), escape(F.col(role)).alias("role"), escape(F.col(text)).alias("text")).alias("t"),
    )
    turn_list = F.sort_array(F.collect_list("t"))
    grouped = rows.groupBy("conv_id").agg(turn_list.alias("turns"))

    def run(value: Column, learned: Column) -> Column:
        return F.struct(value.alias("text"), learned.alias("learned"))

    fixed = F.lit(False)

    def pieces(all_turns: Column) -> Column:
        def of_turn(t: Column, i: Column) -> Column:
            joins = F.coalesce(F.get(all_turns, i - 1)["role"] == t["role"], fixed)
            ends = ~F.coalesce(F.get(all_turns, i + 1)["role"] == t["role"], fixed)
            head = F.when(joins, F.array(run(F.lit(PART), fixed))).otherwise(
                F.array(run(F.lit(START), fixed), run(t["role"], fixed), run(F.lit(SEP), fixed))
            )
            tail = F.when(ends, F.array(run(F.lit(END), fixed))).otherwise(F.slice(F.array(run(F.lit(END), fixed)), 1, 0))
            return F.concat(head, F.array(run(t["text"], t["role"] == learned_role)), tail)

        return F.filter(F.flatten(F.transform(all_turns, of_turn)), lambda p: p["text"] != "")

    # The turns are bound as a lambda variable, so that looking at a neighbour does not sort them anew.
    cut = grouped.select("conv_id", F.flatten(F.transform(F.array("turns"), pieces)).alias("pieces"))
    return cut.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(F.char_length(p["text"]).alias("n_chars"), p["learned"].alias("learned"))).alias("loss_runs"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of (role, text)."""

    def of_block(block: Column) -> Column:
        fields = F.split(F.substr(block, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.transform(
            F.split(F.get(fields, F.lit(1)), r"<\|im_part\|>"),
            lambda part: F.struct(unescape(F.get(fields, F.lit(0))).alias("role"), unescape(part).alias("text")),
        )

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, of_block))


def read_learned_text(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped, in order with nothing between.

    Runs meet at control strings, so cutting there gives one piece for each run; a piece whose
    length differs from its run's would mean a mask of another text and raises an error.
    """
    pairs = F.arrays_zip(F.split(formatted, EDGE).alias("piece"), loss_runs.alias("run"))
    texts = F.transform(
        pairs,
        lambda p: F.when(~F.coalesce(F.char_length(p["piece"]) == p["run"]["n_chars"], F.lit(False)), F.raise_error(F.lit("the loss mask does not fit the text")).cast("string"))
        .when(p["run"]["learned"], unescape(p["piece"]))
        .otherwise(F.lit("")),
    )
    return F.when(formatted == "", F.lit("")).otherwise(F.array_join(texts, ""))


def formatted_digest(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from the output of ``format_conversations``."""
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_runs")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
