"""Benchmark decontamination with a distributed positional inverted index.

The index holds a posting (term, row, position) for every training word that also occurs in
the test items.  A phrase is looked up from its rarest terms: their position lists, shifted by each
term's place in the phrase, are intersected, and only what is left is checked term by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from colophon.llm.frames import ascii_lower, sized, split_words, stored

#: Words of a phrase; a shorter item is one phrase as a whole.
PHRASE_WORDS = 10
#: So many of a phrase's rarest terms are intersected before the others are looked up.
RAREST = 3
#: Rarest words of an item that lie within so many words of each other are a proximity match.
NEAR_WORDS = 30

#: ASCII characters that separate words: all but digits and letters (upper case is lowered before).
SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands behind the last word of each document, so that its position is the number of words.
END = ""


def words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS, SEPARATOR_RUN)


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of ``terms`` (column ``term``) in whole texts: ``term_id``, ``row`` and ``pos``.

    Every row of the table gets a ``row`` number of its own, whatever its id.  Its end mark (the posting of
    ``END``) carries its ``doc_id``.
    """
    end = docs.sparkSession.createDataFrame([(END,)], "term string")
    wanted = stored(terms.select("term").distinct().union(end), "index-terms").withColumn("term_id", F.xxhash64("term"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tokens = rows.select("row", "doc_id", F.posexplode(F.concat(words(F.col("text")), F.array(F.lit(END)))).alias("pos", "term"))
    own_id = F.when(F.col("term") == END, F.col("doc_id")).alias("doc_id")
    return stored(tokens.join(sized(wanted), "term").select("term_id", "row", "pos", own_id), "postings")


def phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Every distinct phrase of the items: ``phrase_id``, its ``words`` and the ``items`` that hold it."""
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - phrase_words + 1, F.lit(1)))
    cut = items.where(n > 0).select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, phrase_words))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item_id").alias("items")).withColumn("phrase_id", F.xxhash64("words"))


def by_rarity(phrases_or_items: DataFrame, key: str, index: DataFrame) -> DataFrame:
    """The terms of each phrase with place (``at``), phrase length and ``rank`` from the rarest on.

    Phrases with a term that no document has are left out.
    """
    counts = index.groupBy("term_id").agg(F.count("*").alias("n_postings"))
    terms = phrases_or_items.select(key, F.size("words").alias("n"), F.posexplode("words").alias("at", "term")).withColumn("term_id", F.xxhash64("term"))
    known = terms.join(counts, "term_id")
    own = Window.partitionBy(key)
    return (
        known.withColumn("found", F.count("*").over(own)).where("found = n")
        .withColumn("rank", F.row_number().over(own.orderBy("n_postings", "at")))
        .select(key, "term_id", "at", "n", "rank")
    )


def exact_matches(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """Where phrases occur word for word: ``row``, ``phrase_id``, ``start`` and length ``n``."""
    place = ["row", "phrase_id", "n", "start"]
    rare = ranked.where(F.col("rank") <= RAREST)
    shifted = index.join(sized(stored(rare, "rare-terms")), "term_id").withColumn("start", F.col("pos") - F.col("at"))
    met = shifted.groupBy(*place).agg(F.count("*").alias("m")).where(F.col("m") == F.least("n", F.lit(RAREST))).drop("m")
    met = stored(met, "phrase-candidates")
    rest = ranked.where(F.col("rank") > RAREST).select("phrase_id", "term_id", "at")
    expected = stored(
        met.where(F.col("n") > RAREST).join(rest, "phrase_id").select(*place, "term_id", (F.col("start") + F.col("at")).alias("pos")), "phrase-rest"
    )
    seen = index.join(sized(expected.select("row", "term_id", "pos").distinct()), ["row", "term_id", "pos"])
    full = expected.join(seen, ["row", "term_id", "pos"]).groupBy(*place).agg(F.count("*").alias("m")).where(F.col("m") == F.col("n") - RAREST)
    return full.select(*place).union(met.where(F.col("n") <= RAREST).select(*place))


def near_matches(index: DataFrame, ranked_items: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """Documents in which an item's three rarest words lie within ``near_words`` words, in any order."""
    rare = ranked_items.where((F.col("rank") <= RAREST) & (F.col("n") >= RAREST)).select("item_key", "term_id", "rank")
    places = index.join(sized(stored(rare, "rare-item-terms")), "term_id")
    met = places.groupBy("row", "item_key").agg(F.count_distinct("rank").alias("terms")).where(F.col("terms") == RAREST).drop("terms")
    so_far = Window.partitionBy("row", "item_key").orderBy("pos", "rank").rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.last(F.when(F.col("rank") == r, F.col("pos")), ignorenulls=True).over(so_far) for r in range(1, RAREST + 1)]
    spans = places.join(met, ["row", "item_key"]).select("row", "item_key", "pos", F.array(*latest).alias("latest"))
    whole = ~F.exists("latest", lambda p: p.isNull())
    return spans.where(whole & (F.col("pos") - F.array_min("latest") < near_words)).select("row", "item_key").distinct()


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", phrase_words: int = PHRASE_WORDS,
) -> DataFrame:
    """One row per document: words inside any phrase of a test item, and the items found.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted ids, comma-
    joined), ``contaminated`` and ``n_near_items`` (items whose rarest words lie close together).
    Null and empty texts have no words; items without words match nothing.  Every row is
    judged by itself, also if it has no id or shares it.  Other columns are ignored.
    """
    texts = items.select(F.col(item_id).cast("string").alias("item_id"), words(F.col(item_text)).alias("words"))
    texts = stored(texts.withColumn("item_key", F.xxhash64("item_id", "words")).distinct(), "test-items")
    index = build_index(docs, texts.select(F.explode("words").alias("term")), id_col, text_col)
    cut = stored(phrases(texts, phrase_words), "phrases")
    matches = stored(exact_matches(index, by_rarity(cut, "phrase_id", index)), "phrase-matches")

    covered = matches.select("row", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("pos")).distinct()
    hits = covered.groupBy("row").agg(F.count("*").alias("n_hit"))
    named = matches.select("row", "phrase_id").distinct().join(cut.select("phrase_id", F.explode("items").alias("item_id")), "phrase_id")
    found = named.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    near = near_matches(index, by_rarity(texts, "item_key", index)).groupBy("row").agg(F.count("*").alias("n_near_items"))

    lengths = index.where(F.col("term_id") == F.xxhash64(F.lit(END))).select("row", "doc_id", F.col("pos").cast("long").alias("n_words"))
    facts = hits.join(found, "row", "full").join(near, "row", "full")
    none = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    all_items = F.coalesce("items", F.array().cast("array<string>"))
    return lengths.join(facts, "row", "left").select(
        "doc_id", "n_words", none("n_hit"), F.size(all_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(all_items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), none("n_near_items"),
    )
