"""Each pipeline stage on a few made-up rows, with missing and shared ids, repeated rows and clashing column names."""

import random

import pytest

import corpus_pipeline as pipeline
from colophon.llm import phrase_index

ENGLISH = "the people of the town went to the market and bought bread for the children who were at home"
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def _table(spark, rows):
    """Documents with columns named like those that stages use."""
    schema = "doc_id long, text string, lang string, n_chars long, row long, matching_row string, rejected_key long, `0` int"
    return spark.createDataFrame([(i, t, "en", len(t or ""), 7, "m", 1, 0) for i, t in rows], schema)


def _left(docs, stage, spark, tables_dir=""):
    out = stage(spark, docs, tables_dir)
    assert out.columns == docs.columns
    assert stage(spark, docs.limit(0), tables_dir).count() == 0
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in out.select("doc_id", "text").collect())


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    one, two, three = (" ".join(word() for _ in range(60)) for _ in range(3))
    rows = [(1, one), (1, one), (None, one + " end"), (2, two), (2, three), (3, None), (None, ""), (None, two)]
    left = _left(_table(spark, rows), pipeline.remove_near_duplicates, spark)
    texts = [t for _, t in left]
    assert len(left) == 5 and sum(t in (one, one + " end") for t in texts if t) == 1
    assert texts.count(two) == 1 and (2, three) in left and (3, None) in left and (-1, "") in left


def test_benchmark_text_goes_whatever_its_id(spark, out_dir):
    spark.createDataFrame([("a", ITEM), ("b", None)], "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    half = ITEM.split()
    rows = [(None, f"so {ITEM}"), (7, " ".join(half[:6])), (7, "x x x x x x " + " ".join(half[6:])), (8, ITEM), (8, ITEM), (9, None), (None, "clean")]
    left = _left(_table(spark, rows), pipeline.remove_benchmark_text, spark, out_dir)
    assert left == sorted([(7, rows[1][1]), (7, rows[2][1]), (9, None), (-1, "clean")], key=lambda r: r[0])


def test_repeated_lines_go_and_counts_follow(spark):
    passage = "\n".join(f"line {i} of a passage that many pages share" for i in range(20))
    docs = _table(spark, [(1, passage), (2, f"own\n{passage}"), (3, passage), (4, None)])
    out = {r.doc_id: r for r in pipeline.remove_repeated_lines(spark, docs, "").collect()}
    assert out[1].text == passage and out[2].text == "own" and out[2].n_chars == 3 and 3 not in out


def test_languages_and_tokens(spark):
    docs = _table(spark, [(i, f"{ENGLISH} {i}") for i in range(40)] + [(None, "12 34"), (50, None)])
    assert len(_left(docs, pipeline.identify_language, spark)) == 40
    ids = pipeline.encode_tokens(spark, docs, "").collect()
    assert len(ids) == 42 and sum(len(r.ids) == 0 for r in ids) == 1


@pytest.mark.parametrize("phrase_words", [2, 10])
def test_hits_match_a_search_in_plain_python(spark, phrase_words):
    rng = random.Random(phrase_words)
    text = lambda n: [rng.choice("abcd" if phrase_words == 2 else "ab") for _ in range(n)]
    items = [text(rng.randrange(0, 16)) for _ in range(8)]
    docs = [text(rng.randrange(0, 60)) + rng.choice(items) + text(5) for _ in range(40)]
    expected = []
    for words in docs:
        hit, found = set(), set()
        for k, item in enumerate(items):
            n = min(phrase_words, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == item[i : i + n]:
                        hit |= set(range(at, at + n))
                        found.add(k)
        expected.append((len(words), len(hit), len(found)))
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(t)], f"{name} long, text string") for t, name in ((docs, "doc_id"), (items, "item_id"))]
    got = phrase_index.find_contamination(*frames, phrase_words=phrase_words).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items) for r in got] == expected
