"""Operators in Spark expressions against plain Python, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from colophon.llm import chat, line_chunks, phrase_index, quality

SENTENCE = "it is the time of the year that we all have to go to town with a friend who is not from here and"
TEXTS = [None, "", " \n\t", "word", SENTENCE, (SENTENCE + "\n") * 3, "ÉA b\x0bc #$% " * 30, "x " * 9000, "THE!! END!! " * 20]


def _docs(spark, texts, **more):
    rows = [(i, t, 7, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, term string")


def test_quality_counts_and_verdicts(spark):
    got = {r.doc_id: r for r in quality.judge_quality(_docs(spark, TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert got[4].kept and not got[0].kept and not got[8].kept and got[8].broken_rules
    assert quality.judge_quality(_docs(spark, TEXTS).limit(0)).count() == 0


def test_chat_reads_back_exactly(spark):
    # Made-up turns: control strings and half ones inside texts, repeated rows, missing values.
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<\\|b<"), (1, 2, "assistant", "|im_end|>"),
        (1, 3, "assistant", ""), (1, 3, "assistant", ""), (2, 0, None, None), (3, None, "assistant", "é\n<"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df)
    got = {r.conv_id: r for r in chat.formatted_digest(formatted).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {r.conv_id: r.formatted for r in formatted.collect()}[1].count("<|im_start|>") == 2  # adjacent turns share a block


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(f"line {i} of a passage that many pages share" for i in range(30))
    long_line = "one line that is long enough to be a passage by itself " * 5
    texts = [f"own a\n{passage}\nend a", f"other b\nb again\n{passage}\nend b", f"c\n{long_line}\nd", f"e\n{long_line}\nf", None, "", "c\nd"]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(_docs(spark, texts)).collect()}
    assert [got[i].text for i in (0, 2, 4, 5, 6)] == [texts[i] for i in (0, 2, 4, 5, 6)]
    assert got[3].text == "e\nf" and got[3].n_removed == 1
    assert got[1].n_removed == 30 and got[1].text == "other b\nb again\nend b"


def test_passages_go_from_their_first_line_to_their_last(spark):
    rng, texts = random.Random(6), []
    new = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(9)) + " word" * rng.choice((0, 2, 9, 30)) for _ in range(n)]
    for _ in range(12):
        passage = [*new(12), "", *new(3)]
        texts += [[*new(rng.randrange(4)), *passage, *new(rng.randrange(4))] for _ in range(3)]
        texts.append([*new(2), *passage[4:], *new(2)])
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(_docs(spark, ["\n".join(t) for t in texts])).collect()}
    seen = set()
    for i, lines in enumerate(texts):
        left = [x for x in lines if x not in seen or not x]
        assert [x for x in got[i].text.split("\n") if x] == [x for x in left if x]
        assert got[i].n_lines == len(lines) and got[i].n_removed == len(lines) - len(got[i].text.split("\n")) * (got[i].text != "")
        seen |= set(lines)


def test_running_sums_over_blocks(spark):
    rows = [(i, list(range(n))) for i, n in enumerate((0, 1, 63, 64, 65, 128, 5000))] + [(9, None)]
    sums = spark.createDataFrame(rows, "i int, x array<int>").select("x", line_chunks.running_sums(F.col("x")).alias("sums"))
    for row in sums.collect():
        assert row.sums == (None if row.x is None else [sum(row.x[:k]) for k in range(len(row.x) + 1)])


def test_a_passage_repeated_in_one_text_stays_once(spark):
    line = "ten words " * 5
    (got,) = line_chunks.remove_repeated_chunks(_docs(spark, ["\n".join([line] * 40)]), border_every=10**9).collect()
    assert got.text == "\n".join([line] * 6) and got.n_removed == 34


def test_texts_that_share_an_id_or_have_none_lose_only_their_own_repeats(spark):
    one, two = "a line that stands twice " * 10, "a line that stands once " * 10
    texts = [one, f"start\n{one}", f"begin\n{two}"]
    for doc_id in (None, 5):
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
        left = [r.text for r in line_chunks.remove_repeated_chunks(docs).collect()]
        assert texts[2] in left and sum(one in t for t in left) == 1


def test_phrases_found_word_for_word(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    texts = [f"so {item.upper()}, yes", "alpha beta gamma delta epsilon zeta eta theta iota", f"{item} {item}", None, "", "tiny item", "mu lambda alpha"]
    items = spark.createDataFrame([(1, item, 0), (2, "Tiny item!", 0), (3, None, 0), (4, item, 0)], "item_id long, text string, doc_id int")
    got = {r.doc_id: r for r in phrase_index.find_contamination(_docs(spark, texts), items).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items) for i in range(7)] == [(14, 12, 2), (9, 0, 0), (24, 24, 2), (0, 0, 0), (0, 0, 0), (2, 2, 1), (3, 0, 0)]
    assert got[0].items_sha256 == hashlib.sha256(b"1,4").hexdigest()
