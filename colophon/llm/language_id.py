"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of bytes, the strongest response of each filter in a
window is kept, and a softmax layer turns these into language probabilities.  The network is trained
in numpy on a bounded sample of labelled documents and applied to all windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from colophon.llm.frames import sized, stored, worker_state

#: Bytes of a window; the last one of a text is filled up with zeros.
WINDOW = 256
#: Widths of the filters, in bytes, and how many there are of each.
WIDTHS, FILTERS = (2, 3, 4), 16
EMBEDDING = 8
#: The training sample: at most so many documents of each language, and windows of each document.
SAMPLE_DOCS, SAMPLE_WINDOWS = 1500, 3
#: The sample of each language is first chosen in so many parts.
SAMPLE_PARTS = 64
EPOCHS, BATCH, STEP = 6, 64, 0.003
#: What texts without a letter get.
UNDETERMINED = "und"


class Network(NamedTuple):
    languages: list[str]
    #: Response of every filter to each byte at each place under it: place x byte x filter.
    responses: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def windows_of(text: str) -> np.ndarray:
    data = text.encode()
    size = max(1, -(-len(data) // WINDOW)) * WINDOW
    return np.frombuffer(data.ljust(size, b"\0"), "u1").reshape(-1, WINDOW)


def _pooled(responses: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each filter in each window, and where it starts."""
    places = len(responses)
    last = WINDOW - places + 1
    total = responses[0][windows[:, :last]]
    for i in range(1, places):
        total += responses[i][windows[:, i : i + last]]
    return total.max(axis=1), total


def log_probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    out = []
    for i in range(0, len(windows), 32):
        pooled, _ = _pooled(net.responses, windows[i : i + 32])
        logits = np.maximum(pooled + net.bias, 0) @ net.weights + net.offsets
        logits -= logits.max(axis=1, keepdims=True)
        out.append(logits - np.log(np.exp(logits).sum(axis=1, keepdims=True)))
    return np.concatenate(out)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> Network:
    """Train with Adam on cross entropy; languages weigh the same, however many windows they have."""
    rng, places, n = np.random.default_rng(seed), max(WIDTHS), FILTERS * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS)[None, :] > np.arange(places)[:, None]  # places under each filter
    shapes = {"embed": (256, EMBEDDING), "filters": (places, EMBEDDING, n), "bias": (n,), "weights": (n, len(languages)), "offsets": (len(languages),)}
    p = {k: (rng.normal(0, 0.3, s) if len(s) > 1 else np.zeros(s)).astype("f4") for k, s in shapes.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    counts = np.bincount(labels, minlength=len(languages))
    share = (len(labels) / (len(languages) * np.maximum(counts, 1))).astype("f4")
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), BATCH):
            x, y = windows[order[i : i + BATCH]], labels[order[i : i + BATCH]]
            filters = p["filters"] * reach[:, None, :]
            _, total = _pooled(np.einsum("be,pef->pbf", p["embed"], filters), x)
            at = total.argmax(axis=1)
            hidden = np.take_along_axis(total, at[:, None, :], axis=1)[:, 0] + p["bias"]
            active = np.maximum(hidden, 0)
            logits = active @ p["weights"] + p["offsets"]
            prob = np.exp(logits - logits.max(axis=1, keepdims=True))
            prob /= prob.sum(axis=1, keepdims=True)
            prob[np.arange(len(y)), y] -= 1
            error = prob * share[y][:, None] / len(y)
            back = (error @ p["weights"].T) * (hidden > 0)
            grads = {"weights": active.T @ error, "offsets": error.sum(axis=0), "bias": back.sum(axis=0), "embed": np.zeros_like(p["embed"]), "filters": np.zeros_like(p["filters"])}
            for k in range(places):  # only the strongest place of each filter passes an error on
                seen = np.take_along_axis(x, at + k, axis=1)
                grads["filters"][k] = np.einsum("bfe,bf->ef", p["embed"][seen], back) * reach[k]
                np.add.at(grads["embed"], seen, back[:, :, None] * filters[k].T[None])
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p[k] -= STEP * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    responses = np.einsum("be,pef->pbf", p["embed"], p["filters"] * reach[:, None, :])
    return Network(languages, np.ascontiguousarray(responses, "f4"), p["bias"], p["weights"], p["offsets"])


def train(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS,
    sample_windows: int = SAMPLE_WINDOWS,
) -> Network:
    """Fit a network on at most ``sample_docs`` documents of each language, chosen by a hash of their id, and
    ``sample_windows`` windows of each, evenly spaced.  Both bound the sample, which is fitted in one process.

    Rows without label or text are left out; without any labelled row the network knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = rows.where("lang is not null and text is not null and doc_id is not null")
    chosen = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SAMPLE_PARTS)).alias("part"))
    for own in (["lang", "part"], ["lang"]):  # first in parts, so that no task ranks a whole language
        order = Window.partitionBy(*own).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs)
    chosen = stored(chosen.select("doc_id").distinct(), "language-sample")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, langs = [], []
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                windows = windows_of(text.as_py())
                picked = np.unique(np.linspace(0, len(windows) - 1, sample_windows).astype(int))
                found += [windows[i].tobytes() for i in picked]
                langs += [lang] * len(picked)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(langs, pa.string())], ["window", "lang"])

    sample = usable.join(sized(chosen), "doc_id").select("text", "lang").mapInArrow(cut, "window binary, lang string").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("window", "ascending")])
    langs = sample.column("lang").to_pylist()
    languages = sorted(set(langs))
    windows = np.frombuffer(b"".join(sample.column("window").to_pylist()), "u1").reshape(-1, WINDOW)
    labels = np.array([languages.index(x) for x in langs], int)
    return fit(windows, labels, languages)


def predict(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), from all windows of the text.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or no language was
    learned.  Rows are judged one by one; an empty table gives no rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state("languages", lambda: None)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                if not net.languages or not any(map(str.isalpha, text)):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                mean = np.exp(log_probabilities(net, windows_of(text)).mean(axis=0, dtype="f8"))
                langs.append(net.languages[int(mean.argmax())])
                scores.append(float(mean.max() / mean.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
