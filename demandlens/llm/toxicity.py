"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

Each n-gram has a log-count ratio: how much more often toxic training texts
hold it than others. A linear classifier is trained on the n-grams that a text
holds, each scaled by its ratio, so that telling n-grams lead from the start
and common ones hardly count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.textscan import SEPARATORS, mix, pieces, word_table
from demandlens.llm.training import SAMPLE_TASKS, labelled_texts, logistic_regression, sigmoid
from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage

GRAM_SIZES = (5, 6)
# N-grams are hashed to this many features.
FEATURES = 1 << 20
# Labelled texts used at most.
TRAINING_TEXTS = 20_000
# A feature needs this many training texts and this much of a ratio to be used.
LEAST_TEXTS = 5
LEAST_RATIO = 1.5


def character_grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and feature of every n-gram of characters, for each size. A-Z count
    as lower case, anything in ASCII but letters and digits as a blank, and
    grams never cross texts."""
    plain = word_table(SEPARATORS)[data]
    plain[plain == 0] = 32
    lowered = plain.tobytes().decode("utf-8", "replace")
    characters = np.frombuffer(lowered.encode("utf-32-le"), np.uint32).astype(np.uint64)
    edges = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
    for size in GRAM_SIZES:
        count = len(characters) - size + 1
        if count <= 0:
            continue
        codes = np.zeros(count, np.uint64)
        for i in range(size):
            codes = codes * np.uint64(0x100000001B3) + characters[i:i + count]
        inside = text[:count] == text[size - 1:]
        yield text[:count][inside], (mix(codes[inside]) >> np.uint64(44)).astype(np.int64)


def held(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of a text once."""
    both = np.unique(text * FEATURES + feature)
    return both // FEATURES, both % FEATURES


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training texts with each feature, by label, and texts in all."""
    counts, texts = np.zeros((2, FEATURES), np.uint16), np.zeros(2, np.int64)
    for batch in batches:
        labels = batch.column(1).to_numpy()
        texts += np.bincount(labels, minlength=2)
        for begin, end, data, offsets in pieces(batch.column(0)):
            for text, feature in character_grams(data, offsets):
                text, feature = held(text, feature)
                for label in (0, 1):
                    counts[label] += np.bincount(feature[labels[begin + text] == label], minlength=FEATURES).astype(np.uint16)
    yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(texts), pa.array([c.tobytes() for c in counts])],
                                     names=["label", "texts", "counts"])


def _select(place):
    """The used features of each training text, as positions in ``place``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(0)):
                found = [held(t[keep], f[keep]) for t, f in character_grams(data, offsets) for keep in [place.value[f] >= 0]]
                text, feature = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(1, end - begin))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[begin:end], pa.array([x.astype(np.int32).tobytes() for x in np.split(place.value[feature[order]], cuts)])],
                    names=["label", "features"])
    return run


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(1)):
                total = np.full(end - begin, bias)
                for text, feature in character_grams(data, offsets):
                    keep = weights[feature] != 0
                    text, feature = held(text[keep], feature[keep])
                    total += np.bincount(text, weights[feature], end - begin)
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(sigmoid(total))], names=["doc_id", "score"])
    return run


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = TRAINING_TEXTS,
          id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float]:
    """Weight of each feature and the bias, from at most ``most`` labelled texts.
    Without texts of both labels every weight is 0."""
    prepare_workers(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    sample = cut_lineage(labelled_texts(docs, labels, label_col, most, id_col, text_col))
    counts, texts = np.zeros((2, FEATURES)), np.zeros(2)
    # Each task returns counts of every feature, so the number of tasks bounds what the driver receives.
    for row in sample.coalesce(SAMPLE_TASKS).mapInArrow(_count, "label long, texts long, counts binary").collect():
        counts[row.label] += np.frombuffer(row.counts, np.uint16)
        texts[row.label] += row.texts
    weights = np.zeros(FEATURES, np.float32)
    if not texts.all():
        return weights, float(np.log((texts[1] + 1) / (texts[0] + 1)))
    ratio = np.log((counts[1] + 1) / (texts[1] + 2)) - np.log((counts[0] + 1) / (texts[0] + 2))
    used = np.flatnonzero((counts.sum(0) >= LEAST_TEXTS) & (np.abs(ratio) >= LEAST_RATIO))
    place = np.full(FEATURES, -1, np.int32)
    place[used] = np.arange(len(used))
    rows = sample.mapInArrow(_select(broadcast(place)), "label int, features binary").toPandas()
    features = [np.frombuffer(x, np.int32) for x in rows["features"]]
    row = np.repeat(np.arange(len(rows)), [len(x) for x in features])
    column = np.concatenate(features)
    target = np.eye(2)[rows["label"].to_numpy()]
    fitted, bias = logistic_regression(row, column, ratio[used][column], target, len(used))
    weights[used] = (fitted[:, 1] - fitted[:, 0]) * ratio[used]
    return weights, float(bias[1] - bias[0])


def toxicity(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score (0 to 1, higher is more toxic) of every whole text: doc_id, score.

    An empty or null text has no n-grams and gets the model's base rate.
    Repeated rows are scored alike, a null id is carried, other columns are
    ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")
