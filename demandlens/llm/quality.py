"""Text quality by a vote of the most similar labelled texts.

Texts are compared by their style: patterns of letter case, digits, blanks and
punctuation, and how often words come again soon. Weighted pattern counts are
reduced to a few latent dimensions (latent semantic analysis), fitted on a
bounded sample of labelled texts. The sample's vectors go to every task. Each
document's cosine with all of them is computed exactly, in blocks, and the
nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.textscan import mix, pieces, running_hash, span_hash, word_table, words
from demandlens.llm.training import labelled_texts
from demandlens.llm.workers import prepare_workers

PATTERN = 4
# Hashed patterns and, after them, one count for each distance at which a word comes again.
PATTERNS = 1 << 10
DISTANCES = 24
# Labelled texts used at most, latent dimensions, and neighbours that vote.
TRAINING_TEXTS = 5_000
DIMENSIONS = 40
NEIGHBOURS = 15
# Similarities are raised to this power before they vote.
SHARPNESS = 8
BLOCK_TEXTS = 500

# Kinds of bytes: lower case, upper case, digit, beyond ASCII; any other byte is its own kind.
KINDS = np.arange(256, dtype=np.uint64)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 97, 65, 48, 97


class QualityModel(NamedTuple):
    weight: np.ndarray  # of each pattern
    axes: np.ndarray  # patterns by latent dimensions
    vectors: np.ndarray  # labelled texts by latent dimensions, of length 1
    labels: np.ndarray


def style_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each style pattern comes in each text, as square roots of
    shares, so that long texts do not differ from short ones by length."""
    texts = len(offsets) - 1
    counts = np.zeros((texts, PATTERNS + DISTANCES), np.float32)
    text = np.repeat(np.arange(texts), np.diff(offsets))
    many = len(data) - PATTERN + 1
    if many > 0:
        kinds, codes = KINDS[data], np.zeros(many, np.uint64)
        for i in range(PATTERN):
            codes = codes * np.uint64(257) + kinds[i:i + many]
        pattern = (mix(codes) >> np.uint64(54)).astype(np.int64)
        inside = text[:many] == text[PATTERN - 1:]
        counts[:, :PATTERNS] = np.bincount((text[:many] * PATTERNS + pattern)[inside], minlength=texts * PATTERNS).reshape(texts, PATTERNS)
        counts[:, :PATTERNS] /= np.maximum(counts[:, :PATTERNS].sum(1, keepdims=True), 1)
    lowered = word_table(b"\t\n\x0b\x0c\r ")[data]
    starts, ends, first = words(lowered, offsets)
    hashes, of = span_hash(running_hash(lowered), starts, ends), np.repeat(np.arange(texts), np.diff(first))
    for distance in range(1, DISTANCES + 1):
        again = (hashes[distance:] == hashes[:-distance]) & (of[distance:] == of[:-distance])
        counts[:, PATTERNS + distance - 1] = np.bincount(of[distance:][again], minlength=texts) / np.maximum(np.diff(first), 1)
    return np.sqrt(counts)


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, offsets in pieces(batch.column(0)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(1)[begin:end], pa.array([row.tobytes() for row in style_counts(data, offsets)])], names=["label", "style"])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = TRAINING_TEXTS,
          id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Latent axes and labelled vectors from at most ``most`` labelled texts."""
    prepare_workers(docs.sparkSession)
    rows = labelled_texts(docs, labels, label_col, most, id_col, text_col).mapInArrow(_styles, "label int, style binary").toPandas()
    styles = np.frombuffer(b"".join(rows["style"]), np.float32).reshape(len(rows), PATTERNS + DISTANCES)
    weight = (np.log((len(rows) + 1) / ((styles > 0).sum(0) + 1)) + 1).astype(np.float32)
    weighted = unit(styles * weight)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = axes[:, -DIMENSIONS:].astype(np.float32)
    return QualityModel(weight, axes, unit(weighted @ axes), rows["label"].to_numpy(np.float32))


def vote(styles: np.ndarray, model: QualityModel) -> np.ndarray:
    """Share of label 1 among the nearest labelled texts, by similarity."""
    if not len(model.labels):
        return np.full(len(styles), 0.5)
    near = min(NEIGHBOURS, len(model.labels))
    similar = unit((styles * model.weight) @ model.axes) @ model.vectors.T
    nearest = np.argpartition(similar, -near, axis=1)[:, -near:]
    votes = np.clip(np.take_along_axis(similar, nearest, axis=1), 1e-3, 1).astype(np.float64) ** SHARPNESS
    return np.clip((votes * model.labels[nearest]).sum(1) / votes.sum(1), 0, 1)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(1)):
                styles = style_counts(data, offsets)
                scores = [vote(styles[at:at + BLOCK_TEXTS], model.value) for at in range(0, len(styles), BLOCK_TEXTS)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(np.concatenate(scores))], names=["row", "score"])
    return run


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Every row with ``score_col``, 0 to 1 and higher for better whole texts; a
    column of that name is replaced.

    Null and empty texts have no style and are scored by whatever labelled texts
    are nearest to none. Repeated rows are scored alike. Without any labelled
    text every score is 0.5.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.drop(score_col).select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), f"row {kind}, score double").select("row.*", F.col("score").alias(score_col))
