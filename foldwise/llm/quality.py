"""Text quality by nearest-neighbour voting in a latent semantic space.

Labelled texts become vectors of byte trigrams, reduced by a singular value
decomposition.  They are sent to every task, each document is compared with
all of them by exact cosine products, and its nearest neighbours vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.tokens import text_blocks, text_bytes

FEATURE_BITS = 11
#: The largest shares of repeated trigrams, in order, show texts that say the same again and again, whatever it is.
TOP_SHARES = 32
FEATURES = (1 << FEATURE_BITS) + TOP_SHARES
DIMENSIONS = 64
NEIGHBOURS = 15
#: Labelled rows of each class that are compared with; this bounds what is collected and broadcast.
ROWS_OF_CLASS = 2_000


@dataclass
class QualityModel:
    """Labelled vectors of length one, their labels, and the map from trigram weights into their space."""

    inverse_frequency: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(docs: DataFrame, labels: DataFrame, rows_of_class: int = ROWS_OF_CLASS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    Of each class at most `rows_of_class` rows are used, picked by a hash of
    doc_id, so both classes have a say and the model has a fixed largest size.
    Rows with a null label or id are left out.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1) and doc_id is not null")
    picked = [known.where(F.col("quality") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_of_class) for c in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]).dropDuplicates(["doc_id"]))
    table = docs.select("doc_id", "text").join(sample, "doc_id").select("quality", "text").mapInArrow(_sample_features, "quality int, features binary").toArrow()
    values = np.array([np.frombuffer(f, np.float16) for f in table.column("features").to_pylist()], np.float32).reshape(-1, FEATURES)
    present = (values > 0).sum(axis=0)
    inverse_frequency = np.log((len(values) + 1) / (present + 1)).astype(np.float32) + 1
    weighted = _unit(values * inverse_frequency)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    projection = np.ascontiguousarray(vectors[:, : -DIMENSIONS - 1 : -1]).astype(np.float32)
    return QualityModel(inverse_frequency, projection, _unit(weighted @ projection), table.column("quality").to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every text, from all of its bytes.

    A null or empty text resembles nothing and gets the middle, 0.5, as does
    every text when there was no label to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _scores(batches, shared.value), "doc_id long, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for each document; a quarter of the ids, by checksum, is never learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _features(column: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in each text, then of the most repeated ones."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), FEATURES), np.float32)
    wide = data.astype(np.uint32)
    grams = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS) if len(data) > 2 else wide[:0]
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a > 2:
            counts = np.bincount(grams[a : b - 2], minlength=1 << FEATURE_BITS)
            out[row, :-TOP_SHARES] = np.sqrt(counts / (b - a - 2))
            most = np.sort(np.partition(counts, -TOP_SHARES)[-TOP_SHARES:])
            out[row, -TOP_SHARES:] = np.sqrt(np.maximum(most - 1, 0) / (b - a - 2))
    return out


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        rows = _features(batch.column("text")).astype(np.float16)
        yield pa.record_batch({"quality": batch.column("quality"), "features": pa.array([r.tobytes() for r in rows], pa.binary())})


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    count = min(NEIGHBOURS, len(model.labels))
    for batch in text_blocks(batches):
        score = np.full(batch.num_rows, 0.5)
        if count:
            near = _unit((_features(batch.column("text")) * model.inverse_frequency) @ model.projection) @ model.vectors.T
            best = np.argpartition(near, -count, axis=1)[:, -count:]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 4
            total = weight.sum(axis=1)
            score = np.where(total > 0, (weight * model.labels[best]).sum(axis=1) / np.maximum(total, 1e-12), 0.5)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(np.clip(score, 0, 1).astype(float))})
