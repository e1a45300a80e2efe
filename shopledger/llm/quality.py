"""Text quality by nearest-neighbour voting among labelled documents.

Texts are described by how often pairs of bytes follow each other and how often words repeat themselves,
weighted like search terms and reduced to a few latent dimensions.  A bounded sample of labelled
documents is reduced in the same way and sent to all tasks.  Each document is compared with every one of them,
and the most similar ones vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import words
from shopledger.llm.storage import stored, table

_PAIRS = 2048
_FOLDS = 5


@dataclass(frozen=True)
class Voting:
    """``sample`` bounds the labelled documents that are fitted and sent to all tasks."""

    sample: int = 4096
    dimensions: int = 48
    neighbours: int = 15
    keep_from: float = 0.3  # scores from here on count as good


@dataclass(frozen=True)
class QualityModel:
    weight: np.ndarray   # of each pair of bytes
    axes: np.ndarray     # latent dimensions
    vectors: np.ndarray  # of the labelled documents, of length 1
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return out
        row = 0
        for counts in _counts(texts):
            for begin in range(0, len(counts), 1024):
                part = _unit(_weighted(counts[begin:begin + 1024], self.weight) @ self.axes)
                alike = part @ self.vectors.T
                k = min(self.neighbours, len(self.labels))
                best = np.argpartition(-alike, k - 1, axis=1)[:, :k]
                votes = np.maximum(np.take_along_axis(alike, best, 1), 0).astype(float)
                total = votes.sum(1)
                some = total > 0
                at = row + begin + np.flatnonzero(some)
                out[at] = np.clip((votes * self.labels[best]).sum(1)[some] / total[some], 0, 1)
            row += len(counts)
        return out


def _counts(texts: pa.Array):
    """Byte pair counts of each text, hashed, and in the last column the share of words equal to the one before."""
    for part in words.split_words(texts):
        counts = np.zeros((len(part.first) - 1, _PAIRS + 1), np.float32)
        pair = part.data[:-1] * np.uint32(31) + part.data[1:] * np.uint32(1009) & np.uint32(_PAIRS - 1)
        again = np.concatenate(([0], np.cumsum(part.hash[1:] == part.hash[:-1]), [0]))
        for i, (a, b, v, w) in enumerate(zip(part.text_start[:-1].tolist(), part.text_start[1:].tolist(),
                                             part.first[:-1].tolist(), part.first[1:].tolist())):
            if b - a > 1:
                counts[i, :-1] = np.bincount(pair[a:b - 1], minlength=_PAIRS)
            if w - v > 1:
                counts[i, -1] = (again[w - 1] - again[v]) / (w - v - 1)
        yield counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.hstack((_unit(np.log1p(counts[:, :-1]) * weight), 2 * counts[:, -1:]))


def fit_quality(docs: DataFrame, labels: DataFrame, voting: Voting = Voting()) -> QualityModel:
    """Fit on documents (doc_id, text) with a ``quality`` of 0 or 1 in ``labels``.

    At most ``voting.sample`` of them are used, picked by a hash of their id.  Rows
    for which ``held_out`` is true are never used.  Without any labelled document every score is 0.5.
    Of rows that repeat an id, one counts: that with the smallest label or text.
    """
    known = stored(labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id"))
                   .groupBy("doc_id").agg(F.min(F.col("quality").cast("double")).alias("label"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(voting.sample), "labelled")

    def rows(batches):
        for batch in batches:
            row = 0
            for counts in _counts(batch["text"]):
                first = np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1]
                yield pa.RecordBatch.from_arrays([batch["label"][row:row + len(counts)], pa.ListArray.from_arrays(
                    pa.array(first), pa.array(counts.ravel()))], ["label", "counts"])
                row += len(counts)

    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id") \
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.min("text").alias("text")) \
        .select("label", "text").mapInArrow(rows, "label double, counts array<float>").toArrow()
    labels_ = sample["label"].to_numpy()
    counts = sample["counts"].combine_chunks().flatten().to_numpy().reshape(len(labels_), _PAIRS + 1)
    weight = np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(0, dtype=np.float32))) + 1
    table_ = _weighted(counts, weight)
    axes = np.linalg.eigh(table_.T @ table_)[1][:, ::-1][:, :voting.dimensions].astype(np.float32)
    return QualityModel(weight, axes, _unit(table_ @ axes), labels_, voting.neighbours)


def held_out(doc_id: str) -> Column:
    """True for the fifth of all documents kept for measuring the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % _FOLDS == 0, F.lit(False))


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Score from 0 to 1 of the column ``text``; a null or empty text scores the labels' mean."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text))

    return score(F.col("text").cast("string"))


def of_good_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, voting: Voting = Voting()) -> DataFrame:
    """``docs`` without the documents scored as bad; the model learns from ``labelled`` documents."""
    score = quality_score(docs.sparkSession, fit_quality(labelled, labels, voting))
    return docs.where(score >= voting.keep_from)


def document_quality(spark: SparkSession, root: str, voting: Voting = Voting()) -> DataFrame:
    """Quality score of every document, learned from ``labels``."""
    docs = table(spark, root, "documents")
    score = quality_score(spark, fit_quality(docs, table(spark, root, "labels"), voting))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= voting.keep_from).cast("int"))
