"""Near-duplicate documents by word shingles.

Every text becomes its set of word shingles.  Documents with equal sets form a class, so exact
copies cost one comparison in all; the classes are linked by ``similar_sets``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import minhash, words
from shopledger.llm.filters import IdFilter
from shopledger.llm.similar_sets import Rule, similar_components
from shopledger.llm.storage import stored, table


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row per ``doc_id``: n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable over links between documents that
    share at least ``similar_pct`` per cent of their shingles; ``kept`` marks that one.
    A text with fewer words than a shingle is one shingle; one without words or a null
    text has none and is linked with nothing.  Rows that repeat an id count once; should their texts
    differ, one stands for all.  Rows without an id are left out.  Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id is not null")
    sketches = stored(docs.mapInArrow(
        lambda batches: _sketches(batches, rule),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"), "sketches")
    members = sketches.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "set_a", "set_b")).alias("s")) \
        .select("doc_id", "s.*")
    equal_sets = ["n_shingles", "set_a", "set_b"]
    classes = stored(members.where("n_shingles > 0").groupBy(*equal_sets).agg(F.min("doc_id").alias("id")), "classes")
    signed = stored(sketches.join(classes.select(F.col("id").alias("doc_id"), *equal_sets), ["doc_id", *equal_sets])
                    .dropDuplicates(["doc_id"])
                    .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "signature"), "signatures")
    component = similar_components(signed, lambda ids: _full_sets(docs, ids, rule), rule).withColumnRenamed("node", "id")
    found = classes.join(component, "id", "left").select(
        *equal_sets, F.coalesce("component", "id").alias("component"))
    return members.join(found, equal_sets, "left") \
        .withColumn("component_id", F.coalesce("component", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; rows without an id all stay.

    Every text of an id is judged on its own.  The smallest id of a group stays, and of rows that repeat
    its id and text any one.
    """
    key = F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    keyed = docs.where("doc_id is not null").select(key.alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"))
    ids = stored(keyed.groupBy("key").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_rows")), "ids")
    groups = near_duplicates(docs.where("doc_id is not null").select(key.alias("doc_id"), "text"), rule)
    kept = stored(groups.join(ids, F.col("doc_id") == F.col("key")).groupBy("component_id").agg(
        F.min(F.struct("id", "key", "n_rows")).alias("kept"))
        .select(F.col("kept.key").alias("_kept_key"), F.col("kept.n_rows").alias("_n_rows")), "kept")
    found = docs.join(kept, F.when(F.col("doc_id").isNotNull(), key) == F.col("_kept_key"), "left") \
        .where("_kept_key is not null or doc_id is null")
    repeated = found.where("_n_rows > 1").dropDuplicates(["_kept_key"])
    return found.where("_n_rows is null or _n_rows = 1").union(repeated).drop("_kept_key", "_n_rows")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, root, "documents"), Rule(shingle_words=4))


def _sets(column: pa.Array, rule: Rule) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for part in words.split_words(column):
        values, first = words.distinct_per_text(*words.shingles(part, rule.shingle_words))
        yield slice(part.row, part.row + len(first) - 1), values, first


def _sketches(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, values, first in _sets(batch["text"], rule):
            size = np.diff(first)
            some = size > 0
            sums = np.zeros((2, len(size)), np.uint64)
            signature = np.zeros((len(size), rule.hashes), np.uint32)
            if some.any():
                begins = first[:-1][some]
                sums[0, some] = np.add.reduceat(values, begins)
                sums[1, some] = np.add.reduceat(words.mixed(values), begins)
                signature[some] = minhash.signatures(values, first, rule.hashes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][rows], pa.array(size.astype(np.int64)), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)), minhash.to_binary(signature)],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _full_sets(docs: DataFrame, ids: DataFrame, rule: Rule) -> DataFrame:
    wanted = IdFilter.of(ids)

    def rows(batches):
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch["doc_id"].to_numpy())))
            for part, values, first in _sets(batch["text"], rule):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                                                     pa.array(values.view(np.int64)))], ["id", "s"])

    return docs.mapInArrow(rows, "id bigint, s array<bigint>")
