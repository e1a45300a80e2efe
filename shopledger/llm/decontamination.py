"""Finding benchmark passages in training documents with a positional inverted index.

The index holds postings (term, document, position) of the terms that can decide a match:
for every window of consecutive benchmark words, the two that are rarest in the corpus.
Posting lists are shifted by the term's offset in its item and intersected, which leaves
alignments of a document with an item; these are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import words
from shopledger.llm.filters import IdFilter
from shopledger.llm.storage import stored, table


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document repeats ``window`` consecutive words of a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are not read.
    Returns for every row of ``docs``: doc_id, n_words, n_hit (words inside any occurrence),
    n_items, items_sha256 (of the ids of the items that occur, sorted as text, comma-joined) and
    contaminated.  An item with fewer words than a window is searched as a whole.  Null texts have no words; items
    without words or without an id match nothing.  Rows that repeat an id get the hits of
    all their texts.
    """
    index, hits = _search(docs, items, window)
    joined = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return index.select("key", "doc_id", "n_words").join(hits, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(joined, F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item; see ``contaminated_words``."""
    hits = stored(_search(docs, items, window)[1].select(F.col("key").alias("_hit_key")), "contaminated")
    return docs.join(hits, _key("doc_id", "text") == F.col("_hit_key"), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of ten-word passages of ``benchmark`` in ``documents``."""
    return contaminated_words(table(spark, root, "documents"), table(spark, root, "benchmark"))


def _key(doc_id: str, text: str):
    """Rows without an id are told apart by their text."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.xxhash64(F.col(text).cast("string")))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key("doc_id", "text").alias("key"), "doc_id", F.col("text").cast("string").alias("text"))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _item_words(items: DataFrame) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for part in words.split_words(batch["text"], words.LETTERS_AND_DIGITS):
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"][part.row:part.row + len(part.first) - 1],
                     _lists(part.hash.view(np.int64), part.first)], ["item_id", "words"])

    items = items.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"),
                                                      F.col("text").cast("string").alias("text"))
    return items.mapInArrow(rows, "item_id bigint, words array<bigint>").where("size(words) > 0").distinct()


def _term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each benchmark term occurs in all documents; terms that never occur have no row."""
    known = IdFilter.of(terms)

    def rows(batches):
        for batch in batches:
            for part in words.split_words(batch["text"], words.LETTERS_AND_DIGITS):
                found = part.hash.view(np.int64)
                term, count = np.unique(found[known.may_hold(found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(count)], ["term", "n"])

    return docs.select("text").mapInArrow(rows, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def _anchors(docs: DataFrame, tests: DataFrame, window: int) -> DataFrame:
    """(item_id, place, term, need): the two rarest words of every window that can occur at all."""
    places = tests.select("item_id", F.xxhash64("words").alias("version"), F.posexplode("words").alias("place", "term"))
    counted = places.join(_term_counts(docs, places.select("term").distinct()), "term", "left")
    by_item = counted.groupBy("item_id", "version").agg(
        F.array_sort(F.collect_list(F.struct("place", "term", F.coalesce("n", F.lit(0)).alias("n")))).alias("w"))

    def rows(batches):
        for batch in batches:
            for item, terms, counts in zip(batch["item_id"], batch["terms"], batch["counts"]):
                terms, counts = terms.values.to_numpy(), counts.values.to_numpy()
                size = min(window, len(terms))
                runs = np.lib.stride_tricks.sliding_window_view(counts, size)
                rare = np.argsort(runs, axis=1, kind="stable")[:, :2] + np.arange(len(runs))[:, None]
                chosen = np.unique(rare[runs.min(1) > 0])
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.repeat(item, len(chosen)), "place": pa.array(chosen, pa.int32()),
                    "term": pa.array(terms[chosen]), "need": pa.repeat(min(2, size), len(chosen)).cast(pa.int32())})

    return stored(by_item.select("item_id", F.col("w.term").alias("terms"), F.col("w.n").alias("counts"))
                  .mapInArrow(rows, "item_id bigint, place int, term bigint, need int"), "anchors")


def _postings(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every document with its postings and with the anchors that its terms stand for."""
    known = IdFilter.of(anchors.select("term").distinct())

    def rows(batches):
        for batch in batches:
            for part in words.split_words(batch["text"], words.LETTERS_AND_DIGITS):
                rows_ = slice(part.row, part.row + len(part.first) - 1)
                found = part.hash.view(np.int64)
                at = np.flatnonzero(known.may_hold(found))
                first = np.searchsorted(at, part.first)
                place = at - np.repeat(part.first[:-1], np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"][rows_], batch["doc_id"][rows_], pa.array(np.diff(part.first).astype(np.int64)),
                     _lists(found[at], first), _lists(place.astype(np.int32), first)],
                    ["key", "doc_id", "n_words", "terms", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        rows, f"key bigint, doc_id {kind}, n_words bigint, terms array<bigint>, places array<int>")


def _alignments(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """(key, item_id, shift) at which enough posting lists of an item meet in a document."""
    lists = index.select("key", F.explode(F.arrays_zip("terms", "places")).alias("p")) \
        .select("key", F.col("p.terms").alias("term"), F.col("p.places").alias("doc_place"))
    return lists.join(anchors, "term").groupBy("key", "item_id", (F.col("doc_place") - F.col("place")).alias("shift")) \
        .agg(F.count("*").alias("meet"), F.min("need").alias("need")).where("meet >= need")


def _compared(docs: DataFrame, alignments: DataFrame, tests: DataFrame, window: int) -> DataFrame:
    """Document words inside occurrences and the items that occur, by comparing aligned words."""
    aligned = stored(alignments.join(tests, "item_id").groupBy("key").agg(
        F.collect_list("item_id").alias("items"), F.collect_list("shift").alias("shifts"),
        F.collect_list("words").alias("tests")), "alignments")
    wanted = IdFilter.of(aligned.select("key"))

    def texts(batches):
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch["key"].to_numpy())))
            for part in words.split_words(batch["text"], words.LETTERS_AND_DIGITS):
                yield pa.RecordBatch.from_arrays([batch["key"][part.row:part.row + len(part.first) - 1],
                                                  _lists(part.hash.view(np.int64), part.first)], ["key", "words"])

    def compare(batches):
        for batch in batches:
            out = [_marked(*(batch[c][i].values for c in ("words", "items", "shifts", "tests")), window)
                   for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([n for n, _ in out], pa.int64()),
                 pa.array([found for _, found in out], pa.list_(pa.int64()))], ["key", "n_hit", "items"])

    return docs.select("key", "text").mapInArrow(texts, "key bigint, words array<bigint>").join(aligned, "key") \
        .mapInArrow(compare, "key bigint, n_hit bigint, items array<bigint>").where("n_hit > 0") \
        .groupBy("key").agg(F.max("n_hit").alias("n_hit"),
                            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def _marked(text: pa.Array, items: pa.Array, shifts: pa.Array, tests: pa.Array, window: int) -> tuple[int, list[int]]:
    text, hit, found = text.to_numpy(), np.zeros(len(text), bool), set()
    for item, shift, test in zip(items.to_pylist(), shifts.to_pylist(), tests):
        test = test.values.to_numpy()
        size = min(window, len(test))
        begin, end = max(0, shift), min(len(text), shift + len(test))
        if end - begin < size:
            continue
        same = np.concatenate(([False], text[begin:end] == test[begin - shift:end - shift], [False]))
        starts, ends = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
        for a, b in zip(starts, ends):
            if b - a >= size:
                hit[begin + a:begin + b] = True
                found.add(item)
    return int(hit.sum()), sorted(found)


def _search(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs`` and, for documents with occurrences, (key, n_hit, items)."""
    docs = _keyed(docs)
    tests = stored(_item_words(items), "items")
    anchors = _anchors(docs, tests, window)
    index = stored(_postings(docs, anchors), "postings")
    return index, _compared(docs, _alignments(index, anchors), tests, window)
