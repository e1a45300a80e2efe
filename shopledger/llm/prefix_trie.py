"""What conversations share from their start: a trie of turns, measured along its Euler tour.

Every distinct sequence of first turns is a node.  Caching a node's text once instead of once for each conversation
saves its bytes for all but one of them.  To add such savings up over whole subtrees without
walking the tree level by level, the tree is turned into one long list:

1. A node gives two arcs, one to enter it and one to leave it.  From an arc leads exactly one other arc, known
   from the node's parent, first child and next sibling.
2. The list of arcs is ranked: in each round about a third of the arcs step out of the list and leave their weight to
   the arc before them.  Once few are left these are added up, and the others follow in reverse order.
3. Each arc then knows the sums from itself to the end of the tour.  A subtree is the stretch between its two arcs, so
   two sums give all that it holds, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored
from shopledger.operators.scans import beside, in_chunks, running_sums

#: Arcs that are ranked at once after all others have stepped out of the list.
LAST_ARCS = 4096
_KEY = ["k1", "k2", "k3", "k4"]
_WEIGHTS = ["steps", "leaves", "saved"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, place, role, text) with each conversation's turns numbered from 1.

    Turns are ordered by ``turn``, nulls first; turns alike in that by role and text.  A null role or text is
    empty.  Repeated rows are turns of their own.  Rows without a conversation id are left out.
    """
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    # the range borders are sampled from short beginnings, so that no long text is sent to the driver
    short = {"role_": F.left("role", F.lit(32)), "text_": F.left("text", F.lit(32)), "rest_": F.xxhash64("role", "text")}
    order = ["turn", *short]
    chunks = in_chunks(given.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n"))
                       .withColumns(short), ["conv_id", *order])
    return running_sums(chunks, ["conv_id"], order, {"last": F.col("n")}).select(
        "conv_id", F.explode(F.sequence(F.col("last") - F.col("n") + 1, "last")).alias("place"), "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) that all conversations start with.

    ``turns`` has conv_id, turn, role and text and is read as ``numbered_turns`` says; ``conversations`` may name
    further ids (conv_id) that have no turns.  Columns: conv_id (the smallest conversation that starts so), depth,
    parent_conv_id (that of the sequence without its last turn), n_convs, n_children, n_leaves (childless nodes in
    the subtree, itself included), saved_tokens (bytes that the subtree's nodes hold more than once),
    ends_sha256 (of the ids, in order and joined by commas, of conversations that end here), and first_step and
    last_step (places of the node's two arcs on the tour; a subtree's nodes lie between them).
    Without any conversation there are no rows.  Other columns are not read.
    """
    prefixes, ends = _prefixes(numbered_turns(turns), conversations)
    nodes = stored(prefixes.groupBy("depth", *_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        *(F.min(f"before_{k}").alias(f"before_{k}") for k in _KEY)).withColumn("node", F.monotonically_increasing_id()),
        "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                         (F.col("depth") + 1).alias("depth"), *(F.col(k).alias(f"before_{k}") for k in _KEY))
    nodes = nodes.join(above, ["depth", *(f"before_{k}" for k in _KEY)], "left") \
        .withColumn("weight", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = stored(nodes.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "weight", *_KEY),
                   "trie-tree")
    children = stored(nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.min("node").alias("first"), F.max("node").alias("last")), "trie-children")
    subtree = _suffix_sums(_arcs(nodes, children)).groupBy(F.shiftright("arc", 1).alias("node")).agg(
        *(F.sum(F.when(F.col("arc") % 2 == 0, F.col(w)).otherwise(-F.col(w))).alias(w) for w in ("leaves", "saved")),
        F.max("steps").alias("enter"), F.min("steps").alias("leave"))
    steps = 2 * nodes.count()
    return nodes.join(children, "node", "left").join(subtree, "node").join(_digests(ends), _KEY, "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        (F.lit(steps) - F.col("enter")).alias("first_step"), (F.lit(steps) - F.col("leave")).alias("last_step"))


def _halves(seed: int) -> list[Column]:
    """A turn's fingerprint at its place, in two halves whose sums cannot overflow."""
    whole = F.xxhash64(F.lit(seed), "place", "role", "text")
    return [F.shiftrightunsigned(whole, 32), whole.bitwiseAND(F.lit(0xFFFFFFFF))]


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Every conversation's sequences of first turns by fingerprint, and those that are all of it.

    A sequence's fingerprint is the sum of its turns' fingerprints, 128 bits in four parts, so it is a running sum.
    """
    parts = dict(zip(_KEY, [*_halves(1), *_halves(2)]))
    marked = turns.select("conv_id", "place", F.octet_length("text").cast("bigint").alias("bytes"),
                          *(c.alias(f"own_{k}") for k, c in parts.items()))
    summed = running_sums(in_chunks(marked, ["conv_id", "place"]), ["conv_id"], ["place"],
                          {k: F.col(f"own_{k}") for k in _KEY})
    longer = stored(summed.select("conv_id", F.col("place").alias("depth"), "bytes", *_KEY,
                                  *((F.col(k) - F.col(f"own_{k}")).alias(f"before_{k}") for k in _KEY)), "prefixes")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    none = F.lit(0).cast("bigint")
    empty = ids.distinct().select("conv_id", none.alias("depth"), none.alias("bytes"), *(none.alias(k) for k in _KEY),
                                  *(F.lit(None).cast("bigint").alias(f"before_{k}") for k in _KEY))
    prefixes = longer.union(empty)
    # sums of non-negative parts never fall, so a conversation's largest are those of its last turn
    return prefixes, prefixes.groupBy("conv_id").agg(*(F.max(k).alias(k) for k in _KEY))


def _arcs(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The tour as a list: each arc with those before and after it; 2 * node enters a node, 2 * node + 1 leaves it."""
    order = ["parent", "node"]
    siblings = in_chunks(nodes.select("node", "parent", "weight"), order)
    for name, step in (("left", -1), ("right", 1)):
        siblings = beside(siblings, order, order, step, name)
        siblings = siblings.withColumn(name, F.when(F.col(f"{name}.parent") == F.col("parent"), F.col(f"{name}.node")))
    placed = siblings.join(children, "node", "left")
    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    return placed.select(F.explode(F.array(
        F.struct(enter("node").alias("arc"), F.coalesce(leave("left"), enter("parent")).alias("before"),
                 F.coalesce(enter("first"), leave("node")).alias("after"), F.lit(1).cast("bigint").alias("steps"),
                 F.col("first").isNull().cast("bigint").alias("leaves"), F.col("weight").alias("saved")),
        F.struct(leave("node").alias("arc"), F.coalesce(leave("last"), enter("node")).alias("before"),
                 F.coalesce(enter("right"), leave("parent")).alias("after"), F.lit(1).cast("bigint").alias("steps"),
                 F.lit(0).cast("bigint").alias("leaves"), F.lit(0).cast("bigint").alias("saved")))).alias("a")).select("a.*")


def _suffix_sums(arcs: DataFrame) -> DataFrame:
    """For every arc the sums of all weights from it to the end of the list."""
    live, gone = stored(arcs, "arcs"), []
    while live.count() > LAST_ARCS:
        luck = {c: F.xxhash64(F.lit(len(gone)), c) for c in ("arc", "before", "after")}
        # no two neighbours step out in the same round, nor do the ends of the list
        steps_out = F.coalesce((luck["arc"] < luck["before"]) & (luck["arc"] < luck["after"])
                               & F.col("before").isNotNull() & F.col("after").isNotNull(), F.lit(False))
        out = live.where(steps_out)
        none = F.lit(None).cast("bigint")
        told = live.where(~steps_out).select("arc", "before", "after", none.alias("new_before"), none.alias("new_after"),
                                             *_WEIGHTS) \
            .union(out.select("before", none, none, none, "after", *_WEIGHTS)) \
            .union(out.select("after", none, none, "before", none, *(F.lit(0).cast("bigint") for _ in _WEIGHTS)))
        gone.append(out)
        live = stored(told.groupBy("arc").agg(
            F.coalesce(F.max("new_before"), F.max("before")).alias("before"),
            F.coalesce(F.max("new_after"), F.max("after")).alias("after"), *(F.sum(w).alias(w) for w in _WEIGHTS)), "arcs")
    known = stored(_ranked(live), "ranks")
    for out in reversed(gone):
        later = known.select(F.col("arc").alias("after"), *(F.col(w).alias(f"later_{w}") for w in _WEIGHTS))
        known = known.union(stored(out.join(later, "after").select(
            "arc", *((F.col(w) + F.col(f"later_{w}")).alias(w) for w in _WEIGHTS)), "ranks"))
    return known


def _ranked(arcs: DataFrame) -> DataFrame:
    """The sums of a list of at most ``LAST_ARCS`` arcs."""
    rows = {r["arc"]: r for r in arcs.collect()}
    at = next((a for a, r in rows.items() if r["after"] is None), None)
    total, out = [0] * len(_WEIGHTS), []
    while at is not None:
        total = [t + rows[at][w] for t, w in zip(total, _WEIGHTS)]
        out.append((at, *total))
        at = rows[at]["before"]
    return arcs.sparkSession.createDataFrame(out, ", ".join(f"{c} bigint" for c in ["arc", *_WEIGHTS]))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end in each node.

    The ids are joined in chunks, each in a task of its own, and the hash reads one chunk's text after the other.
    """
    pieces = in_chunks(ends, [*_KEY, "conv_id"]).groupBy(*_KEY, "chunk").agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    schema = pa.schema([*((k, pa.int64()) for k in _KEY), ("ends_sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ids in zip(np.column_stack([batch[k].to_numpy() for k in _KEY]).tolist(), batch["ids"]):
                if key == node:
                    state.update(b",")
                else:
                    done += [] if node is None else [(*node, state.hexdigest())]
                    node, state = key, hashlib.sha256()
                state.update(ids.as_py().encode())
            yield from _rows(done, schema)
        yield from _rows([] if node is None else [(*node, state.hexdigest())], schema)

    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "chunk") \
        .mapInArrow(hashed, ", ".join(f"{k} bigint" for k in _KEY) + ", ends_sha256 string")


def _rows(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
