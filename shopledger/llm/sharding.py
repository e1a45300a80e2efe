"""Shards of near-equal size by best-fit-decreasing packing, equal texts kept together.

Groups of equal texts larger than a fixed fraction of the corpus are packed one by one.  All
smaller ones are first gathered into a fixed number of bundles by a hash of their text, so the
packing handles a bounded number of pieces whatever the size of the corpus, and every
small document finds its shard from its own text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import stored, table

#: Bundles of small groups, and pieces of the corpus that a large group exceeds; both bound what the driver packs.
BUNDLES_PER_SHARD = 200
_ROW_BYTES = 16
#: Rows numbered in one task.
ROWS_PER_TASK = 200_000


class BinTree:
    """Bins ordered by free space in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self._root: list | None = None  # [free space, bin, priority, left, right]

    @staticmethod
    def _priority(key: int) -> int:
        return (key + 1) * 0x9E3779B97F4A7C15 % 2**64 >> 20

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if (node[0], node[1]) < key:
            node[4], right = self._split(node[4], key)
            return node, right
        left, node[3] = self._split(node[3], key)
        return left, node

    def _merge(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[2] > b[2]:
            a[4] = self._merge(a[4], b)
            return a
        b[3] = self._merge(a, b[3])
        return b

    def add(self, free: int, bin_: int) -> None:
        left, right = self._split(self._root, (free, bin_))
        self._root = self._merge(self._merge(left, [free, bin_, self._priority(bin_), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, bin) of the fullest bin that still holds ``size``."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            self._root = left
            return None
        node = right
        while node[3] is not None:
            node = node[3]
        _, rest = self._split(right, (node[0], node[1] + 1))
        self._root = self._merge(left, rest)
        return node[0], node[1]

    def take_emptiest(self) -> tuple[int, int]:
        """Remove and return (free space, bin) of the bin with most space."""
        node = self._root
        while node[4] is not None:
            node = node[4]
        self._root, _ = self._split(self._root, (node[0], node[1]))
        return node[0], node[1]


def best_fit(sizes: Iterable[int], capacity: int, most_bins: int | None = None) -> list[int]:
    """A bin for each of the ``sizes``, which come in decreasing order.

    Each enters the fullest bin that can hold it, else a new one.  Once ``most_bins`` are open, a
    size that fits nowhere enters the emptiest bin.
    """
    tree, bins, out = BinTree(), 0, []
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None and bins == most_bins:
            found = tree.take_emptiest()
        free, bin_ = found or (capacity, bins)
        bins = max(bins, bin_ + 1)
        tree.add(free - size, bin_)
        out.append(bin_)
    return out


def pack(sizes: list[int], shards: int) -> list[int]:
    """Near-equal bins for decreasing ``sizes``; a size above the others' mean gets a bin of its own."""
    alone, rest = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    capacity = -(-rest // (shards - alone))
    return [*range(alone), *(alone + b for b in best_fit(sizes[alone:], capacity, shards - alone))]


def sharded(docs: DataFrame, shards: int = 40, spread_repeats: bool = False) -> DataFrame:
    """``docs`` with size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 length plus 16 bytes, a null text counts as empty, and
    rows with equal texts share a shard.  ``slot`` numbers the rows of each shard from 0
    without gaps.  Existing columns of these names are replaced.  Repeated rows each get a slot.
    With ``spread_repeats`` the slots follow a training order: documents are shuffled, and the repeats of one lie
    evenly apart.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bundles = BUNDLES_PER_SHARD * shards
    docs = docs.withColumn("size", (F.octet_length(text) + _ROW_BYTES).cast("bigint")) \
        .withColumn("text_crc32", F.crc32(text)).withColumn("_group", F.xxhash64(text))
    groups = stored(docs.groupBy("_group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "groups")
    total, rows = (x or 0 for x in groups.agg(F.sum("size"), F.sum("rows")).first())
    large = F.col("size") > total / (bundles * 4)  # so there are fewer than four times as many as bundles
    bundle = F.pmod("_group", F.lit(bundles))
    pieces = groups.where(large).select(F.col("_group").alias("_piece"), "size", F.lit(True).alias("_alone")).union(
        groups.where(~large).groupBy(bundle.alias("_piece")).agg(F.sum("size").alias("size"), F.lit(False)))
    pieces = sorted(pieces.collect(), key=lambda p: (-p["size"], p["_piece"]))
    placed = [(p["_piece"], p["_alone"], b) for p, b in zip(pieces, pack([p["size"] for p in pieces], shards))]
    spark = docs.sparkSession
    placed = spark.createDataFrame(placed, "_piece bigint, _alone boolean, shard int")
    alone = placed.where("_alone").select(F.col("_piece").alias("_group"), F.col("shard").alias("_own"))
    rest = placed.where("not _alone").select(F.col("_piece").alias("_bundle"), F.col("shard").alias("_shared"))
    docs = docs.withColumn("_bundle", bundle).join(F.broadcast(alone), "_group", "left") \
        .join(F.broadcast(rest), "_bundle", "left").withColumn("shard", F.coalesce("_own", "_shared"))
    return _with_slots(docs, 1 + rows // (shards * ROWS_PER_TASK), spread_repeats).drop("_group", "_bundle", "_own", "_shared")


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes."""
    return sharded(table(spark, root, "documents").select("doc_id", "text"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _with_slots(docs: DataFrame, parts: int, spread_repeats: bool) -> DataFrame:
    """Number the rows of each shard, which is split in ``parts`` so that no task holds a whole shard."""
    ids = ["doc_id"] if "doc_id" in docs.columns else []
    docs = docs.withColumn("_part", F.pmod(F.xxhash64("_group", *ids), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.groupBy("shard", "_part").agg(F.count("*").alias("_rows")) \
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    order = [*ids, "_group"]
    if spread_repeats:
        repeats = Window.partitionBy("shard", "_part", *order)
        start = F.pmod(F.xxhash64(*order, F.lit("order")), F.lit(1 << 30)) / (1 << 30)
        docs = docs.repartition("shard", "_part").withColumn(
            "_turn", (F.row_number().over(repeats.orderBy("_part")) - 1 + start) / F.count("*").over(repeats))
        order = ["_turn", *order]
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order))
    return docs.join(offsets, ["shard", "_part"]).withColumn("slot", (F.col("_offset") + place - 1).cast("bigint")) \
        .drop("_part", "_offset", "_turn")
