"""Linking similar shingle sets of any kind: bands, sequential Bayesian pruning, exact confirmation.

1. Sets that share a band of their MinHash signature are candidates.  Each is first
   compared with the smallest id of its band, which links most members of a large group
   with few comparisons.
2. In bands that still hold sets of different components, all such sets are compared
   in blocks of signatures, so a crowded band is spread over many tasks and loses no pair.
   Tasks return rows and one link per joined component, never all pairs of a group.
3. Candidates are pruned batch by batch of signature hashes once their similarity can
   hardly reach the threshold.  Survivors are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm import minhash
from shopledger.llm.batches import whole_groups
from shopledger.llm.components import connected_components
from shopledger.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """What counts as similar, and how surely it must be found."""

    shingle_words: int = 5
    similar_pct: int = 80      # shared shingles per hundred of either document
    band_rows: int = 5
    band_miss: float = 5e-6    # chance that no band shows a pair just at the threshold
    prune_miss: float = 1e-6   # posterior chance of similarity below which a pair is dropped
    block: int = 1024          # sets of one band compared in one go

    @property
    def hashes(self) -> int:
        return self.band_rows * minhash.bands_for(self.similar_pct / 100, self.band_rows, self.band_miss)

    def fewest(self) -> list[tuple[int, int]]:
        return minhash.least_matches(self.hashes, self.similar_pct / 100, self.prune_miss)


def similar_components(signed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], rule: Rule) -> DataFrame:
    """(node, component) for every set that is similar enough to another one.

    ``signed`` has one row (id, n, signature) per set, n its size.  ``sets_of`` takes a
    table of ids and returns (id, s) with the full sets of at least these.
    """
    shared = _shared_bands(signed, rule)
    links = stored(_confirmed(_pairs_with_smallest(shared, signed, rule), sets_of, rule), "confirmed")
    known = connected_components(links)
    return connected_components(known.union(_links_between_components(shared, known, signed, sets_of, rule)))


def _confirmed(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], rule: Rule) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = stored(pairs, "pairs")
    full = sets_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("s").alias("s_a")), "a") \
        .join(full.select(F.col("id").alias("b"), F.col("s").alias("s_b")), "b")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return both.where(common * 100 >= (F.size("s_a") + F.size("s_b") - common) * rule.similar_pct).select("a", "b")


def _shared_bands(signed: DataFrame, rule: Rule) -> DataFrame:
    """Rows (band, id) of all bands that two sets or more share."""
    def rows(batches):
        for batch in batches:
            keys = minhash.band_keys(minhash.from_binary(batch["signature"], rule.hashes), rule.band_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(batch["id"].to_numpy(), keys.shape[1]))], ["band", "id"])

    bands = signed.select("id", "signature").mapInArrow(rows, "band bigint, id bigint")
    crowded = stored(bands.groupBy("band").agg(F.min("id").alias("smallest"), F.max("id").alias("largest"))
                     .where("smallest < largest").drop("largest"), "bands")
    return stored(bands.join(crowded, "band"), "band-members")


def _pairs_with_smallest(shared: DataFrame, signed: DataFrame, rule: Rule) -> DataFrame:
    pairs = shared.where("id != smallest").select(F.col("smallest").alias("a"), F.col("id").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(signed.select(*(F.col(c).alias(f"{c}_{side}") for c in signed.columns)),
                           F.col(side) == F.col(f"id_{side}"))
    pairs = pairs.where(f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {rule.similar_pct}")

    fewest = rule.fewest()

    def likely(batches):
        for batch in batches:
            one, other = (minhash.from_binary(batch[f"signature_{s}"], rule.hashes) for s in "ab")
            every = np.arange(len(one))
            yield batch.select(["a", "b"]).take(pa.array(minhash.may_be_similar(one, other, fewest, every, every)))

    return pairs.select("a", "b", "signature_a", "signature_b").mapInArrow(likely, "a bigint, b bigint")


def _links_between_components(shared: DataFrame, component: DataFrame, signed: DataFrame,
                              sets_of: Callable[[DataFrame], DataFrame], rule: Rule) -> DataFrame:
    """Confirmed links that join components sharing a band, found block against block."""
    rows = shared.join(component.withColumnRenamed("node", "id"), "id", "left") \
        .select("band", "id", F.coalesce("component", "id").alias("component"))
    mixed = rows.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                     F.count("*").alias("size")).where("lo < hi")
    blocks = F.ceil(F.col("size") / rule.block).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rows = rows.join(mixed, "band").withColumn("mine", mine) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("band", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
                "mine", "id", "component") \
        .join(signed, "id").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "id")
    fewest = rule.fewest()
    likely = stored(rows.select("band", "i", "j", "mine", "id", "component", "n", "signature").mapInArrow(
        lambda batches: _likely_rows(batches, rule, fewest),
        "band bigint, i int, j int, id bigint, component bigint"), "likely")
    return likely.join(sets_of(likely.select("id").distinct()), "id").select("band", "i", "j", "id", "component", "s") \
        .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "id") \
        .mapInArrow(lambda batches: _joining_links(batches, rule), "a bigint, b bigint").distinct()


def _likely_rows(batches: Iterator[pa.RecordBatch], rule: Rule,
                 fewest: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """The rows that may be similar to one of another component in their group."""
    for rows in whole_groups(batches, ["band", "i", "j"]):
        group, mine, component, n = (rows[c].to_numpy() for c in ("group", "mine", "component", "n"))
        across = rows["i"].to_numpy() != rows["j"].to_numpy()
        signature = minhash.from_binary(rows["signature"], rule.hashes)
        likely = np.zeros(len(n), bool)
        at, step = np.arange(len(n)), 0
        while len(at):  # every row with the next one of its group, then with the one after, and so on
            step += 1
            at = at[at + step < len(n)]
            at = at[group[at] == group[at + step]]
            to = at + step
            fit = (component[at] != component[to]) & ~(across[at] & (mine[at] == mine[to])) \
                & (np.minimum(n[at], n[to]) * 100 >= np.maximum(n[at], n[to]) * rule.similar_pct)
            left, right = at[fit], to[fit]
            stay = minhash.may_be_similar(signature, signature, fewest, left, right)
            likely[left[stay]] = likely[right[stay]] = True
        yield rows.select(["band", "i", "j", "id", "component"]).filter(pa.array(likely))


def _joining_links(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """One confirmed link for every two components that a group joins."""
    for rows in whole_groups(batches, ["band", "i", "j"]):
        ids, component, sets = rows["id"].to_numpy(), rows["component"].to_numpy().copy(), rows["s"]
        group, first = rows["group"].to_numpy(), sets.offsets.to_numpy() - sets.offsets[0].as_py()
        values, links = sets.flatten().to_numpy(), []
        borders = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            links += [(ids[begin + a], ids[begin + b]) for a, b in _joined(
                values[first[begin]:first[end]], np.diff(first[begin:end + 1]), component[begin:end], rule)]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.min(1)), pa.array(pairs.max(1))], ["a", "b"])


def _joined(values: np.ndarray, sizes: np.ndarray, component: np.ndarray, rule: Rule) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join components, by counting for each set what every other one shares."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    ordered, owner = values[order], owner[order]
    ends = np.cumsum(sizes)
    for at in range(len(sizes)):
        if (component == component[0]).all():
            return
        own = values[ends[at] - sizes[at]:ends[at]]
        begin, count = np.searchsorted(ordered, own), np.searchsorted(ordered, own, "right")
        count -= begin
        places = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        common = np.bincount(owner[places], minlength=len(sizes))
        similar = (common * 100 >= (sizes[at] + sizes - common) * rule.similar_pct) & (component != component[at])
        while similar.any():
            other = int(np.argmax(similar))
            yield at, other
            component[component == component[other]] = component[at]
            similar &= component != component[at]
