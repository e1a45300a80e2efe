"""Mixing sources of documents to tempered weights, with whole epochs and permuted blocks.

A source's weight is its share of all tokens raised to an exponent, normalised.  The exponent is
bisected between 1 (natural shares) and 0 (equal shares).  Every source is dealt into
blocks by a hash; each epoch runs through the blocks in another permutation, and the last,
partial epoch stops where the source's token budget is used up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import stored, table

#: Blocks of each source; a power of two, so that multiplying by an odd number permutes them.
BLOCKS = 256
#: Exponents tried in one pass over the sources: five bisections at once.
_TRIED = 31


@dataclass(frozen=True)
class Mix:
    """How far to level the sources.

    ``max_repeats`` bounds how often the most repeated source is seen for one
    pass over the least repeated one.  ``entropy`` (in bits, optional) asks for no more levelling than
    needed to reach it.  ``budget_tokens`` fixes the size of the mixture; by default it is the
    smallest that leaves no document out.
    """

    max_repeats: float = 4.0
    entropy: float | None = None
    budget_tokens: int | None = None
    seed: int = 1


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``docs`` with one row for every time a document is seen in training.

    Adds n_tokens (words between white space), weight (of the source), epoch (from 0) and position:
    ordered by it, the sources alternate in their weights throughout.  Existing columns of these
    names are replaced.  A null source is a source of its own; null and empty texts have no tokens and go
    along with their source.  Repeated rows are separate documents.
    """
    docs = docs.drop("n_tokens", "weight", "epoch", "position")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.withColumn("n_tokens", F.regexp_count(text, F.lit(r"\S+")).cast("bigint")) \
        .withColumn("_hash", F.xxhash64(F.lit(mix.seed), text, *(["doc_id"] if "doc_id" in docs.columns else []))) \
        .withColumn("_block", F.pmod("_hash", F.lit(BLOCKS)))
    blocks = stored(docs.groupBy("source", "_block").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    plan = stored(_plan(blocks, mix), "plan").withColumnRenamed("source", "_source")
    docs = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    within = F.pmod(F.shiftright("_hash", 8), F.lit(1 << 20)) / (1 << 20)
    last = _permuted(F.floor("_epochs"), mix.seed) + within < F.col("_cut")
    times = F.floor("_epochs") + last.cast("int")
    seen = docs.withColumn("epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), (times - 1).cast("int")))))
    place = (F.col("epoch") + (_permuted(F.col("epoch"), mix.seed) + within) / BLOCKS) / F.col("_epochs")
    return seen.withColumn("position", F.least(place, F.lit(1.0))).drop("_hash", "_block", "_source", "_epochs", "_cut")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training order of ``documents`` with small sources repeated up to four times."""
    return mixed(table(spark, root, "documents").select("doc_id", "source", "text")).drop("text")


def _permuted(epoch: Column, seed: int) -> Column:
    """Place of a row's block in this epoch of its source."""
    pick = F.xxhash64(F.lit(seed), F.col("source"), epoch.cast("bigint"))
    factor = F.pmod(pick, F.lit(BLOCKS // 2)) * 2 + 1
    return F.pmod(F.col("_block") * factor + F.pmod(F.shiftright(pick, 16), F.lit(BLOCKS)), F.lit(BLOCKS))


def _plan(blocks: DataFrame, mix: Mix) -> DataFrame:
    """For each source its weight, its epochs, and where its partial epoch stops (in blocks)."""
    sources = stored(blocks.groupBy("source").agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("tokens")), "sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(total)
    exponent = _exponent(sources.select(share.alias("p")), mix)
    norm, least = sources.agg(F.sum(F.pow(share, F.lit(exponent))), F.min(F.pow(share, F.lit(exponent - 1)))).first()
    budget = mix.budget_tokens or total * (norm or 1) / (least or 1)
    weight = F.pow(share, F.lit(exponent)) / F.lit(norm or 1.0)
    epochs = F.round(weight * budget / F.col("tokens"), 9)
    sources = sources.select(F.col("source").alias("_s"), weight.alias("weight"), epochs.alias("_epochs"),
                             (F.col("tokens") * (epochs - F.floor(epochs))).alias("_left"))
    placed = blocks.join(sources, F.col("source").eqNullSafe(F.col("_s"))) \
        .withColumn("_at", _permuted(F.floor("_epochs"), mix.seed))
    before = Window.partitionBy("source").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("_left") - F.coalesce(F.sum("tokens").over(before), F.lit(0))
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), room / F.greatest("tokens", F.lit(1))))
    return placed.withColumn("_part", part).groupBy("source", "weight", "_epochs").agg(
        F.coalesce(F.max(F.when(F.col("_part") > 0, F.col("_at") + F.col("_part"))), F.lit(0.0)).alias("_cut"))


def _exponent(shares: DataFrame, mix: Mix) -> float:
    """The exponent nearest to 0 that keeps the repetition limit and levels no more than the entropy asks for."""
    low, high = 0.0, 1.0
    while high - low > 1e-7:
        tried = [low + (high - low) * (i + 1) / (_TRIED + 1) for i in range(_TRIED)]
        p = F.col("p")
        row = shares.agg(*(x for a in tried for x in (
            F.sum(F.pow(p, F.lit(a))), F.sum(F.pow(p, F.lit(a)) * F.log2(p) * a),
            F.max(F.pow(p, F.lit(a - 1))) / F.min(F.pow(p, F.lit(a - 1)))))).first()
        if row[0] is None:
            return 1.0
        level = [repeats <= mix.max_repeats and (
            mix.entropy is None or math.log2(norm) - weighted / norm <= mix.entropy)
            for norm, weighted, repeats in zip(row[::3], row[1::3], row[2::3])]
        first = level.index(True) if True in level else _TRIED
        low, high = [low, *tried][first], [*tried, high][first]
    return high
