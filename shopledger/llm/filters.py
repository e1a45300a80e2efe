"""A bitmap of fixed size that tells tasks which rows a later join can use."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23
_BUCKET_BITS = 32768  # of one bitmap made by bitmap_construct_agg


@dataclass(frozen=True)
class IdFilter:
    """Holds every given 64-bit number; may also seem to hold a few others.

    The bitmap takes one megabyte whatever the number of rows, so sending it to all
    tasks is safe.  It only spares work: the join that follows settles what belongs.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, ids: DataFrame) -> IdFilter:
        """The filter of the single bigint column of ``ids``; nulls are left out."""
        id_ = F.col(ids.columns[0])
        place = id_.bitwiseXOR(F.shiftright(id_, 23)).bitwiseXOR(F.shiftright(id_, 46)).bitwiseAND(F.lit(BITS - 1))
        maps = ids.where(id_.isNotNull()).select(place.alias("place")) \
            .groupBy(F.floor(F.col("place") / _BUCKET_BITS).alias("bucket")) \
            .agg(F.bitmap_construct_agg(F.col("place") % _BUCKET_BITS).alias("bits"))
        bits = np.zeros(BITS // 8, np.uint8)
        for row in maps.collect():  # 256 buckets at most
            at = row["bucket"] * _BUCKET_BITS // 8
            bits[at:at + _BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
        return cls(bits)

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        place = (ids ^ (ids >> 23) ^ (ids >> 46)) & (BITS - 1)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
