"""A set of hashes as a bit table of fixed size: members always pass, a few others may.

It lets tasks drop most of what a later join would drop. However many hashes there are, the table
takes 16 MB; more members only let more others pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 27
_PART_BYTES = 4096  # Spark builds bit tables in parts of this size


def bit_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The bit table of a column of 64-bit hashes, put together from parts that Spark aggregates."""
    places = hashes.select((F.col(column).bitwiseAND(F.lit(_BITS - 1)) + 1).alias("place"))
    parts = places.groupBy(F.expr("bitmap_bucket_number(place)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")
    )
    table = np.zeros(_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * _PART_BYTES : part * _PART_BYTES] = np.frombuffer(bits, np.uint8)
    return table


def passing(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the set."""
    place = hashes & np.uint64(_BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
