"""A set of 64-bit hashes as a bit table of fixed size, small enough to send to every task.

Other hashes can share a bit with one of the set, so a table only rules hashes out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 4096  # Spark builds bitmaps of this size


def bit_table(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """The table of a column of hashes. It takes 2 to the ``bits`` bits, 15 at least, however many hashes there are."""
    number = F.pmod(column, F.lit(1 << bits)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    table = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts.collect():
        at = (row["part"] - 1) * PART_BYTES
        table[at : at + PART_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return table


def among(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set."""
    bit = hashes & np.uint64(8 * len(table) - 1)
    return table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
