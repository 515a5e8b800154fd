"""A table of fixed size that tells which ids are surely not in a set.

It keeps rows that no later join can use out of the shuffle. Some others pass,
the more the larger the set, so the join itself stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2**24


def places(values: np.ndarray) -> np.ndarray:
    """The bit of each 64-bit integer."""
    return (values.view(np.uint64) % np.uint64(BITS)).astype(np.int64)


def bit_table(ids: DataFrame) -> np.ndarray:
    """The packed bits of all ids in a table's only column. Tasks merge them; the driver gets 2 MB at most."""
    (name,) = ids.columns
    position = F.col(name).bitwiseAND(BITS - 1)
    parts = ids.groupBy(F.bitmap_bucket_number(position).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    table = np.zeros(BITS + 2**16, bool)
    for part in parts.collect():
        # Bucket k > 0 starts at position 32768 * (k - 1) + 1; bucket 0 holds position 0 alone.
        bits = np.flatnonzero(np.unpackbits(np.frombuffer(part.bits, np.uint8), bitorder="little"))
        table[bits + ((part.bucket - 1) * 32768 + 1 if part.bucket else 0)] = True
    return np.packbits(table[:BITS])


def may_contain(table: np.ndarray, ids: pd.Series) -> np.ndarray:
    """Which ids may be in the set that the table was made from."""
    at = places(ids.to_numpy(np.int64))
    return (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def in_table(column: str, table: np.ndarray) -> Column:
    """Whether an id may be in the set that the table was made from."""

    @F.pandas_udf("boolean")
    def may(ids: pd.Series) -> pd.Series:
        return pd.Series(may_contain(table, ids))

    return may(column)
