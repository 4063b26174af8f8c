"""Bitmaps of fixed size that tell which of many keys can be left out of a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def bitmap(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """One bit per value of the low ``bits`` bits of a long column, set if any row has it."""
    low = F.col(column).bitwiseAND((1 << bits) - 1)
    words = keys.groupBy(F.shiftright(low, 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, CAST({column} & 63 AS INT)))").alias("bits")).toPandas()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def has(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of the bitmap; never false for one that is."""
    keys = keys.view(np.uint64)
    at = (keys & np.uint64(len(found) * 64 - 1)) >> np.uint64(6)
    return (found[at.astype(np.int64)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def one_row(keys: DataFrame, column: str) -> DataFrame:
    """The bitmap as a table of one row, for ``among``."""
    return keys.sparkSession.createDataFrame(pa.table({"bits": pa.array([bitmap(keys, column).view(np.int64)], pa.list_(pa.int64()))}))


def among(rows: DataFrame, column: str, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` may be among the keys of ``found``; with ``left_anti``, those whose cannot.

    The bits are read inside Spark.  Texts beside the column are not copied to a
    Python process and back, which takes several times their size in memory.
    """
    word = f"bits[shiftright({column} & {(1 << BITS) - 1}, 6)]"
    return rows.join(F.broadcast(found), F.expr(f"shiftright({word}, CAST({column} & 63 AS INT)) & 1 = 1"), how)
