"""A bit table of fixed size that tells which keys may be in a set.

The table has ``slots`` bits whatever the number of keys, so it can always be
sent to every task.  A key of the set always passes.  Others pass with a chance
equal to the share of filled bits, so callers follow it with an exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 32_768  # what one bitmap of Spark's bitmap functions holds
SLOTS = 2**27  # 16 MB


def bit_table(keys: DataFrame, key: Column, slots: int = SLOTS) -> DataFrame:
    """Bitmaps of the slots that a long ``key`` falls into: (bucket, bitmap), at most ``slots / 32768`` rows."""
    slot = F.pmod(key, F.lit(slots))
    return (
        keys.select(F.floor(slot / BUCKET_BITS).alias("bucket"), (slot % BUCKET_BITS).alias("position"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("position").alias("bitmap"))
    )


def keep_possible(rows: DataFrame, key: Column, table: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The rows whose ``key`` may be in the set; ``table`` is broadcast, being of bounded size."""
    slot = F.pmod(key, F.lit(slots))
    position = slot % BUCKET_BITS
    byte = F.conv(F.hex(F.substring(F.col("__bitmap"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bits = table.select(F.col("bucket").alias("__bucket"), F.col("bitmap").alias("__bitmap"))
    return (
        rows.join(F.broadcast(bits), F.floor(slot / BUCKET_BITS) == F.col("__bucket"))
        .filter(F.pmod(F.floor(byte / F.pow(F.lit(2), position % 8)), F.lit(2)) == 1)
        .drop("__bucket", "__bitmap")
    )


def bit_array(table: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """The bit table as one array of bytes on the driver (``slots / 8`` bytes), to be broadcast to Python tasks."""
    out = np.zeros((-(-slots // BUCKET_BITS), BUCKET_BITS // 8), dtype=np.uint8)
    for row in table.toLocalIterator():
        out[row["bucket"]] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return out.reshape(-1)


def may_contain(bits: np.ndarray, keys: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """For signed 64-bit keys, whether each may be in the set."""
    slot = keys % slots
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
