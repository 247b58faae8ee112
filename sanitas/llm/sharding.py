"""Dealing documents into shards of near equal size.

Records are ordered by a hash of their content, so each shard is a random mixture. A sample that takes
records in proportion to their size gives splitters between ranges of near equal size; a range that is far
too large, because many records share its key, is subdivided. With exact totals per range, each record's
place in the whole order is known, and shards are cut from that order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.llm.common import read
from sanitas.session import settle

SHARDS = 24
ROW_OVERHEAD = 8
#: Records in a range, about, and the most ranges there can be; their totals are the only rows read by one task.
RANGE_ROWS, MOST_RANGES = 100_000, 16_384
#: Sampled keys for each range.
SAMPLES = 16


def _splitters(rows: DataFrame, ranges: int, total: int, seed: int) -> np.ndarray:
    """Quantiles of a sample in which a record's chance is in proportion to its size."""
    chance = F.least(F.lit(1.0), F.col("size") * (SAMPLES * ranges / total))
    keys = np.sort([r["key"] for r in rows.where(F.rand(seed) < chance).select("key").collect()])
    return np.unique(keys[SAMPLES::SAMPLES]) if len(keys) else np.array([], np.int64)


def shard(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """`doc_id, size, text_crc32, shard, slot`: shards whose total sizes differ by little more than one record.

    A record's size is that of its text in UTF-8 plus a fixed overhead; a null text has only the overhead
    and the checksum of an empty one. Slots number a shard's records from 0. Repeated rows, even
    very many, are spread like others. An empty table gives an empty result. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settle(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("key", F.xxhash64("doc_id", "text_crc32")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, 4 * shards + count // RANGE_ROWS)
    splitters = _splitters(rows, ranges, max(1, total), seed)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype("int32"))

    ranged = rows.withColumn("range", range_of("key"))
    fair = max(1, total // max(1, ranges))
    parts = ranged.groupBy("range").agg(F.greatest(F.lit(1), F.sum("size") / (4 * fair)).cast("int").alias("parts"))
    divided = settle(
        ranged.join(F.broadcast(parts), "range")  # at most MOST_RANGES rows
        .withColumn("part", F.when(F.col("parts") > 1, F.expr("pmod(xxhash64(row), parts)")).otherwise(0).cast("int"))
    )
    totals = divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("range", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    within = Window.partitionBy("range", "part").orderBy("key", "row")
    middle = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = settle(
        divided.join(F.broadcast(starts), ["range", "part"])
        .withColumn("place", F.col("rows_before") + F.row_number().over(within) - 1)
        .withColumn("shard", F.least(F.floor(middle * shards / max(1, total)), F.lit(shards - 1)).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "place")
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All `documents` in 24 shards of near equal bytes; the shards are not meant to grow one by one."""
    return shard(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
