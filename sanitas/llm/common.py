"""What the corpus operators share: reading tables, the notion of a word, and a filter that fits into a broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.session import settle

#: ASCII white space separates words; every other character belongs to one.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Bits of the filter of `possibly_in`: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26
BITMAP_BITS = 32768


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one text after the other, and the number of words of each; a null has none."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(texts)
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    words = split.flatten()
    return words.filter(pc.not_equal(words, "")), np.where(empty, 0, pc.list_value_length(split).to_numpy(zero_copy_only=False))


def text_blocks(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in blocks of at most so many bytes of `text`; a longer text is a block of its own."""
    size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, start = np.cumsum(size), 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(total, total[start] - size[start] + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_by_filter(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `rows` whose `key` (a column or SQL) may occur in the column `key` of `wanted`, and those whose can't.

    `rows` are not shuffled: a bitmap of fixed size stands for the wanted keys. With very many of them it lets most
    rows into the first part, so an exact join has to follow there.
    """
    bit = lambda value: f"pmod(xxhash64({value}), {FILTER_BITS})"
    maps = settle(wanted.selectExpr(f"{bit('key')} AS bit").groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("part_")).agg(
        F.expr(f"bitmap_construct_agg(bit % {BITMAP_BITS})").alias("map_")
    ))
    placed = rows.withColumn("bit_", F.expr(bit(key))).withColumn("part_", F.expr(f"bit_ div {BITMAP_BITS}"))
    byte = f"CAST(conv(hex(substring(map_, CAST(bit_ % {BITMAP_BITS} div 8 AS int) + 1, 1)), 16, 10) AS int)"
    marked = placed.join(F.broadcast(maps), "part_", "left").withColumn("may_", F.expr(f"map_ IS NOT NULL AND getbit({byte}, CAST(bit_ % 8 AS int)) = 1"))
    helpers = ("bit_", "part_", "map_", "may_")
    return marked.where("may_").drop(*helpers), marked.where("NOT may_").drop(*helpers)


def possibly_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The first part of `split_by_filter`: all rows with a wanted key, and few others."""
    return split_by_filter(rows, key, wanted)[0]
