"""Writing small hand-made warehouses for tests, with the declared column types."""

from __future__ import annotations

import datetime as dt
import tempfile

from sanitas.schema import spec
from sanitas.sources.warehouse import table_path

EPOCH = dt.date(2014, 12, 31)


def day(y: int, m: int, d: int) -> int:
    return (dt.date(y, m, d) - EPOCH).days


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (a list of column->value dicts; missing columns are NULL) and return the root."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        s = spec(name)
        data = [tuple(r.get(c) for c in s.column_names) for r in rows]
        spark.createDataFrame(data, s.ddl).coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
    return root
