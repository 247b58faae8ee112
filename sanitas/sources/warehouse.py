"""Reading stored warehouse tables with their declared types."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from sanitas.schema import TableSpec, spec


class SchemaMismatch(ValueError):
    """A stored file whose columns do not carry the declared types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read one stored table with its declared column types.

    The declared schema is applied to the read, so no type is inferred. With `verify`, the schemas of all
    part files, which Spark reads in parallel, are compared first: part files that disagree on a type, a
    column that none of them has or another type than declared raise instead of being coerced silently.
    """
    s: TableSpec = spec(name)
    path = table_path(root, s.name)
    if verify:
        try:
            found = spark.read.option("mergeSchema", "true").parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise SchemaMismatch(f"{s.name} at {path}: part files differ in their columns' types") from error
        stored = {f.name: f.dataType.simpleString() for f in found.schema.fields}
        problems = [
            f"{c}: declared {t}, stored {stored.get(c, 'missing')}"
            for c, t in s.columns
            if stored.get(c) != t and not (t == "string" and _is_partition_column(found, c))
        ]
        if problems:
            raise SchemaMismatch(f"{s.name} at {path}: " + "; ".join(problems))
    return spark.read.schema(s.ddl).parquet(path)


def _is_partition_column(df: DataFrame, column: str) -> bool:
    """Whether a partitioned table keeps the column in folder names (its type is then inferred from text)."""
    row = df.select("_metadata.file_path").first()
    return row is not None and f"/{column}=" in row.file_path


class Warehouse:
    """Lazy access to the warehouse tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str, verify: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name, self.verify)
        return self._cache[name]

    def has(self, name: str) -> bool:
        """Whether the warehouse stores the table."""
        try:
            self.table(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def table_or_empty(self, name: str) -> DataFrame:
        """The table, or one without rows if the warehouse doesn't have it."""
        return self.table(name) if self.has(name) else self.spark.createDataFrame([], spec(name).ddl)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
