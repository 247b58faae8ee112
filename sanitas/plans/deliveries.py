"""New deliveries and the one stored warehouse they go into.

All loads of a warehouse, by batch or stream, append to the same tables under `target`, with one range of ids.
Reports read stored and delivered rows together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.functions.calendar import day_year
from sanitas.operators.bands import age_band_id
from sanitas.plans.blocks import DEFAULT_LOAD_TIME
from sanitas.plans.linking import load_investments
from sanitas.plans.loading import batch_id_for, current_patients, register_extract
from sanitas.schema import spec
from sanitas.session import job_dir
from sanitas.sources import sinks
from sanitas.sources.warehouse import Warehouse, table_path

CHILD = 1


class GrownWarehouse:
    """The stored tables under `root` with everything that was delivered into `target`."""

    def __init__(self, spark: SparkSession, root: str, target: str):
        self.stored, self.target = Warehouse(spark, root), target

    def _with_delivered(self, name: str) -> DataFrame:
        stored = self.stored.table(name).withColumn("delivered", F.lit(False))
        new = sinks.read_batches(self.stored.spark, f"{self.target}/{name}", name)
        return stored if new is None else stored.unionByName(new.withColumn("delivered", F.lit(True)))

    @property
    def admissions(self) -> DataFrame:
        """All admissions; `delivered` tells the new ones."""
        return self._with_delivered("fato_internacoes")

    @property
    def investments(self) -> DataFrame:
        return self._with_delivered("dim_investimento_infraestrutura")

    @property
    def patients(self) -> DataFrame:
        return current_patients(self.stored, self.target)


def deliver_investments(lines: DataFrame, wh: Warehouse, target: str, load_time: dt.datetime) -> None:
    """Add raw investment lines to the investment table; unusable ones go to quarantine. A repeated delivery replaces itself."""
    batch = batch_id_for(load_time)
    rows = load_investments(lines, wh.dim_municipio, f"{target}/_staging/investments-{batch}")
    sinks.append_batch(sinks.conform(rows, "dim_investimento_infraestrutura"), f"{target}/dim_investimento_infraestrutura", batch, (), ())


def state_year_report(grown: GrownWarehouse) -> DataFrame:
    """Admissions, their cost, deaths and children, and investment per state and year, over stored and delivered rows.

    Each fact is summed per municipality and year before it meets the states.
    """
    children = grown.patients.where(age_band_id("nu_idade_anos") == CHILD).select("id_paciente", F.lit(True).alias("child"))
    keys = ["id_municipio", "nu_ano"]
    care = grown.admissions.join(children, "id_paciente", "left").groupBy("id_municipio", day_year("id_tempo_internacao").alias("nu_ano")).agg(
        F.count("*").alias("admissions"), F.count_if("delivered").alias("new_admissions"), F.sum("vl_total_internacao").alias("total_cost"),
        F.count_if("fl_obito").alias("deaths"), F.count_if("child").alias("child_admissions"), F.lit(None).cast("decimal(25,2)").alias("investment"),
    )
    spent = grown.investments.groupBy("id_municipio", day_year("id_tempo").alias("nu_ano")).agg(F.sum("vl_investimento").alias("investment"))
    wh = grown.stored
    places = wh.dim_municipio.select("id_municipio", "id_estado").join(wh.dim_estado.select("id_estado", "sg_uf"), "id_estado")
    types = {
        "admissions": "bigint", "new_admissions": "bigint", "total_cost": "decimal(22,2)", "deaths": "bigint", "child_admissions": "bigint",
        "investment": "decimal(25,2)",
    }
    return care.unionByName(spent, allowMissingColumns=True).select(*keys, *types).join(places, "id_municipio").groupBy("sg_uf", "nu_ano").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()]
    )


def load_new_deliveries(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the admission extract and investment lines under `root`, then report old and new rows together."""
    target = job_dir(spark, "deliveries", root)
    register_extract(spark, root, table_path(root, "extrato_internacoes"), target, load_time)
    lines = spark.read.schema(spec("extrato_investimentos").ddl).parquet(table_path(root, "extrato_investimentos"))
    deliver_investments(lines, Warehouse(spark, root), target, load_time)
    return state_year_report(GrownWarehouse(spark, root, target))
