"""Statistical models: spend regressed on indicators, and in-hospital death risk.

The regression reduces the cells to sufficient statistics (means and co-moments) in one distributed
aggregation and solves the small normal-equation system on the driver; only a handful of numbers
leave the executors. The risk model is trained with Spark MLlib's distributed logistic regression.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.operators.joins import join_disease_hierarchy
from sanitas.operators.snapshots import join_asof
from sanitas.plans.questions import coverage_cells
from sanitas.sources.warehouse import Warehouse

REGRESSORS = ("nu_perc_esgoto_tratado", "nu_perc_agua_tratada", "vl_renda_media_per_capita", "nu_idhm")


def ols_from_moments(df: DataFrame, target: str, features: tuple[str, ...]) -> DataFrame:
    """Ordinary least squares with intercept from one aggregation of means and co-moments.

    Returns one row per term ('intercept' and each feature) with its coefficient and n. Co-moments use
    Spark's numerically stable `covar_pop`; a singular design (or fewer cells than terms) gives NULL
    coefficients.
    """
    spark = df.sparkSession
    cols = (*features, target)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    k = len(features)
    coefs: list[float | None] = [None] * (k + 1)
    if n > k:
        cov = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
        sxx, sxy = cov[:k, :k], cov[:k, k]
        if np.linalg.matrix_rank(sxx) == k:
            beta = np.linalg.solve(sxx, sxy)
            means = np.array([row[f"m_{i}"] for i in range(k)])
            coefs = [float(row[f"m_{k}"] - means @ beta)] + [float(b) for b in beta]
    rows = [(term, coef, n) for term, coef in zip(("intercept", *features), coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint")


def regression_cells(wh: Warehouse) -> DataFrame:
    """`id_municipio`, the regressors and the spend per inhabitant of each cell that has them all."""
    cells = coverage_cells(wh)
    return cells.where(" AND ".join(f"{c} IS NOT NULL" for c in REGRESSORS)).select(
        "id_municipio",
        *[F.col(c).cast("double").alias(c) for c in REGRESSORS],
        (F.col("spend").cast("double") / F.col("nu_populacao").cast("double")).alias("spend_per_capita"),
    )


def cost_coverage_regression_df(wh: Warehouse) -> DataFrame:
    """Spend per inhabitant of each cell on sewage, water, income and development index."""
    return ols_from_moments(regression_cells(wh), "spend_per_capita", REGRESSORS)


def risk_features(wh: Warehouse) -> DataFrame:
    """One row per admission with a known death flag: age, sex, disease group, coverage at admission."""
    adm = wh.fato_internacoes.where(F.col("fl_obito").isNotNull()).select(
        "id_internacao", "id_municipio", "id_paciente", "id_cid10_categoria", "id_tempo_internacao", "fl_obito"
    )
    adm = join_disease_hierarchy(adm, wh.dim_cid10_categoria, wh.dim_cid10_grupo)
    adm = adm.join(wh.dim_paciente.select("id_paciente", "nu_idade_anos", "ds_sexo"), "id_paciente", "inner")
    adm = join_asof(adm, wh.fato_indicadores_sociais, "id_tempo_internacao", ("nu_perc_esgoto_tratado",))
    return adm.where(
        F.col("nu_idade_anos").between(0, 130) & F.col("nu_perc_esgoto_tratado").isNotNull()
    ).select(
        "id_internacao", "id_municipio",
        F.col("nu_idade_anos").cast("double").alias("age"),
        F.coalesce(F.upper(F.trim("ds_sexo")), F.lit("?")).alias("sex"),
        "co_grupo",
        F.col("nu_perc_esgoto_tratado").cast("double").alias("coverage"),
        F.col("fl_obito").cast("double").alias("label"),
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Logistic regression on age, coverage and one-hot sex and disease group (unseen levels kept)."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["sex", "co_grupo"], outputCols=["sex_i", "group_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["sex_i", "group_i"], outputCols=["sex_v", "group_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["age", "coverage", "sex_v", "group_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ])


def mortality_risk_model_df(wh: Warehouse) -> DataFrame:
    """Observed against model-expected deaths per municipality (indirect standardisation).

    The model learns death risk from age, sex, disease group and coverage at admission over all
    admissions; expected deaths of a place are the sum of its admissions' predicted risks, so the
    observed/expected ratio compares places after accounting for their case mix.
    """
    feats = risk_features(wh)
    model = risk_pipeline().fit(feats)
    scored = model.transform(feats).withColumn("risk", vector_to_array("probability")[1])
    return scored.groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("label").cast("bigint").alias("observed_deaths"),
        F.sum("risk").alias("expected_deaths"),
    ).withColumn("observed_to_expected", F.try_divide(F.col("observed_deaths").cast("double"), F.col("expected_deaths")))


def cost_coverage_regression(spark: SparkSession, root: str) -> DataFrame:
    return cost_coverage_regression_df(Warehouse(spark, root))


def mortality_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return mortality_risk_model_df(Warehouse(spark, root))
