"""Ordinary least squares over a DataFrame, by distributed normal equations.

One aggregation computes the cross-products ``X'X`` and ``X'y`` (a (k+1)^2 matrix, however
many rows there are); the small system is solved on the driver; a second pass computes
the residual and total sums of squares for R^2 with the coefficients as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

RESULT_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("coefficient", DoubleType()),
        StructField("n_rows", LongType()),
        StructField("r_squared", DoubleType()),
    ]
)


def _finite(column: str):
    value = F.col(column)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def ols(df: DataFrame, target: str, features: Sequence[str], intercept_name: str = "intercept") -> DataFrame:
    """Fit ``target = b0 + sum(b_i * feature_i)`` on rows where every value is finite."""
    names = [intercept_name, *features]
    rows = df.where(_finite(target))
    for feature in features:
        rows = rows.where(_finite(feature))
    rows = rows.select(F.lit(1.0).alias("__one"), *(F.col(c).cast("double") for c in features), F.col(target).cast("double"))
    columns = ["__one", *features]
    k = len(columns)
    sums = [F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(F.col(columns[i]) * F.col(target)).alias(f"xy_{i}") for i in range(k)]
    sums += [F.count(F.lit(1)).alias("n")]
    moments = rows.agg(*sums).first()
    n = int(moments["n"])
    spark: SparkSession = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(name, None, 0, None) for name in names], RESULT_SCHEMA)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = moments[f"xx_{i}_{j}"]
    xty = np.array([moments[f"xy_{i}"] for i in range(k)])
    coefficients, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    prediction = F.lit(float(coefficients[0]))
    for feature, b in zip(features, coefficients[1:]):
        prediction = prediction + F.lit(float(b)) * F.col(feature)
    mean_y = float(xty[0]) / n
    fit = rows.agg(
        F.sum(F.pow(F.col(target) - prediction, 2)).alias("ss_res"),
        F.sum(F.pow(F.col(target) - F.lit(mean_y), 2)).alias("ss_tot"),
    ).first()
    r_squared = 1.0 - fit["ss_res"] / fit["ss_tot"] if fit["ss_tot"] else None
    return spark.createDataFrame(
        [(name, float(b), n, r_squared) for name, b in zip(names, coefficients)], RESULT_SCHEMA
    )
