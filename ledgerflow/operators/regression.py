"""Least-squares and ridge fits, one small model per key, from aggregated moments.

Each key's design matrix is reduced by Spark to its means and covariances (one
grouped aggregate, combined map-side, numerically stable). Only that
(features x features) summary per key crosses into Python, where all keys of a
batch are solved at once with numpy. Residual errors are a second grouped pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import ship_package


def _moments(df: DataFrame, keys: list[str], features: list[str], label: str, enough: Column) -> DataFrame:
    aggs = [enough.alias("_enough"), F.count(F.lit(1)).alias("_n"), F.avg(label).alias(f"_m_{label}")]
    aggs += [F.avg(f).alias(f"_m_{f}") for f in features]
    for i, a in enumerate(features):
        for b in features[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"_c_{a}__{b}"))
        aggs.append(F.covar_pop(a, label).alias(f"_c_{a}__{label}"))
    return df.groupBy(*keys).agg(*aggs)


def fit_linear(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, alpha: float = 0.0,
               min_rows: int = 1, enough: Column | None = None) -> DataFrame:
    """Per key: intercept and weights minimising squared error + alpha * ||w||^2 (intercept not penalised).

    With ``alpha = 0`` and a singular system the minimum-norm weights are returned. Keys with a null, fewer than
    ``min_rows`` rows or an aggregate condition ``enough`` that does not hold get no model.
    Output: keys, ``intercept``, ``w_<feature>``..., ``rmse`` and ``rows``.
    """
    keys, features = list(keys), list(features)
    k = len(features)
    df = df.where(reduce(Column.__and__, (F.col(c).isNotNull() for c in keys)))
    moments = _moments(df, keys, features, label, F.lit(True) if enough is None else enough) \
        .filter((F.col("_n") >= min_rows) & F.col("_enough")).drop("_enough")
    out_schema = T.StructType([df.schema[c] for c in keys]
                              + [T.StructField("intercept", T.DoubleType())]
                              + [T.StructField(f"w_{f}", T.DoubleType()) for f in features]
                              + [T.StructField("rows", T.LongType())])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n = pdf["_n"].to_numpy(dtype=float)
            cov = np.zeros((len(pdf), k, k))
            rhs = np.zeros((len(pdf), k))
            for i, a in enumerate(features):
                for j in range(i, k):
                    v = pdf[f"_c_{a}__{features[j]}"].to_numpy(dtype=float)
                    cov[:, i, j] = cov[:, j, i] = v
                rhs[:, i] = pdf[f"_c_{a}__{label}"].to_numpy(dtype=float)
            gram = cov * n[:, None, None] + alpha * np.eye(k)[None, :, :]
            xty = rhs * n[:, None]
            w = np.einsum("nij,nj->ni", np.linalg.pinv(gram, hermitian=True), xty)
            means = np.stack([pdf[f"_m_{f}"].to_numpy(dtype=float) for f in features], axis=1)
            intercept = pdf[f"_m_{label}"].to_numpy(dtype=float) - np.einsum("ni,ni->n", means, w)
            res = pdf[keys].copy()
            res["intercept"] = intercept
            for i, f in enumerate(features):
                res[f"w_{f}"] = w[:, i]
            res["rows"] = pdf["_n"].astype("int64")
            yield res

    ship_package(df.sparkSession)
    coef = moments.mapInPandas(solve, out_schema)
    pred = F.col("intercept")
    for f in features:
        pred = pred + F.col(f"w_{f}") * F.col(f)
    err = df.join(coef, keys).groupBy(*keys).agg(
        F.sqrt(F.avg(F.pow(F.col(label) - pred, 2))).alias("rmse"))
    # Every model has an error, but only after a left join can Spark leave out the second pass where no one reads it.
    return coef.join(err, keys, "left")


def pandas_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Closed-form reference fit (used by tests): centred normal equations, intercept unpenalised."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.pinv(xc.T @ xc + alpha * np.eye(x.shape[1])) @ (xc.T @ yc)
    return float(ym - xm @ w), w

