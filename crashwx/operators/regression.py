"""Ordinary least squares from distributed sufficient statistics.

One aggregation computes ``XᵀX`` and ``Xᵀy`` over all rows (partial sums combined map-side);
only those few numbers reach the driver, where the small normal-equation system is solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_fit(df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True
            ) -> tuple[dict[str, float], int]:
    """Fit ``y = b0 + Σ bi·xi`` by least squares; returns (coefficients by term, rows used).

    Rows with a NULL in ``y`` or any ``xs`` are skipped. The intercept term is named
    ``intercept``.
    """
    terms = (["intercept"] if intercept else []) + list(xs)
    cols: dict[str, Column] = {"intercept": F.lit(1.0)} if intercept else {}
    cols.update({x: F.col(x).cast("double") for x in xs})
    rows = df.select(*[c.alias(t) for t, c in cols.items()], F.col(y).cast("double").alias("__y"))
    rows = rows.dropna()
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(terms):
        aggs.append(F.sum(F.col(a) * F.col("__y")).alias(f"xy_{i}"))
        for j in range(i, len(terms)):
            aggs.append(F.sum(F.col(a) * F.col(terms[j])).alias(f"xx_{i}_{j}"))
    r = rows.agg(*aggs).first()
    n = int(r["n"])
    k = len(terms)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = r[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] or 0.0
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0] if n else np.full(k, np.nan)
    return {t: float(b) for t, b in zip(terms, beta)}, n


def predict(coefficients: dict[str, float]) -> Column:
    """The fitted linear expression as a column."""
    expr = F.lit(coefficients.get("intercept", 0.0))
    for t, b in coefficients.items():
        if t != "intercept":
            expr = expr + F.lit(b) * F.col(t)
    return expr
