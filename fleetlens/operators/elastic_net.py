"""Elastic-net regression on several features, one model per group, in one pass.

The penalties are those of :mod:`fleetlens.operators.regression`. Each group's
means, deviations and covariances are all that its model depends on, so the
rows are read by one aggregation and the solver works on one small row per
group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.regression import L1_RATIO, REG_PARAM

SWEEPS = 100_000
SMALLEST_STEP = 1e-13


def solve(covariance: np.ndarray, with_label: np.ndarray, label_sd: float, reg: float = REG_PARAM, l1_ratio: float = L1_RATIO) -> np.ndarray:
    """Slopes by coordinate descent on features scaled to a deviation of one; 0 for constant features or labels."""
    sd = np.sqrt(np.diag(covariance))
    moving = np.flatnonzero(sd > 0) if label_sd > 0 else []
    slopes = np.zeros(len(sd))
    if not len(moving):
        return slopes
    scale = sd[moving]
    between, target = covariance[np.ix_(moving, moving)] / np.outer(scale, scale), with_label[moving] / scale
    found, ridge = np.zeros(len(moving)), reg * (1 - l1_ratio) / label_sd
    for _ in range(SWEEPS):
        before = found.copy()
        for j in range(len(found)):
            rest = target[j] - between[j] @ found + between[j, j] * found[j]
            found[j] = np.sign(rest) * max(abs(rest) - reg * l1_ratio, 0) / (between[j, j] + ridge)
        if np.abs(found - before).max() <= SMALLEST_STEP * label_sd:
            break
    slopes[moving] = found / scale
    return slopes


def fit_by_group(df: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    """``(group, train_rows, mean_label, intercept, slope_<feature>...)`` for every group with rows.

    All features and the label must be known and finite.
    """
    names = [*features, label]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    number = lambda i: F.col(names[i]).cast("double")
    moments = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.array(*(F.avg(number(i)) for i in range(len(names)))).alias("means"),
        F.array(*(F.covar_pop(number(i), number(j)) for i, j in pairs)).alias("covariances"),
    )
    columns = ["mean_label", "intercept", *(f"slope_{f}" for f in features)]

    @F.pandas_udf(", ".join(f"{c} double" for c in columns))
    def model(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        rows = []
        for mean, values in zip(means, covariances):
            matrix = np.zeros((len(names), len(names)))
            for (i, j), value in zip(pairs, values):
                matrix[i, j] = matrix[j, i] = value
            slopes = solve(matrix[:-1, :-1], matrix[:-1, -1], np.sqrt(matrix[-1, -1]))
            rows.append([mean[-1], mean[-1] - slopes @ mean[:-1], *slopes])
        return pd.DataFrame(rows, columns=columns)

    return moments.select(group, "train_rows", model("means", "covariances").alias("model")).select(group, "train_rows", "model.*")
