"""Ordinary least squares for multiple series that share one design matrix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative singular value cutoff below which design matrix directions are treated as collinear.
COLLINEARITY = 1e-10


def _design_moments(
    design_df: DataFrame, features: Sequence[str]
) -> tuple[int, list[int], np.ndarray]:
    """Return the row count ``n``, feature sums and pseudoinverse of ``n`` * the scatter matrix."""
    terms = ["1", *features]
    sums_sql = ", ".join(
        f"coalesce(sum(bigint({a}) * {b}), 0)" for a in terms for b in terms
    )
    gram = np.array(design_df.selectExpr(f"array({sums_sql})").first()[0], dtype=object)
    gram = gram.reshape(len(terms), len(terms))
    n_samples, feature_sums = gram[0, 0], gram[0, 1:]
    scatter = (n_samples * gram[1:, 1:] - np.outer(feature_sums, feature_sums)).astype(
        float
    )
    norms = np.sqrt(np.diag(scatter))
    inverse_norms = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    scaling = np.outer(inverse_norms, inverse_norms)
    return (
        n_samples,
        list(feature_sums),
        np.linalg.pinv(scatter * scaling, COLLINEARITY) * scaling,
    )


def _weighted_sum(weights: Sequence[float], columns: Sequence[str]) -> str:
    pairs = zip(weights, columns, strict=True)
    return " + ".join(
        ["0d", *(f"{weight:.17e}d * {column}" for weight, column in pairs)]
    )


def fit_linear_regression(
    observations_df: DataFrame,
    design_df: DataFrame,
    join_key: str,
    features: Sequence[str],
    target: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Regress ``target`` on integer ``features`` with an intercept, once per ``by`` group.

    ``design_df`` has one row per time step, identified by ``join_key``. ``observations_df`` has
    at most one row per group and time step. Missing observations count as 0, so sparse series
    are never densified. The result has ``intercept``, one ``slope_<feature>`` per feature and
    ``r2``, which is null for a constant series. A constant feature gets slope 0.

    Because the design matrix is shared, its small scatter matrix is inverted once. Each series
    needs only one exact sum per feature, so a single aggregation fits all of them.
    """
    n_samples, feature_sums, inverse_scatter = _design_moments(design_df, features)
    group_stats = (
        observations_df.join(design_df.select(join_key, *features), join_key)
        .groupBy(*by)
        .agg(
            F.expr(f"cast(sum({target}) AS decimal(26,2)) AS _sum"),
            *(
                F.expr(f"cast(sum({target} * {x}) AS decimal(30,2)) AS _by_{x}")
                for x in features
            ),
            F.expr(f"count({target}) AS _points"),
            F.expr(
                f"if(min({target}) = max({target}), 0d, var_pop({target})) AS _variance"
            ),
        )
    )
    covariance_cols = [f"_with_{feature}" for feature in features]
    slope_cols = [f"slope_{feature}" for feature in features]
    fitted = group_stats.selectExpr(
        "*",
        *(
            f"double({n_samples}BD * _by_{feature} - {feature_sum}BD * _sum) AS _with_{feature}"
            for feature, feature_sum in zip(features, feature_sums, strict=True)
        ),
    ).selectExpr(
        "*",
        *(
            f"{_weighted_sum(weights, covariance_cols)} AS {slope_col}"
            for slope_col, weights in zip(slope_cols, inverse_scatter, strict=True)
        ),
    )
    explained_variation = " + ".join(
        f"{a} * {b}" for a, b in zip(slope_cols, covariance_cols, strict=True)
    )
    missing_ratio = f"try_divide({n_samples} - _points, _points)"
    total_variation = (
        f"{n_samples} * _points * _variance + pow(_sum, 2) * {missing_ratio}"
    )
    return fitted.selectExpr(
        *by,
        f"try_divide(double(_sum) - ({_weighted_sum(feature_sums, slope_cols)}), {n_samples}) AS intercept",
        *slope_cols,
        f"try_divide({explained_variation}, {total_variation}) AS r2",
    )


def predict(features: Sequence[str]) -> Column:
    """Return the prediction for rows that contain both the fitted coefficients and the features."""
    return F.expr(" + ".join(["intercept", *(f"slope_{x} * {x}" for x in features)]))
