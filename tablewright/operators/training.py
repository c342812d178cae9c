"""Fit linear and logistic regression models on weighted rows (see ``features.aggregate_weighted_rows``).

Logistic models minimise the summed log loss plus an L2 penalty of ``1 / (2 * c)`` times the sum of squared
weights. Features are not scaled, and the intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    covar_pop,
    create_map,
    explode,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType

from tablewright.operators.domains import Domains, in_domain
from tablewright.operators.features import WEIGHT_COLUMN, aggregate_weighted_rows
from tablewright.operators.joins import join_summary
from tablewright.workspace import materialize_as_table

_MAX_NEWTON_STEPS = 200

# Tolerances on the objective's estimated relative gap to its minimum: one to stop iterating, one to accept a fit.
_SOLVER_TOLERANCE = 1e-10
_CONVERGENCE_CHECK_TOLERANCE = 1e-4


def fit_classifier(
    weighted_df: DataFrame, features: Sequence[str], label: str, c: float = 1.0
) -> PipelineModel | None:
    """Fit a logistic regression on a 0/1 label, or return ``None`` unless both classes are present.

    Scans ``weighted_df`` several times. Raises if the final gradient shows that the solver did not converge.
    """
    n_rows, n_positive = weighted_df.agg(
        F.sum(WEIGHT_COLUMN), F.sum(col(WEIGHT_COLUMN) * col(label))
    ).first()
    if not n_rows or n_positive in (0, n_rows):
        return None
    # MLlib averages the loss over the rows, so divide the penalty by the row count too.
    estimator = LogisticRegression(
        labelCol=label,
        weightCol=WEIGHT_COLUMN,
        regParam=1 / (c * n_rows),
        standardization=False,
        tol=1e-7,
        maxIter=500,
    )
    model = Pipeline(stages=[_build_assembler(features), estimator]).fit(weighted_df)
    require_convergence(
        weighted_df, features, label, list(coefficients(model).values()), c
    )
    return model


def require_convergence(
    weighted_df: DataFrame,
    features: Sequence[str],
    label: str,
    weights: Sequence[float],
    c: float = 1.0,
) -> None:
    """Raise unless a Newton step from ``weights`` (intercept first) would give a negligible improvement."""
    trial_df = weighted_df.withColumn("trial", lit(list(weights)))
    objective, gradient, hessian = _evaluate_objective(
        trial_df, [], features, label, c
    ).first()[1:]
    if (
        not np.dot(gradient, _compute_newton_step(gradient, hessian)) / 2
        <= _CONVERGENCE_CHECK_TOLERANCE * objective
    ):
        raise ArithmeticError(f"the fit did not converge: its gradient is {gradient}")


def fit_regressor(
    weighted_df: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a least-squares linear regression. A weighted row's label may be the mean of the rows it represents."""
    estimator = LinearRegression(
        labelCol=label, weightCol=WEIGHT_COLUMN, solver="normal"
    )
    return Pipeline(stages=[_build_assembler(features), estimator]).fit(weighted_df)


def has_unique_linear_fit(weighted_df: DataFrame, features: Sequence[str]) -> bool:
    """Return whether least squares has a unique solution, i.e. no feature is constant or collinear with the others."""
    covariance_row = weighted_df.agg(
        *(covar_pop(x, y) for x in features for y in features)
    ).first()
    covariance = np.array(covariance_row, dtype=float).reshape(len(features), -1)
    stddevs = np.sqrt(covariance.diagonal())
    return bool(
        all(stddevs > 0)
        and np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0] > 1e-12
    )


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the intercept and feature weights of a model fitted by this module."""
    assembler, linear_model = model.stages
    weights = zip(
        assembler.getInputCols(), linear_model.coefficients.toArray().tolist()
    )
    return {"intercept": linear_model.intercept, **dict(weights)}


def build_coefficient_rows(
    terms: Mapping[str, float], summary_df: DataFrame
) -> DataFrame:
    """Return one ``term, coefficient`` row per model term, with the columns of the single-row ``summary_df``."""
    coefficient_map = create_map(
        *(lit(part) for term in terms.items() for part in term)
    ).cast("map<string, double>")
    return summary_df.select(explode(coefficient_map).alias("term", "coefficient"), "*")


def fit_classifier_per_group(
    df: DataFrame, group_col: str, domains: Domains, label: str, c: float = 1.0
) -> DataFrame:
    """Fit one logistic regression per value of ``group_col`` in a single job, using the rows within ``domains``.

    Returns ``n``, ``n_positive``, ``weights`` (intercept first) and the final ``objective``; the last two are null
    unless both classes are present. Each iteration takes a Newton step for every group that has not converged. The
    gradient and Hessian are distributed aggregations, so no task has to hold an entire group, however large.
    """
    features = list(domains)
    aggregated_df = aggregate_weighted_rows(
        df.filter(in_domain(domains)), features, label, [group_col]
    )
    weighted_df = materialize_as_table(
        aggregated_df.withColumn("key", struct(group_col))
    )
    group_counts_df = weighted_df.groupBy("key").agg(
        expr(f"sum({WEIGHT_COLUMN}) AS n"),
        expr(f"sum({WEIGHT_COLUMN} * `{label}`) AS n_positive"),
    )
    active_df = group_counts_df.filter("n_positive NOT IN (0, n)").selectExpr(
        "key",
        f"array_repeat(0D, {len(features) + 1}) AS trial",
        "trial AS weights",
        "double('inf') AS reached",
    )

    @arrow_udf(ArrayType(DoubleType()))
    def compute_newton_steps(gradients: pa.Array, hessians: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_newton_step, gradients.to_pylist(), hessians.to_pylist()),
            pa.list_(pa.float64()),
        )

    converged_dfs = []
    for _ in range(_MAX_NEWTON_STEPS):
        trial_df = join_summary(weighted_df, active_df, ["key"], "inner")
        objective_df = _evaluate_objective(
            trial_df, [group_col, "weights", "reached"], features, label, c
        )
        improvement_expr = "aggregate(zip_with(gradient, step, (g, s) -> g * s), 0D, (total, term) -> total + term) / 2"
        # Backtrack by halving the step if the objective increased. Strict convexity guarantees termination.
        state_df = materialize_as_table(
            objective_df.withColumn(
                "step", compute_newton_steps("gradient", "hessian")
            ).selectExpr(
                f"struct(`{group_col}`) AS key",
                """IF(objective <= reached, zip_with(trial, step, (t, s) -> t - s),
                      zip_with(trial, weights, (t, w) -> (t + w) / 2)) AS trial""",
                "IF(objective <= reached, trial, weights) AS weights",
                "least(objective, reached) AS reached",
                f"objective <= reached AND {improvement_expr} <= {_SOLVER_TOLERANCE} * objective AS is_final",
            )
        )
        converged_dfs.append(
            state_df.filter("is_final").selectExpr(
                "key", "weights", "reached AS objective"
            )
        )
        if (active_df := state_df.filter("NOT is_final").drop("is_final")).isEmpty():
            return group_counts_df.join(
                reduce(DataFrame.union, converged_dfs), "key", "left"
            ).selectExpr("key.*", "* EXCEPT (key)")
    raise ArithmeticError(f"some groups did not converge in {_MAX_NEWTON_STEPS} steps")


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _evaluate_objective(
    weighted_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    c: float,
) -> DataFrame:
    """Compute the ``objective``, ``gradient`` and flattened ``hessian`` for each key at its ``trial`` weights."""
    input_exprs = ["1D", *(f"double(`{name}`)" for name in features)]
    terms = list(enumerate(input_exprs))
    penalties = [0.0] + [1 / c] * len(features)
    scored_df = weighted_df.selectExpr(
        "*",
        f"{' + '.join(f'trial[{i}] * {x}' for i, x in terms)} AS logit",
        "(1 + tanh(logit / 2)) / 2 AS chance",
        f"log1p(exp(-abs(logit))) + greatest(logit, 0) - `{label}` * logit AS loss",
    )

    def sum_with_penalty(row_expr: str, penalty_expr: str) -> Column:
        return expr(f"sum({WEIGHT_COLUMN} * {row_expr}) + {penalty_expr}")

    objective = sum_with_penalty(
        "loss",
        " + ".join(f"{penalties[i] / 2}D * pow(trial[{i}], 2)" for i, _ in terms),
    )
    gradient = [
        sum_with_penalty(f"(chance - `{label}`) * {x}", f"{penalties[i]}D * trial[{i}]")
        for i, x in terms
    ]
    hessian = [
        sum_with_penalty(
            f"chance * (1 - chance) * {input_exprs[min(i, j)]} * {input_exprs[max(i, j)]}",
            f"{penalties[i] * (i == j)}D",
        )
        for i, _ in terms
        for j, _ in terms
    ]
    aggregations = {
        "objective": objective,
        "gradient": array(*gradient),
        "hessian": array(*hessian),
    }
    return scored_df.groupBy(*keys, "trial").agg(
        *(column.alias(name) for name, column in aggregations.items())
    )


def _compute_newton_step(
    gradient: Sequence[float], hessian: Sequence[float]
) -> np.ndarray:
    return np.linalg.solve(np.reshape(hessian, (len(gradient), -1)), gradient)
