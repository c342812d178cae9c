"""House price model training, batch scoring and evaluation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, pmod, when

from tablewright.functions.text import format_currency
from tablewright.operators import evaluation, profiling, training
from tablewright.operators.domains import (
    Domain,
    in_domain,
    build_scenario_grid,
    split_by_validity,
)
from tablewright.operators.features import WEIGHT_COLUMN
from tablewright.operators.scoring import (
    LinearFormula,
    load_model,
    predict_value,
    save_model,
)
from tablewright.operators.splitting import compute_split
from tablewright.sinks.tables import replace_snapshot
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize, resolve_output_folder

LABEL = "sale_price"

# Valid values for each input feature.
DOMAINS = {
    "size_sqft": Domain(range(500, 3501, 50)),
    "bedrooms": Domain((1, 2, 3, 4, 5)),
    "age_years": Domain(range(31)),
}
FEATURES = tuple(DOMAINS)

# Used when the caller does not provide a model path.
DEFAULT_MODEL = LinearFormula(
    50_000, {"size_sqft": 150, "bedrooms": 10_000, "age_years": -1_000}
)

_SOLD_CONDITION = f"{LABEL} > 0 AND {LABEL} < double('inf')"


def house_price_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every house with the regression model at ``model_path``. If omitted, save and use the default model.

    Writes ``estimates``. Houses with invalid features get no prediction and are written to ``quarantine``.
    """
    out = resolve_output_folder(spark, out)
    model = load_model(
        model_path or save_model(DEFAULT_MODEL.as_regressor(), out, "stand_in_model")
    )
    valid_df, rejected_df = split_by_validity(_read_houses(spark, data_dir), DOMAINS)
    quarantined_df = replace_snapshot(rejected_df, out, "quarantine").selectExpr(
        "house_id", "false AS accepted"
    )
    predictions_df = _with_predicted_price(model, valid_df).selectExpr(
        "house_id", "true AS accepted", "prediction_label", "price_text"
    )
    return replace_snapshot(
        predictions_df.unionByName(quarantined_df, allowMissingColumns=True),
        out,
        "estimates",
    )


def fit_house_regression(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Fit a least-squares regression of price on size, bedrooms and age for sold houses, and return its coefficients.

    Saves ``model``. If there is no unique solution, returns no rows and saves nothing.
    """
    weighted_df = _aggregate_price_stats(_read_sold_houses(spark, data_dir))
    if not training.has_unique_linear_fit(weighted_df, FEATURES):
        return training.build_coefficient_rows(
            {},
            weighted_df.selectExpr(
                f"sum({WEIGHT_COLUMN}) AS n_train", "double(NULL) AS rmse"
            ),
        )
    model = training.fit_regressor(weighted_df, FEATURES, LABEL)
    save_model(model, resolve_output_folder(spark, out))
    rmse_expr = f"sqrt(sum({WEIGHT_COLUMN} * (variance + pow(prediction_label - {LABEL}, 2))) / sum({WEIGHT_COLUMN})) AS rmse"
    metrics_df = predict_value(model, weighted_df).selectExpr(
        f"sum({WEIGHT_COLUMN}) AS n_train", rmse_expr
    )
    return training.build_coefficient_rows(training.coefficients(model), metrics_df)


def house_model_training(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Train on 80% of the sold houses, save and reload the ``model``, and score every valid house with it.

    Writes ``rejected_houses``, and ``test_errors`` with the metrics on the 20% holdout set.
    """
    out = resolve_output_folder(spark, out)
    valid_df, rejected_df = split_by_validity(_read_houses(spark, data_dir), DOMAINS)
    replace_snapshot(rejected_df, out, "rejected_houses")
    split = compute_split(valid_df.filter(_SOLD_CONDITION), "house_id")
    if not split.n_train:
        raise ValueError("training needs at least two sold houses")
    split_df = valid_df.withColumn(
        "split", when(expr(_SOLD_CONDITION), split.side).otherwise("unsold")
    )
    model = training.fit_regressor(
        _aggregate_price_stats(split_df.filter("split = 'train'")), FEATURES, LABEL
    )
    predictions_df = _with_predicted_price(load_model(save_model(model, out)), split_df)
    replace_snapshot(
        predictions_df.filter("split = 'test'").agg(
            *evaluation.regression_metrics(LABEL)
        ),
        out,
        "test_errors",
    )
    return predictions_df.select(
        "house_id", "split", LABEL, "prediction_label", "price_text"
    )


def house_scenario_grid(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return the predicted price and the number of matching houses for every valid feature combination."""
    counts_df = (
        _read_houses(spark, data_dir)
        .filter(in_domain(DOMAINS))
        .groupBy(*FEATURES)
        .agg(expr("count(*) AS n_houses"))
    )
    grid_df = _with_predicted_price(
        _load_model_or_default(model_path), build_scenario_grid(spark, DOMAINS)
    )
    return grid_df.join(counts_df, list(FEATURES), "left").fillna({"n_houses": 0})


def house_price_errors(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compute regression metrics for predicted versus actual sale prices in each district."""
    predictions_df = predict_value(
        _load_model_or_default(model_path), _read_sold_houses(spark, data_dir)
    )
    return predictions_df.groupBy("district").agg(*evaluation.regression_metrics(LABEL))


def price_band_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_path: str | None = None,
    width: int = 50_000,
) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted price bands for sold houses.

    Each band is labelled by its lower bound, a multiple of ``width`` dollars. Predictions are rounded to whole dollars
    first. Returns one row per pair of observed bands. Prices of 1e15 or more are excluded as data errors. If
    ``model_path`` is omitted, the default model is saved and used.
    """
    model = load_model(
        model_path
        or save_model(DEFAULT_MODEL.as_regressor(), resolve_output_folder(spark, out))
    )
    predictions_df = predict_value(
        model, _read_sold_houses(spark, data_dir).filter(f"{LABEL} < 1e15")
    )
    price_cols = {
        "actual": floor(LABEL),
        "predicted": F.round("prediction_label").cast("long"),
    }
    bands_df = predictions_df.select(
        *(
            (price - pmod(price, lit(width))).alias(name)
            for name, price in price_cols.items()
        )
    )
    return evaluation.with_shares(
        evaluation.confusion_counts(bands_df, "actual", prediction="predicted")
    )


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature and label columns in a single pass, using approximate quartiles."""
    return profiling.describe(
        _read_houses(spark, data_dir), [*FEATURES, LABEL], exact=False
    )


def _read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def _read_sold_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_houses(spark, data_dir).filter(
        f"{in_domain(DOMAINS)} AND {_SOLD_CONDITION}"
    )


def _aggregate_price_stats(sold_df: DataFrame) -> DataFrame:
    """Compute sufficient statistics for least squares: count, mean price and variance per feature combination."""
    agg_exprs = [
        f"count(*) AS {WEIGHT_COLUMN}",
        f"avg({LABEL}) AS {LABEL}",
        f"var_pop({LABEL}) AS variance",
    ]
    return materialize(sold_df.groupBy(*FEATURES).agg(*map(expr, agg_exprs)))


def _load_model_or_default(model_path: str | None) -> PipelineModel:
    return load_model(model_path) if model_path else DEFAULT_MODEL.as_regressor()


def _with_predicted_price(model: PipelineModel, houses_df: DataFrame) -> DataFrame:
    return predict_value(model, houses_df).withColumn(
        "price_text", format_currency("prediction_label")
    )
