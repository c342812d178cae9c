"""Training and evaluation of the pass/fail model.

Students are first aggregated into weighted rows, one per distinct feature combination. The three features allow about
a million combinations, so the cost of fitting and evaluation is independent of the number of students.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tablewright.operators import evaluation, profiling, training
from tablewright.operators.domains import split_by_validity
from tablewright.operators.features import WEIGHT_COLUMN, aggregate_weighted_rows
from tablewright.operators.scoring import (
    LinearFormula,
    load_model,
    predict_class,
    save_model,
)
from tablewright.plans.students import (
    FEATURES,
    LABEL,
    TRAINING_DOMAINS,
    read_labelled_students,
    read_valid_students,
    with_split,
)
from tablewright.session import run_concurrently
from tablewright.sinks.tables import replace_snapshots
from tablewright.workspace import materialize, resolve_output_folder


def train_and_save(students: DataFrame, out: str) -> str:
    """Fit the model on valid, labelled students, save it as ``model`` under ``out``, and return its path."""
    return save_model(_fit_model(_aggregate_cases(students)), out)


def fit_logistic(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Fit and save the model on all valid students, and return the coefficients of the reloaded model.

    Returns no rows and saves nothing unless both classes are present.
    """
    weighted_rows = _aggregate_cases(read_valid_students(spark, data_dir))
    coefficients = {}
    if model := training.fit_classifier(weighted_rows, FEATURES, LABEL):
        coefficients = training.coefficients(
            load_model(save_model(model, resolve_output_folder(spark, out)))
        )
    return training.build_coefficient_rows(
        coefficients, weighted_rows.selectExpr(f"sum({WEIGHT_COLUMN}) AS n_train")
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, and count the valid students whose probability changes after reloading."""
    weighted_rows = _aggregate_cases(read_valid_students(spark, data_dir))
    model = _fit_model(weighted_rows)
    before = predict_class(model, weighted_rows).selectExpr(
        *weighted_rows.columns, "probability AS before_saving"
    )
    after = predict_class(
        load_model(save_model(model, resolve_output_folder(spark, out))), before
    )
    n_changed_expr = (
        f"sum(IF(probability = before_saving, 0, {WEIGHT_COLUMN})) AS n_changed"
    )
    return after.selectExpr(f"sum({WEIGHT_COLUMN}) AS n_students", n_changed_expr)


def student_model_training(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Train and save ``model`` from the raw table, and return the prediction for every valid student.

    Also writes the reports ``rejected_students``, ``statistics``, ``label_counts`` and ``split_shapes``, plus
    ``test_accuracy`` and ``test_confusion`` for the 20% test set.
    """
    out = resolve_output_folder(spark, out)
    students, rejected = split_by_validity(
        read_labelled_students(spark, data_dir), TRAINING_DOMAINS
    )

    def profile() -> None:
        statistics = profiling.describe(students, [*FEATURES, LABEL])
        replace_snapshots(
            {"rejected_students": rejected, "statistics": statistics}, out
        )

    def train() -> DataFrame:
        students_with_split = with_split(students)
        model, scored_cases = _fit_on_training_rows(students_with_split)
        run_concurrently(
            spark,
            partial(save_model, model, out),
            partial(_write_fit_reports, scored_cases, out),
        )
        return predict_class(model, students_with_split).select(
            "student_id", "split", LABEL, "probability", "prediction"
        )

    predictions, _ = run_concurrently(spark, train, profile)
    return predictions


def student_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return one row with the split sizes and the test set's confusion counts and accuracy."""
    _, scored = _fit_on_training_rows(with_split(read_valid_students(spark, data_dir)))
    counts = scored.selectExpr(
        "*", f"IF(split = 'test', {WEIGHT_COLUMN}, 0) AS held_out"
    ).agg(
        expr(f"sum({WEIGHT_COLUMN} - held_out) AS n_train"),
        expr("sum(held_out) AS n_test"),
        lit(len(FEATURES)).alias("n_features"),
        *evaluation.confusion_metrics(LABEL, "held_out"),
    )
    return counts.selectExpr("*", "(tn + tp) / n_test AS accuracy")


def student_cross_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return the log loss and accuracy of each fold.

    The table is read once. A fold is omitted if its training set does not contain both classes.
    """
    students = read_valid_students(spark, data_dir).selectExpr(
        "*", f"int(pmod(student_id, {folds:d})) AS fold"
    )
    weighted_rows = _aggregate_cases(students, "fold")

    def fit_logit_expr(test_fold: int) -> str:
        model = training.fit_classifier(
            weighted_rows.filter(f"fold <> {test_fold}"), FEATURES, LABEL
        )
        if model is None:
            return "double(NULL)"
        coefficients = training.coefficients(model)
        return LinearFormula(coefficients.pop("intercept"), coefficients).sql()

    logit_exprs = run_concurrently(
        spark, *(partial(fit_logit_expr, fold) for fold in range(folds))
    )
    scored = weighted_rows.selectExpr(
        "*", f"array({', '.join(logit_exprs)})[fold] AS logit"
    ).filter("logit IS NOT NULL")
    loss_expr = f"log1p(exp(-abs(logit))) + greatest(logit, 0) - {LABEL} * logit"
    per_fold = scored.groupBy("fold").agg(
        expr(f"sum({WEIGHT_COLUMN}) AS n_test"),
        expr(
            f"sum({WEIGHT_COLUMN} * ({loss_expr})) / sum({WEIGHT_COLUMN}) AS log_loss"
        ),
        expr(
            f"sum(IF(int(logit > 0) = {LABEL}, {WEIGHT_COLUMN}, 0)) / sum({WEIGHT_COLUMN}) AS accuracy"
        ),
    )
    n_train = weighted_rows.agg(F.sum(WEIGHT_COLUMN)).scalar() - col("n_test")
    return per_fold.select(
        "fold", n_train.alias("n_train"), "n_test", "log_loss", "accuracy"
    )


def fit_logistic_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each school. A school with only one class has no coefficients."""
    models = training.fit_classifier_per_group(
        read_labelled_students(spark, data_dir), "school", TRAINING_DOMAINS, LABEL
    )
    coefficient_names = ("intercept", "w_attendance", "w_assignment", "w_midterm")
    coefficient_exprs = [
        f"weights[{i}] AS {name}" for i, name in enumerate(coefficient_names)
    ]
    return models.selectExpr(
        "school",
        "n AS n_students",
        "n_positive AS n_pass",
        *coefficient_exprs,
        "objective",
    )


def _aggregate_cases(students: DataFrame, *keys: str) -> DataFrame:
    return materialize(aggregate_weighted_rows(students, FEATURES, LABEL, keys))


def _fit_model(weighted_rows: DataFrame) -> PipelineModel:
    model = training.fit_classifier(weighted_rows, FEATURES, LABEL)
    if model is None:
        raise ValueError("training needs students who pass and students who fail")
    return model


def _fit_on_training_rows(
    students_with_split: DataFrame,
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split, and return the model and the scored weighted rows of both splits."""
    weighted_rows = _aggregate_cases(students_with_split, "split")
    model = _fit_model(weighted_rows.filter("split = 'train'"))
    return model, predict_class(model, weighted_rows)


def _write_fit_reports(scored_cases: DataFrame, out: str) -> None:
    counts = materialize(
        scored_cases.groupBy("split", LABEL, "prediction").agg(
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN)
        )
    )
    test_counts = counts.filter("split = 'test'")
    row_count = expr(f"sum({WEIGHT_COLUMN}) AS n_rows")
    reports = {
        "label_counts": counts.groupBy(LABEL).agg(row_count),
        "split_shapes": counts.groupBy("split").agg(
            row_count, lit(len(FEATURES)).alias("n_cols")
        ),
        "test_accuracy": test_counts.agg(
            *evaluation.accuracy_metrics(LABEL, WEIGHT_COLUMN)
        ),
        "test_confusion": evaluation.confusion_counts(
            test_counts, LABEL, WEIGHT_COLUMN
        ),
    }
    replace_snapshots(reports, out)
