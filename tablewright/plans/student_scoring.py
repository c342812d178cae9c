"""Batch scoring of students with a saved pass/fail model, and evaluation reports for that model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.text import decode_label
from tablewright.operators import evaluation
from tablewright.operators.domains import build_scenario_grid, split_by_validity
from tablewright.operators.scoring import LinearFormula, load_model, predict_class
from tablewright.plans.student_training import train_and_save
from tablewright.plans.students import (
    FEATURES,
    LABEL,
    SCORING_DOMAINS,
    read_valid_students,
)
from tablewright.sinks.tables import replace_snapshot
from tablewright.sources.tables import read_table
from tablewright.workspace import resolve_output_folder

# Logit formula of the classifier that the reports evaluate when no other model is given.
DEFAULT_MODEL = LinearFormula(
    -22.41, {"attendance": 0.14, "assignment_scores": 0.08, "midterm_scores": 0.08}
)


def with_pass_prediction(model: PipelineModel, students: DataFrame) -> DataFrame:
    """Add the ``probability`` of passing and the ``verdict``, PASS or FAIL."""
    predicted_label = decode_label("prediction", {1: "PASS"}, "FAIL")
    return (
        predict_class(model, students)
        .withColumn("verdict", predicted_label)
        .drop("prediction")
    )


def student_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score all students with the model at ``model_path``, training a model first if no path is given.

    Writes ``verdicts``. Students with an out-of-range value get a null verdict and are also written to ``quarantine``.
    """
    out = resolve_output_folder(spark, out)
    model = load_model(
        model_path or train_and_save(read_valid_students(spark, data_dir), out)
    )
    students = read_table(spark, data_dir, "students").select("student_id", *FEATURES)
    valid, invalid = split_by_validity(students, SCORING_DOMAINS)
    quarantined = replace_snapshot(invalid, out, "quarantine").selectExpr(
        "* EXCEPT (violations)", "false AS accepted"
    )
    predictions = with_pass_prediction(model, valid.selectExpr("*", "true AS accepted"))
    return replace_snapshot(
        predictions.unionByName(quarantined, allowMissingColumns=True), out, "verdicts"
    )


def student_scenario_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every valid feature combination and report the minimum midterm score needed to pass.

    Without a ``model_path``, a model is first trained on all valid students.
    """
    model = load_model(
        model_path
        or train_and_save(
            read_valid_students(spark, data_dir), resolve_output_folder(spark, out)
        )
    )
    return (
        predict_class(model, build_scenario_grid(spark, SCORING_DOMAINS))
        .groupBy("attendance", "assignment_scores")
        .agg(
            expr("int(count(*)) AS n_scenarios"),
            expr("int(sum(prediction)) AS n_pass"),
            expr("min(midterm_scores) FILTER (WHERE prediction = 1) AS min_midterm"),
        )
    )


def student_what_if(
    spark: SparkSession, data_dir: str, *, model: LinearFormula = DEFAULT_MODEL
) -> DataFrame:
    """For each student predicted to fail, compute the minimum increase in each feature alone needed to pass."""
    valid, _ = split_by_validity(
        read_table(spark, data_dir, "students"), SCORING_DOMAINS
    )
    aliases = dict(
        zip(FEATURES, ("attendance_raise", "assignment_raise", "midterm_raise"))
    )
    min_increases = [
        model.least_raise(feature, SCORING_DOMAINS[feature].allowed[-1]).alias(alias)
        for feature, alias in aliases.items()
    ]
    when_clauses = " ".join(
        f"WHEN {alias} THEN '{feature}'" for feature, alias in aliases.items()
    )
    failing = valid.filter(f"{model.sql()} <= 0").select("student_id", *min_increases)
    return failing.selectExpr(
        "*",
        f"CASE least({', '.join(aliases.values())}) {when_clauses} END AS best_feature",
    )


def student_predictions(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return the true label, predicted probability and predicted class for every valid student."""
    model = load_model(model_path) if model_path else DEFAULT_MODEL.as_classifier()
    scored = predict_class(model, read_valid_students(spark, data_dir))
    return scored.select("student_id", "school", LABEL, "probability", "prediction")


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compute the classifier's confusion matrix, including cells with a zero count."""
    return evaluation.confusion_counts(
        student_predictions(spark, data_dir, model_path=model_path), LABEL
    )


def accuracy_by_school(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compute the classifier's accuracy per school and overall."""
    scored = student_predictions(spark, data_dir, model_path=model_path)
    per_school = scored.groupBy("school").agg(*evaluation.accuracy_metrics(LABEL))
    overall = per_school.selectExpr(
        "'all' AS scope",
        "string(NULL) AS school",
        "coalesce(sum(n), 0) AS n",
        "coalesce(sum(n_correct), 0) AS n_correct",
        "sum(n_correct) / sum(n) AS accuracy",
    )
    return overall.unionByName(per_school.selectExpr("'school' AS scope", "*"))


def decision_threshold_curve(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compute confusion counts and accuracy at each probability threshold, for tuning the decision threshold."""
    curve = evaluation.threshold_curve(
        student_predictions(spark, data_dir, model_path=model_path), LABEL
    )
    return curve.withColumnsRenamed(
        {"precision": "pass_precision", "recall": "pass_recall"}
    )
