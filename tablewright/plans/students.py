"""Labelling, profiling and train/test splitting of the student table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.operators import ordering, profiling
from tablewright.operators.domains import Domain, in_domain
from tablewright.operators.features import meets_all_minimums, select_features
from tablewright.operators.splitting import compute_split
from tablewright.sources.synthetic import generate_uniform_table
from tablewright.sources.tables import read_table

LABEL = "pass_fail"
SEED = 42

# Minimum values required to pass, and the ranges that synthetic students are sampled from.
PASS_THRESHOLDS = {"attendance": 70, "assignment_scores": 50, "midterm_scores": 50}
SYNTHETIC_VALUE_RANGES = {
    "attendance": range(50, 100),
    "assignment_scores": range(100),
    "midterm_scores": range(100),
}

FEATURES = tuple(PASS_THRESHOLDS)

# Training requires all three features. Scoring imputes missing values with 50.
TRAINING_DOMAINS = dict.fromkeys(FEATURES, Domain(range(101)))
SCORING_DOMAINS = dict.fromkeys(FEATURES, Domain(range(101), default=50))


def read_labelled_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all students and add the pass/fail label."""
    return read_table(spark, data_dir, "students").withColumn(
        LABEL, meets_all_minimums(PASS_THRESHOLDS)
    )


def read_valid_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled students that are valid for training and evaluation."""
    return read_labelled_students(spark, data_dir).filter(in_domain(TRAINING_DOMAINS))


def with_split(students: DataFrame) -> DataFrame:
    """Add a ``split`` column: ``test`` for a reproducible random 20% of the students, ``train`` for the rest."""
    return students.withColumn(
        "split", compute_split(students, "student_id", seed=SEED).side
    )


def synthetic_table(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Generate a labelled synthetic student table with the same row count as the real one."""
    n_rows = read_table(spark, data_dir, "students").count()
    return generate_uniform_table(
        spark, n_rows, SYNTHETIC_VALUE_RANGES, seed
    ).withColumn(LABEL, meets_all_minimums(PASS_THRESHOLDS))


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with its pass/fail label."""
    return select_features(
        read_labelled_students(spark, data_dir), FEATURES, LABEL, ["student_id"]
    )


def head_rows(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Preview the first ``n`` students in source order."""
    students = read_table(spark, data_dir, "students").select(
        "student_id", "school", *FEATURES
    )
    return ordering.head_rows(students, ["student_id"], n)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of the features and the label."""
    return profiling.describe(
        read_labelled_students(spark, data_dir), [*FEATURES, LABEL]
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each label and feature value, ranked by descending frequency."""
    counts = profiling.count_values(
        read_labelled_students(spark, data_dir), [LABEL, *FEATURES]
    )
    return counts.withColumn("pos", expr("int(pos)"))


def train_test_split(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign students to an exact, reproducible random 80/20 train/test split, and include each split's row count."""
    students = read_table(spark, data_dir, "students").select("student_id")
    split = compute_split(students, "student_id", seed=seed)
    split_size_expr = (
        f"IF(split = 'test', {split.n_test}L, {split.n_train}L) AS split_rows"
    )
    return students.withColumn("split", split.side).selectExpr("*", split_size_expr)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the training and test feature sets."""
    return profiling.compute_table_shape(
        with_split(read_valid_students(spark, data_dir)).select("split", *FEATURES),
        ["split"],
    )
