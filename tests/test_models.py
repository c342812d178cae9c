"""Tests for train/test splits, model fitting and scoring, checked against NumPy on the raw rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from tablewright.operators.domains import Domain
from tablewright.operators.scoring import load_model, predict_class
from tablewright.operators.splitting import compute_split
from tablewright.operators.training import fit_classifier_per_group, require_convergence
from tablewright.plans import houses, student_scoring, student_training, students
from tablewright.sources.synthetic import generate_uniform_table
from tests.brute_force import (
    predict_pass_probability,
    logistic_objective,
    fit_logistic_regression,
)
from tests.support import (
    assert_same_rows,
    read_input_rows,
    read_stored_rows,
    write_table,
)

FEATURES = ("attendance", "assignment_scores", "midterm_scores")
BASE_TS = datetime(2025, 1, 1)


def valid_students(data_dir):
    return [
        row
        for row in read_input_rows(data_dir, "students")
        if all(row[name] in range(101) for name in FEATURES)
    ]


def build_student_arrays(rows):
    features = np.array([[row[name] for name in FEATURES] for row in rows], float)
    return features, (features >= [70, 50, 50]).all(axis=1).astype(int)


def read_valid_houses(data_dir):
    return [
        row
        for row in read_input_rows(data_dir, "houses")
        if row["size_sqft"] in range(500, 3501, 50)
        and row["bedrooms"] in range(1, 6)
        and row["age_years"] in range(31)
    ]


def is_sold(house):
    return 0 < (house["sale_price"] or 0) < math.inf


def build_price_arrays(rows):
    design_matrix = np.array(
        [[1, row["size_sqft"], row["bedrooms"], row["age_years"]] for row in rows],
        float,
    )
    return design_matrix, np.array([row["sale_price"] for row in rows], float)


def test_synthetic_student_features_are_uniform_and_uncorrelated(spark, data_dir):
    pdf = students.synthetic_table(spark, data_dir).toPandas().sort_values("id")
    n = len(read_input_rows(data_dir, "students"))
    assert list(pdf.id) == list(range(n))
    assert list(pdf.pass_fail) == list(build_student_arrays(pdf.to_dict("records"))[1])
    for name, values in zip(FEATURES, (range(50, 100), range(100), range(100))):
        counts, expected_count = Counter(pdf[name]), n / len(values)
        assert set(counts) <= set(values)
        assert all(
            abs(counts[value] - expected_count) <= 5 * math.sqrt(expected_count) + 3
            for value in values
        )
    assert np.abs(
        pdf[["id", *FEATURES]].corr().to_numpy() - np.eye(4)
    ).max() < 5 / math.sqrt(n)


def test_generated_values_depend_only_on_seed_column_and_id(spark):
    baseline = generate_uniform_table(spark, 20, {"a": range(10, 100, 10)}, 1).collect()
    assert (
        generate_uniform_table(spark, 900, {"b": range(5), "a": range(10, 100, 10)}, 1)
        .drop("b")
        .collect()[:20]
        == baseline
    )
    assert (
        generate_uniform_table(spark, 20, {"a": range(10, 100, 10)}, 2).collect()
        != baseline
    )


def test_split_has_exact_sizes_and_is_uniform_over_ids(spark, data_dir):
    rows = sorted(students.train_test_split(spark, data_dir).collect())
    assert [row.student_id for row in rows] == sorted(
        row["student_id"] for row in read_input_rows(data_dir, "students")
    )
    split_sizes = Counter(row.split for row in rows)
    assert split_sizes["test"] == math.ceil(len(rows) / 5)
    assert all(row.split_rows == split_sizes[row.split] for row in rows)
    cumulative_counts = np.cumsum([row.split == "test" for row in rows])
    for window in (10, 30, 100, 300):
        assert (
            np.abs(
                cumulative_counts[window:] - cumulative_counts[:-window] - window / 5
            ).max()
            <= 3 * math.sqrt(window) + 1
        )


@pytest.mark.parametrize(
    ("n", "n_test"), [(0, 0), (1, 1), (6, 2), (15, 3), (300_001, 60_001)]
)
def test_split_is_independent_of_partitioning(spark, n, n_test):
    holdout_stats = []
    for df in (spark.range(n), spark.range(n - 1, -1, -1, 3)):
        split = compute_split(df, "id")
        assert (split.n_train, split.n_test) == (n - n_test, n_test)
        holdout_stats.append(
            df.where(split.side == "test").selectExpr("count(*)", "sum(id)").first()
        )
    assert holdout_stats[0] == holdout_stats[1] and holdout_stats[0][0] == n_test


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        compute_split(spark.range(10).selectExpr("7 AS id"), "id")


def test_logistic_fit_reaches_optimum_and_saved_model_can_score(spark, data_dir, out):
    rows = valid_students(data_dir)
    expected_weights = fit_logistic_regression(*build_student_arrays(rows))
    fitted = student_training.fit_logistic(spark, data_dir, out=out).collect()
    assert [(row.term, row.n_train) for row in fitted] == [
        (term, len(rows)) for term in ("intercept", *FEATURES)
    ]
    np.testing.assert_allclose(
        [row.coefficient for row in fitted], expected_weights, rtol=1e-6
    )

    imputed_features = {
        row["student_id"]: [50 if row[name] is None else row[name] for name in FEATURES]
        for row in read_input_rows(data_dir, "students")
    }
    scored = student_scoring.student_batch_scoring(
        spark, data_dir, out=out, model_path=f"{out}/model"
    ).collect()
    assert_same_rows(
        [row[:4] for row in scored],
        [(key, *values) for key, values in imputed_features.items()],
    )
    for row in scored:
        if all(value in range(101) for value in row[1:4]):
            assert row.accepted and row.probability == pytest.approx(
                predict_pass_probability(expected_weights, row[1:4]), abs=1e-5
            )
            assert row.verdict == ("PASS" if row.probability > 0.5 else "FAIL")
        else:
            assert row[4:] == (False, None, None)
    assert_same_rows(
        read_stored_rows(out, "quarantine", "student_id"),
        [row[:1] for row in scored if not row.accepted],
    )


def test_training_uses_only_train_split(spark, data_dir, out):
    rows = valid_students(data_dir)
    results_by_id = {
        row.student_id: row
        for row in student_training.student_model_training(
            spark, data_dir, out=out
        ).collect()
    }
    scored = [results_by_id.pop(row["student_id"]) for row in rows]
    assert not results_by_id and [row.pass_fail for row in scored] == list(
        build_student_arrays(rows)[1]
    )
    expected_weights = fit_logistic_regression(
        *build_student_arrays(
            [row for row, result in zip(rows, scored) if result.split == "train"]
        )
    )
    np.testing.assert_allclose(
        [row.probability for row in scored],
        predict_pass_probability(expected_weights, build_student_arrays(rows)[0]),
        atol=1e-5,
    )

    confusion = Counter(
        (row.pass_fail, row.prediction) for row in scored if row.split == "test"
    )
    n_test = math.ceil(len(rows) / 5)
    accuracy = (confusion[0, 0] + confusion[1, 1]) / n_test
    assert confusion.total() == n_test and accuracy > 0.8
    report = (
        len(rows) - n_test,
        n_test,
        3,
        confusion[0, 0],
        confusion[0, 1],
        confusion[1, 0],
        confusion[1, 1],
        accuracy,
    )
    assert_same_rows(student_training.student_holdout_report(spark, data_dir), [report])
    assert_same_rows(read_stored_rows(out, "test_accuracy", "accuracy"), [(accuracy,)])
    assert_same_rows(
        read_stored_rows(out, "split_shapes", "split", "n_rows", "n_cols"),
        [("train", report[0], 3), ("test", n_test, 3)],
    )
    assert all(
        confusion[cell[:2]] == cell[2]
        for cell in read_stored_rows(out, "test_confusion", "actual", "predicted", "n")
    )

    rescored_df = predict_class(
        load_model(f"{out}/model"), students.read_valid_students(spark, data_dir)
    )
    assert dict(rescored_df.select("student_id", "probability").collect()) == {
        row.student_id: row.probability for row in scored
    }


def test_model_round_trip_preserves_scores(spark, data_dir):
    assert_same_rows(
        student_training.model_roundtrip(spark, data_dir),
        [(len(valid_students(data_dir)), 0)],
    )


def test_cross_validation(spark, data_dir):
    rows = valid_students(data_dir)
    folds = student_training.student_cross_validation(spark, data_dir).collect()
    assert sorted(fold.fold for fold in folds) == list(range(5))
    for fold in folds:
        features, labels = build_student_arrays(
            [row for row in rows if row["student_id"] % 5 == fold.fold]
        )
        probabilities = predict_pass_probability(
            fit_logistic_regression(
                *build_student_arrays(
                    [row for row in rows if row["student_id"] % 5 != fold.fold]
                )
            ),
            features,
        )
        assert (fold.n_train, fold.n_test) == (len(rows) - len(labels), len(labels))
        assert fold.log_loss == pytest.approx(
            -np.log(np.where(labels, probabilities, 1 - probabilities)).mean(), rel=1e-6
        )
        assert fold.accuracy == pytest.approx(((probabilities > 0.5) == labels).mean())


def test_fits_one_model_per_school(spark, data_dir):
    rows_by_school = defaultdict(list)
    for row in valid_students(data_dir):
        rows_by_school[row["school"]].append(row)
    for model in student_training.fit_logistic_per_school(spark, data_dir).collect():
        features, labels = build_student_arrays(rows_by_school.pop(model.school))
        assert (model.n_students, model.n_pass) == (len(labels), labels.sum())
        if labels.min() == labels.max():
            assert model[3:] == (None,) * 5
        else:
            min_objective = logistic_objective(
                fit_logistic_regression(features, labels), features, labels
            )
            assert [
                model.objective,
                logistic_objective(np.array(model[3:7]), features, labels),
            ] == pytest.approx([min_objective] * 2, rel=1e-8)
    assert not rows_by_school


def test_fits_large_group_with_wide_domains_and_rejects_unconverged_weights(spark):
    df = spark.range(30_000).selectExpr(
        "'hot' AS school",
        "id AS a",
        "id % 7 AS b",
        "id % 11 AS c",
        "int(id + hash(id) % 9000 > 20000) AS label",
    )
    (model,) = fit_classifier_per_group(
        df, "school", dict.fromkeys("abc", Domain(range(10**9))), "label"
    ).collect()
    pdf = df.toPandas()
    features = pdf[list("abc")].to_numpy(float)
    labels = pdf.label.to_numpy()
    assert model.objective == pytest.approx(
        logistic_objective(fit_logistic_regression(features, labels), features, labels)
    )
    weighted_df = df.selectExpr("*", "1 AS n_rows")
    require_convergence(weighted_df, "abc", "label", model.weights)
    with pytest.raises(ArithmeticError, match="did not converge"):
        require_convergence(
            weighted_df, "abc", "label", [0.9 * weight for weight in model.weights]
        )


def test_scenario_grid(spark, data_dir):
    expected_weights = fit_logistic_regression(
        *build_student_arrays(valid_students(data_dir))
    )
    grid = sorted(student_scoring.student_scenario_grid(spark, data_dir).collect())
    assert [row[:3] for row in grid] == [
        (a, b, 101) for a in range(101) for b in range(101)
    ]
    grid_probabilities = predict_pass_probability(
        expected_weights, np.indices((101, 101, 101)).reshape(3, -1).T
    ).reshape(-1, 101)
    for row, probabilities in zip(grid, grid_probabilities):
        assert (
            (probabilities > 0.50001).sum()
            <= row.n_pass
            <= (probabilities > 0.49999).sum()
        )
        assert row.min_midterm == (101 - row.n_pass if row.n_pass else None)


def test_single_class_data_yields_no_model(spark, tmp_path):
    failing_students = [(i, "school", BASE_TS, i, i, i) for i in range(10)]
    data_dir = write_table(tmp_path, "students", failing_students)
    assert student_training.fit_logistic(spark, data_dir).collect() == []
    with pytest.raises(ValueError, match="students who pass"):
        student_training.student_holdout_report(spark, data_dir)
    write_table(
        tmp_path, "students", [*failing_students, (-2, None, BASE_TS, 90, 90, 90)]
    )
    assert sorted(
        row.fold
        for row in student_training.student_cross_validation(spark, data_dir).collect()
    ) == [0, 1, 2, 4]


def test_price_regression_matches_least_squares_and_can_score(spark, data_dir, out):
    design_matrix, prices = build_price_arrays(
        list(filter(is_sold, read_valid_houses(data_dir)))
    )
    coefficients = np.linalg.lstsq(design_matrix, prices)[0]
    rmse = float(np.sqrt(np.mean((design_matrix @ coefficients - prices) ** 2)))
    terms = zip(
        ("intercept", "size_sqft", "bedrooms", "age_years"), coefficients.tolist()
    )
    assert_same_rows(
        houses.fit_house_regression(spark, data_dir, out=out),
        [(*term, len(prices), rmse) for term in terms],
    )
    predictions_df = houses.house_price_scoring(
        spark, data_dir, out=out, model_path=f"{out}/model"
    ).where("accepted")
    expected = zip(
        (row["house_id"] for row in read_valid_houses(data_dir)),
        (build_price_arrays(read_valid_houses(data_dir))[0] @ coefficients).tolist(),
    )
    assert_same_rows(predictions_df.select("house_id", "prediction_label"), expected)


@pytest.mark.parametrize("n", [0, 1, 30])
def test_collinear_features_yield_no_model(spark, tmp_path, n):
    rows = [
        (i, None, 500 + 150 * (i % 5), 1 + i % 5, i, 1000.0 + i * i) for i in range(n)
    ]
    assert (
        houses.fit_house_regression(
            spark, write_table(tmp_path, "houses", rows)
        ).collect()
        == []
    )


def test_price_training(spark, data_dir, out):
    rows = read_valid_houses(data_dir)
    results_by_id = {
        row.house_id: row
        for row in houses.house_model_training(spark, data_dir, out=out).collect()
    }
    scored = [results_by_id.pop(row["house_id"]) for row in rows]
    assert not results_by_id and [row.split != "unsold" for row in scored] == list(
        map(is_sold, rows)
    )
    (design_matrix, prices), splits = build_price_arrays(rows), np.array(
        [row.split for row in scored]
    )
    assert (splits == "test").sum() == math.ceil((splits != "unsold").sum() / 5)
    expected_predictions = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[splits == "train"], prices[splits == "train"])[
            0
        ]
    )
    np.testing.assert_allclose(
        [row.prediction_label for row in scored], expected_predictions, rtol=1e-8
    )
    assert all(row.price_text == f"${row.prediction_label:,.2f}" for row in scored)
    rmse = float(
        np.sqrt(np.mean((expected_predictions - prices)[splits == "test"] ** 2))
    )
    assert_same_rows(read_stored_rows(out, "test_errors", "rmse"), [(rmse,)])


def test_scoring_accepts_any_saved_regression_pipeline(spark, tmp_path, out):
    rows = [
        (1, None, 500, 1, 0, 10.0),
        (2, None, 500, 1, 30, 2000.5),
        (3, None, 525, 6, 31, 2000.5),
    ]
    stages = [
        VectorAssembler(inputCols=["age_years", "size_sqft"], outputCol="x"),
        DecisionTreeRegressor(
            featuresCol="x", labelCol="sale_price", predictionCol="guess"
        ),
    ]
    data_dir = write_table(tmp_path, "houses", rows)
    Pipeline(stages=stages).fit(spark.read.parquet(f"{data_dir}/houses.parquet")).save(
        f"{out}/tree"
    )
    expected = [
        (1, True, 10.0, "$10.00"),
        (2, True, 2000.5, "$2,000.50"),
        (3, False, None, None),
    ]
    assert_same_rows(
        houses.house_price_scoring(spark, data_dir, out=out, model_path=f"{out}/tree"),
        expected,
    )
    [(violations,)] = read_stored_rows(out, "quarantine", "violations")
    assert [violation["violation"] for violation in violations] == [
        "step",
        "list",
        "range",
    ]
