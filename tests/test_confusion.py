"""Tests for confusion matrices with arbitrary class labels."""

from collections import Counter
from itertools import product

import pytest

from tablewright.operators.evaluation import confusion_counts, with_shares
from tablewright.plans.houses import price_band_confusion
from tests.support import assert_same_rows, write_table


@pytest.mark.parametrize(
    "kind, pairs",
    [
        ("INT", [(0, 0), (0, 2), (1, 1), (2, 2), (2, 2), (2, 0)]),
        (
            "STRING",
            [
                ("cat", "cat"),
                ("cat", "Cat"),
                ("dog", "fox"),
                (None, "cat"),
                ("dog", None),
            ],
        ),
        ("DOUBLE", [(0.5, 0.5)]),
        ("INT", []),
    ],
)
def test_matrix_covers_all_class_pairs_and_sums_to_row_count(spark, kind, pairs):
    matrix = confusion_counts(
        spark.createDataFrame(pairs, f"`a.b` {kind}, n {kind}"), "a.b", prediction="n"
    ).collect()
    classes = {label for pair in pairs for label in pair}
    assert_same_rows(
        matrix, [(*cell, Counter(pairs)[cell]) for cell in product(classes, classes)]
    )
    assert sum(cell.n for cell in matrix) == len(pairs)


def test_weighted_shares_equal_recall_and_precision(spark):
    predictions_df = spark.createDataFrame(
        [("a", "a", 3), ("a", "b", 1)], "label STRING, prediction STRING, times BIGINT"
    )
    expected = [
        ("a", "a", 3, 0.75, 1.0),
        ("a", "b", 1, 0.25, 1.0),
        ("b", "a", 0, None, 0.0),
        ("b", "b", 0, None, 0.0),
    ]
    assert_same_rows(
        with_shares(confusion_counts(predictions_df, "label", "times")), expected
    )


def test_boundary_price_falls_in_upper_band(spark, tmp_path):
    prices = [150_000.0, 149_999.99999999997, 1e15, 0.0, None]
    houses = [
        (house_id, "d", 600, 1, 0, price) for house_id, price in enumerate(prices)
    ]
    matrix_df = price_band_confusion(spark, write_table(tmp_path, "houses", houses))
    assert_same_rows(
        matrix_df.filter("n > 0").select("actual", "predicted"),
        [(150_000, 150_000), (100_000, 150_000)],
    )
