"""Streaming pass/fail predictions for student records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.domains import split_by_validity
from tablewright.operators.scoring import load_model, save_model
from tablewright.plans.student_scoring import DEFAULT_MODEL, with_pass_prediction
from tablewright.plans.students import SCORING_DOMAINS
from tablewright.sinks.tables import StoredTable, replace_snapshots
from tablewright.streaming.feeds import BATCH_BYTES, consume, read_table_stream
from tablewright.workspace import resolve_output_folder


def student_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score incoming student records with the model at ``model_path``. If omitted, save and use the default model.

    Each batch writes its own partition of ``verdicts`` and ``quarantine``, so replays are idempotent.
    """
    out = resolve_output_folder(spark, out)
    model = load_model(
        model_path or save_model(DEFAULT_MODEL.as_classifier(), out, "given_model")
    )

    def process_batch(students: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_by_validity(students, SCORING_DOMAINS)
        predictions = with_pass_prediction(model, valid_df).select(
            "student_id", "recorded_ts", "probability", "verdict"
        )
        tables = {"verdicts": predictions, "quarantine": invalid_df}
        replace_snapshots(
            {f"{name}/batch_id={batch_id}": df for name, df in tables.items()}, out
        )

    consume(
        read_table_stream(spark, data_dir, "students", batch_bytes), out, process_batch
    )
    schema = "student_id BIGINT, recorded_ts TIMESTAMP_NTZ, probability DOUBLE, verdict STRING, batch_id BIGINT"
    return (
        StoredTable(spark, out, "verdicts", schema, ["batch_id"])
        .read()
        .drop("batch_id")
    )
