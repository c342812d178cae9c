"""Input validation for the tables that models score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.domains import Domains, split_by_validity
from tablewright.plans import houses, students
from tablewright.sources.tables import read_table


def validate_domain(
    spark: SparkSession,
    data_dir: str,
    *,
    house_domains: Domains = houses.DOMAINS,
    student_domains: Domains = students.SCORING_DOMAINS,
) -> DataFrame:
    """Return house and student feature values that are missing or violate a range, step or allowed-values rule."""

    def find_violations(table: str, id_column: str, domains: Domains) -> DataFrame:
        _, rejected = split_by_validity(read_table(spark, data_dir, table), domains)
        return rejected.selectExpr(
            f"'{table}' AS source", f"{id_column} AS row_id", "inline(violations)"
        )

    house_violations = find_violations("houses", "house_id", house_domains)
    return house_violations.unionByName(
        find_violations("students", "student_id", student_domains)
    )
