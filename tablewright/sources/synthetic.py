"""Generate seeded random tables of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64


def generate_uniform_table(
    spark: SparkSession, n_rows: int, ranges: Mapping[str, range], seed: int
) -> DataFrame:
    """Generate ``id`` from 0 to ``n_rows - 1`` and an independent, uniformly distributed integer column per range.

    Each value is a hash of the seed, column name and id, so unlike ``rand`` it does not depend on partitioning.
    """

    def sample_uniform(name: str, values: range):
        index = pmod(xxhash64(lit(seed), lit(name), "id"), lit(len(values)))
        return (index * values.step + values.start).cast("int")

    return spark.range(n_rows).withColumns(
        {name: sample_uniform(name, values) for name, values in ranges.items()}
    )
