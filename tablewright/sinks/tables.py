"""Output tables stored as plain Parquet folders that any reader can open. Each supports one writer at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank

from tablewright.sinks.swaps import (
    resolve_committed_path,
    recover_pending_swap,
    replace_folders_atomically,
)
from tablewright.workspace import exists, is_folder, measure, write_text_file

# An audit takes the existing table and its staged replacement, and returns an error message, or None if it passes.
Audit = Callable[[DataFrame, DataFrame], str | None]


def replace_snapshot(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite table ``name`` under ``root`` with ``df`` and read it back. Other tables are unaffected.

    The data is written once and replaces the old table only after the write completes (see ``swaps``). A failed
    write therefore leaves the old table intact, and ``df`` may be derived from the table it replaces.
    """
    return replace_snapshots({name: df}, root)[0]


def replace_snapshots(
    tables: Mapping[str, DataFrame],
    root: str,
    audits: Mapping[str, Audit] | None = None,
) -> list[DataFrame]:
    """Like ``replace_snapshot`` for multiple tables, which are written concurrently and committed atomically.

    Audits run on the staged files before they are published. A failed audit raises ``ValueError`` and no table changes.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_and_audit(name: str, folder: str) -> None:
        tables[name].write.parquet(folder)
        if audit := (audits or {}).get(name):
            new_df = spark.read.schema(tables[name].schema).parquet(folder)
            old_df = (
                spark.read.parquet(f"{root}/{name}")
                if is_folder(spark, f"{root}/{name}")
                else new_df.limit(0)
            )
            if error_message := audit(old_df, new_df):
                raise ValueError(f"table {name} is not replaced: {error_message}")

    replace_folders_atomically(
        spark, root, {name: partial(write_and_audit, name) for name in tables}
    )
    return [
        spark.read.schema(df.schema).parquet(f"{root}/{name}")
        for name, df in tables.items()
    ]


def min_row_ratio_audit(min_ratio: float) -> Audit:
    """Build an audit that fails if the new-to-old row ratio is below ``min_ratio``. It reads only Parquet footers."""

    def audit(old_df: DataFrame, new_df: DataFrame) -> str | None:
        n_old, n_new = old_df.count(), new_df.count()
        return (
            f"it would shrink from {n_old} to {n_new} rows"
            if n_new < min_ratio * n_old
            else None
        )

    return audit


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, e.g. for a table that has not been written yet."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


@dataclass(frozen=True)
class StoredTable:
    """A table that incremental loads update partition by partition.

    Partitions are identified by the values of the first ``partition_by`` column, which must be non-null dates,
    numbers or simple strings.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The path of the table's folder."""
        return f"{self.root}/{self.name}"

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the other partition folders."""
        path_glob = (
            self.path
            if self.partition_by
            else resolve_committed_path(self.spark, self.root, self.name)
        )
        if partitions is not None:
            path_glob += f"/{self.partition_by[0]}={{{','.join(map(str, partitions))}}}"
        if not exists(self.spark, path_glob):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return (
            reader.option("basePath", self.path) if self.partition_by else reader
        ).parquet(path_glob)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Use only for data that a rerun can reproduce."""
        if not self.partition_by:
            replace_snapshot(df, self.root, self.name)
            return
        writer = df.hint("rebalance", self.partition_by[0]).write.partitionBy(
            *self.partition_by
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Sequence | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows, changes)``.

        ``changes`` is evaluated twice unless the caller passes its ``partitions``. Partition overwrites are not
        atomic, so the new rows are staged first; if a run is interrupted, the next merge completes it. An
        unpartitioned table is written once and replaced atomically.
        """
        if not self.partition_by:
            recover_pending_swap(self.spark, self.root, self.name)
            self.overwrite(merge_fn(self.read(), changes))
            return
        if measure(self.spark, self._pending_note).n_bytes:
            self._apply_staged()
        if not exists(self.spark, self.path):
            self.overwrite(merge_fn(create_empty_df(self.spark, self.schema), changes))
            return
        if partitions is None:
            partitions = [
                value
                for (value,) in changes.select(self.partition_by[0])
                .distinct()
                .collect()
            ]
        merge_fn(self.read(partitions), changes).write.mode("overwrite").parquet(
            self._staged_path
        )
        write_text_file(
            self.spark,
            self._pending_note,
            "the staged rows are complete and not yet applied\n",
        )
        self._apply_staged()

    @property
    def _staged_path(self) -> str:
        return f"{self.root}/staging/{self.name}"

    @property
    def _pending_note(self) -> str:
        return f"{self._staged_path}.pending"

    def _apply_staged(self) -> None:
        self.overwrite(self.spark.read.schema(self.schema).parquet(self._staged_path))
        write_text_file(self.spark, self._pending_note, "")


def replace_groups(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str] = (),
) -> None:
    """Upsert whole groups of rows by ``keys``, such as one month's list, leaving all other groups unchanged.

    An existing group is kept if it is newer according to ``newest_by``. Versions are never mixed, so a smaller
    replacement retains no stale rows, and the operation is idempotent.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(desc, [*newest_by, "_incoming"])
    )

    def keep_latest_version(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        union_df = existing_df.selectExpr("*", "false AS _incoming").unionByName(
            incoming_df.selectExpr("*", "true AS _incoming")
        )
        return (
            union_df.withColumn("_rank", rank().over(latest_first))
            .filter("_rank = 1")
            .drop("_rank", "_incoming")
        )

    table.merge(df, keep_latest_version)
