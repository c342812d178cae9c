"""A keyed merge-on-read table that a stream can update without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.sinks.tables import StoredTable, replace_snapshot
from tablewright.workspace import glob_paths

LAYERS_PER_MERGE = 16


@dataclass(frozen=True)
class LayeredTable:
    """A table where each batch appends its rows, reduced by ``combine``, as a layer. Layers are merged on read.

    Every 16th layer compacts the previous 15, every 256th the previous 255, and so on. Both the number of times a row
    is rewritten and the number of layers per read are therefore logarithmic. A replay overwrites its own layer.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the layer for a batch. Every batch must write one, even if it is empty."""
        rows_to_compact = self._layers(
            batch_id - _get_layer_span(batch_id) + 1, batch_id - 1
        )
        replace_snapshot(
            self.combine(rows_to_compact.unionByName(rows)),
            self.root,
            f"{self.name}/layer={batch_id}",
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest committed layer."""
        success_markers = glob_paths(
            self.spark, f"{self.root}/{self.name}/layer=*/_SUCCESS"
        )
        layer_ids = (
            int(path.removesuffix("/_SUCCESS").rpartition("=")[2])
            for path in success_markers
        )
        return self.as_of(max(layer_ids, default=-1))

    def as_of(self, batch_id: int) -> DataFrame:
        """Read the table as of a batch whose layer is committed, without listing unneeded layers."""
        return self.combine(self._layers(0, batch_id))

    def _layers(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        layer_ids = []
        while last_batch_id >= first_batch_id:
            layer_ids.append(last_batch_id)
            last_batch_id -= _get_layer_span(last_batch_id)
        table = StoredTable(
            self.spark, self.root, self.name, f"{self.schema}, layer BIGINT", ["layer"]
        )
        return table.read(layer_ids).drop("layer")


def _get_layer_span(batch_id: int) -> int:
    """Return the number of batches that a batch's layer covers, up to and including its own."""
    span = 1
    while (batch_id + 1) % (span * LAYERS_PER_MERGE) == 0:
        span *= LAYERS_PER_MERGE
    return span
