"""Atomic folder replacement, so that a table is never partially updated.

New folders are written once, to ``_pending/draft-<id>`` alongside the tables. Renaming that to ``ready-<id>`` commits
them all. Each is then promoted to its table's path, and the old folder is archived to ``_replaced/<table>/<time>-<id>``.
Existing data is never deleted. A run that fails before the commit changes nothing. A run that fails after it leaves
folders in ``ready-<id>``, where ``resolve_committed_path`` finds them and the next writer promotes them.

Requires a single writer per table and a file system with atomic folder renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import SparkSession

from tablewright.session import run_concurrently
from tablewright.workspace import list_child_names, is_folder, move, new_folder


def replace_folders_atomically(
    spark: SparkSession, root: str, writers: Mapping[str, Callable[[str], object]]
) -> None:
    """Atomically replace the named folders under ``root``. Each writer is called with a staging path to write to.

    Writers run concurrently and may read the old folders. If a writer fails, its exception is propagated.
    """
    with swapping_in(spark, root, writers) as staging_paths:
        run_concurrently(
            spark,
            *(partial(write, staging_paths[name]) for name, write in writers.items()),
        )


@contextmanager
def swapping_in(
    spark: SparkSession, root: str, names: Collection[str]
) -> Iterator[dict[str, str]]:
    """Yield a staging path per name and commit on exit. Like ``replace_folders_atomically``, but for a single job."""
    for name in names:
        recover_pending_swap(spark, root, name)
    with new_folder(spark, f"{root}/_pending", "draft") as staging_dir:
        yield {
            name: f"{staging_dir.path}/{_encode_folder_name(name)}" for name in names
        }
        staging_dir.relabel("ready")
    for name in names:
        _promote_committed_folder(
            spark, f"{staging_dir.path}/{_encode_folder_name(name)}", root, name
        )
    staging_dir.discard()


def recover_pending_swap(spark: SparkSession, root: str, name: str) -> None:
    """Promote the folder committed by an interrupted run, if any. Only the table's writer may call this."""
    if (committed := resolve_committed_path(spark, root, name)) != f"{root}/{name}":
        _promote_committed_folder(spark, committed, root, name)


def resolve_committed_path(spark: SparkSession, root: str, name: str) -> str:
    """Return the path of a folder's latest committed version. This is read-only, so any reader may call it."""
    commits = (
        child
        for child in list_child_names(spark, f"{root}/_pending")
        if child.startswith("ready-")
    )
    pending_paths = (
        f"{root}/_pending/{commit}/{_encode_folder_name(name)}" for commit in commits
    )
    return next(
        (path for path in pending_paths if is_folder(spark, path)), f"{root}/{name}"
    )


def _promote_committed_folder(
    spark: SparkSession, committed: str, root: str, name: str
) -> None:
    if is_folder(spark, f"{root}/{name}"):
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        move(
            spark,
            f"{root}/{name}",
            f"{root}/_replaced/{_encode_folder_name(name)}/{version}",
        )
    move(spark, committed, f"{root}/{name}")
    spark.catalog.refreshByPath(f"{root}/{name}")


def _encode_folder_name(name: str) -> str:
    return quote(name, safe="")
