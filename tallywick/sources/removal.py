"""Verify that rows deleted from a table have also been physically removed from storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tallywick.sources.folder import Folder
from tallywick.sources.table import Table


class RemovalIncomplete(RuntimeError):
    """Raised when deleted rows are still physically stored in ``folders``.

    A job never deletes files written by a previous run. Delete the folders, then rerun the job to confirm.
    """

    def __init__(self, folders: Sequence[str]) -> None:
        self.folders = sorted(folders)
        super().__init__(f"removed rows are still stored in {', '.join(self.folders)}")


def purge_and_list_residual_folders(
    table: Table, select_deleted: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Purge a table and return the obsolete folders in which ``select_deleted`` still matches rows.

    Folders left by interrupted writes are also returned, because their files cannot be scanned.
    """
    paths = table.purge()
    if not paths:
        return []
    incomplete_paths = [
        path for path in paths if Folder(table.spark, path).size("_temporary")
    ]
    reader = table.spark.read.schema(table.read().drop(table.layout.column).schema)
    df = reader.load(
        paths,
        table.layout.file_format,
        recursiveFileLookup=True,
        **table.layout.options,
    )
    with_folder_df = df.selectExpr(
        "*", "regexp_replace(_metadata.file_path, '/[^/]+$', '') AS folder"
    )
    return [
        *incomplete_paths,
        *(
            unquote(row.folder)
            for row in select_deleted(with_folder_df)
            .select("folder")
            .distinct()
            .collect()
        ),
    ]
