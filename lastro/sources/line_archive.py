"""Restore a drop folder from an archive table that has one row per line of each file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lastro.functions.sql import literal
from lastro.runtime.concurrency import map_concurrently, run_concurrently
from lastro.runtime.scratch import create_scratch_folder
from lastro.sources.drop_folder import DropFolder

# Guard against path traversal: empty, "." and ".." segments are invalid in drop folder paths.
_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)"


class RestoredFiles:
    """Files rebuilt from the archive by Spark and staged for delivery to a drop folder.

    Each file must be written sequentially, so a single task writes it. The sort spills to disk,
    so the lines don't have to fit in memory.
    """

    def __init__(self, lines: DataFrame):
        self.spark = lines.sparkSession
        self._folder = create_scratch_folder(self.spark, "restored")
        valid_df = lines.filter(f"file_path NOT RLIKE {literal(_UNSAFE_PATH_PATTERN)}")
        keyed_df = valid_df.selectExpr("*", "xxhash64(file_path) AS file")
        sorted_df = keyed_df.repartition("file").sortWithinPartitions("file", "line_no")
        writer = (
            sorted_df.select("file", "line_text")
            .write.mode("append")
            .partitionBy("file")
        )
        _, path_hashes = run_concurrently(
            self.spark,
            lambda: writer.option("maxRecordsPerFile", 0).text(self._folder.path),
            keyed_df.select("file_path", "file").distinct().collect,
        )
        self._keys = dict(path_hashes)

    @property
    def paths(self) -> list[str]:
        return sorted(self._keys)

    def deliver(self, folder: DropFolder, paths: Iterable[str]) -> None:
        """Atomically move each of the given files to its original path under ``folder``."""

        def move_file(path: str) -> None:
            staging_folder = self._folder / f"file={self._keys[path]}"
            (staging_folder / staging_folder.last_name("part-*")).move_to(
                folder.root / path
            )

        map_concurrently(self.spark, paths, move_file)


def restore_drop_folder(lines: DataFrame, root: str | None = None) -> DropFolder:
    """Restore the archived files under ``root``, which defaults to a new scratch folder."""
    folder = DropFolder(lines.sparkSession, root)
    files = RestoredFiles(lines)
    files.deliver(folder, files.paths)
    return folder
