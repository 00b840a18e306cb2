"""Read CSV files with varying headers as strings, tracking each record's file and position."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lastro.functions import csv_lines
from lastro.functions.sql import quoted
from lastro.functions.text import percent_decode
from lastro.operators.frames import with_columns, union_all
from lastro.operators.sequences import with_read_order_number
from lastro.runtime.files import HadoopPath

# Spark's CSV writer trims values by default. Files with quoted line breaks aren't splittable, so
# the number of records per file is capped.
WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Header reads are I/O-bound, so this many run concurrently.
_HEADER_BATCH_SIZE = 32


class _Layout(NamedTuple):
    header: Sequence[str]
    ends_in_crlf: bool
    paths: Sequence[str]


class CsvFiles:
    """CSV files ``depth`` path segments below ``root``. ``options`` are passed to the reader."""

    def __init__(self, root: HadoopPath, depth: int, **options):
        self.spark = root.spark
        self.root = root
        self._options = options
        self._scanned_path = percent_decode(
            f"substring_index(_metadata.file_path, '/', -{depth})"
        )

    def listing(self, folder: HadoopPath) -> DataFrame:
        """List each file's relative ``file_path`` and ``file_size`` without opening it."""
        reader = self.spark.read.format("binaryFile").schema(_LISTING_SCHEMA)
        paths = [folder.pattern] if folder.exists() else []
        return self._relative(reader.load(paths, recursiveFileLookup=True))

    def arrivals(self, folder: HadoopPath, max_files_per_trigger: int) -> DataFrame:
        """Return ``listing`` as a stream that emits each file once, regardless of its age."""
        folder.make_folder()
        reader = self.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
        )
        return self._relative(reader.load(folder.pattern, recursiveFileLookup=True))

    def records(
        self,
        paths: Sequence[str],
        declared_columns: Sequence[str] = (),
        numbered: bool = False,
    ) -> DataFrame:
        """Read records with ``declared_columns`` first (null if missing), then any extra columns.

        Each distinct header gets its own scan, since a single scan would misalign the columns.
        If ``numbered`` is set, ``_row_number`` holds each record's position within its file.
        """
        layouts = self._layouts(paths) or [_Layout([""], False, [])]
        records_df = union_all(
            self._scan(layout, declared_columns) for layout in layouts
        )
        if numbered:
            return with_read_order_number(
                records_df, ["_source_file_path"], "_split", "_row_number"
            )
        return records_df.drop("_split")

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read every line of the files as ``file_path``, ``line_no`` and ``line_text``."""
        lines_df = with_columns(
            self._text(paths), line_text=r"regexp_replace(line_text, '\\r\\z', '')"
        )
        numbered_df = with_read_order_number(
            lines_df, ["file_path"], "_split", "line_no"
        )
        return numbered_df.select("file_path", "line_no", "line_text")

    def _relative(self, listing_df: DataFrame) -> DataFrame:
        relative_path_expr = f"substring(path, {len(self.root.qualified()) + 2})"
        return listing_df.selectExpr(
            f"{relative_path_expr} AS file_path", "length AS file_size"
        )

    def _text(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.text(self._patterns(paths), lineSep="\n").selectExpr(
            f"{self._scanned_path} AS file_path",
            "_metadata.file_block_start AS _split",
            "value AS line_text",
        )

    def _layouts(self, paths: Sequence[str]) -> list[_Layout]:
        """Group files by header and line ending, reading only up to the first non-blank line."""
        has_visible_chars = re.compile(csv_lines.VISIBLE_PATTERN).search
        with ThreadPoolExecutor(_HEADER_BATCH_SIZE) as pool:
            headers = pool.map(
                lambda path: (self.root / path).first_line(has_visible_chars), paths
            )
        paths_by_layout = defaultdict(list)
        for path, header in zip(paths, headers):
            if header is not None:
                names = csv_lines.parse_header(header.rstrip("\r"))
                paths_by_layout[names, header.endswith("\r")].append(path)
        return sorted(
            _Layout(*layout, group) for layout, group in paths_by_layout.items()
        )

    def _scan(self, layout: _Layout, declared_columns: Sequence[str]) -> DataFrame:
        names = _resolve_column_names(layout.header, declared_columns)
        fields = [name or f"_skipped_{index}" for index, name in enumerate(names)]
        records_df = self.spark.read.options(**self._options).csv(
            self._patterns(layout.paths),
            schema=StructType([StructField(field, StringType()) for field in fields]),
            header=True,
            mode="PERMISSIVE",
            lineSep=None if layout.ends_in_crlf else "\n",
        )
        # Names come from the files, so keep them out of SQL text, where Spark substitutes ${...}.
        columns = dict.fromkeys(declared_columns, F.expr("string(NULL)"))
        columns |= {name: F.col(quoted(name)) for name in names if name}
        lineage_exprs = (
            f"{self._scanned_path} AS _source_file_path",
            "_metadata.file_size AS _source_file_size",
            "_metadata.file_modification_time AS _source_file_modification_timestamp",
            f"{len(names)} AS _source_file_columns",
            "_metadata.file_block_start AS _split",
        )
        return records_df.select(
            *(col.alias(name) for name, col in columns.items()),
            *map(F.expr, lineage_exprs),
        )

    def _patterns(self, paths: Sequence[str]) -> list[str]:
        return [(self.root / path).pattern for path in paths]


def collect_file_paths(listing_df: DataFrame) -> list[str]:
    """Collect the paths in a file listing into a sorted list for Spark readers."""
    return sorted(row.file_path for row in listing_df.select("file_path").collect())


def _resolve_column_names(
    header: Sequence[str], declared_columns: Sequence[str]
) -> list[str]:
    """Return a column name per header field, or an empty string for unnamed or duplicate fields.

    Spark column names are case-insensitive and lineage columns start with an underscore, so
    undeclared names are lowercased, and prefixed if they could collide with another column.
    """
    names: list[str] = []
    for name in header:
        if name not in declared_columns:
            name = name.lower()
            if name in declared_columns or name.startswith("_"):
                name = f"extra_{name}"
        names.append("" if name in names else name)
    return names
