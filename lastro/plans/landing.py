"""Landing layer: ingest drop folder records as strings and check the CSV file structure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lastro.entities import ENTITIES, Entity
from lastro.functions import csv_lines
from lastro.functions.sql import array_of, literal
from lastro.functions.text import percent_decode
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.lookups import lookup
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.drop_folder import DropFolder, filter_batch_files
from lastro.sources.warehouse import Warehouse, profile_tables

TABLE_PROFILE = "landing_tables"

# Returns an entity's Landing rows, from either a feed table or the warehouse's Landing table.
LandingRows = Callable[[Entity], DataFrame]

# The directory name Spark uses when a partition value is an empty string.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingBatches(FileNotFoundError):
    """Raised when an entity has no batches, which suggests a failed delivery or a wrong folder."""


def load_landing(warehouse: Warehouse, folder: DropFolder) -> None:
    """Overwrite the six Landing tables with all records in ``folder`` and write a table profile."""
    pending = [
        entity
        for entity in ENTITIES
        if not warehouse.has_stored(warehouse.landing(entity))
    ]
    all_paths = folder.paths()
    paths = {
        entity: [p for p in all_paths if p.startswith(f"{entity.name}/")]
        for entity in pending
    }
    if missing := [entity.name for entity in pending if not paths[entity]]:
        raise MissingBatches(f"no batch of {', '.join(missing)} in {folder.root.path}")

    def load_entity(entity: Entity) -> None:
        warehouse.landing(entity).replace(folder.read(entity, paths[entity]))

    map_concurrently(warehouse.spark, pending, load_entity)
    warehouse.report(
        TABLE_PROFILE, profile_tables(warehouse.tables("landing", "landing_"))
    )


def summarize_landing(warehouse: Warehouse) -> DataFrame:
    """Count the records, files and schema v2 records in each stored batch."""
    batch_keys = ["_entity_name", "_processing_date", "_batch_id"]
    records = union_all(
        warehouse.landing(entity)
        .read()
        .select(*batch_keys, "_source_file", "_schema_version")
        for entity in ENTITIES
    )
    return summarize(
        records,
        batch_keys,
        quantidade_registros="count(*)",
        quantidade_arquivos="count(DISTINCT _source_file)",
        registros_v2="count_if(_schema_version = 'v2')",
    )


def publish_batches(folder: DropFolder, landing: LandingRows) -> None:
    """Write the rows of all six entities into ``folder`` as CSV batches."""
    map_concurrently(
        folder.spark, ENTITIES, lambda entity: folder.publish(entity, landing(entity))
    )


def summarize_published_batches(folder: DropFolder) -> DataFrame:
    """Read the published files and count the records, columns and characters in each batch."""

    def read_batches(entity: Entity) -> DataFrame:
        return folder.read(entity).selectExpr(
            "_entity_name AS entidade",
            "_processing_date AS data_processamento",
            f"replace({percent_decode('_batch_id')}, {literal(_EMPTY_PARTITION)}) AS batch_id",
            "_source_file_columns",
            f"char_length(concat_ws('', {', '.join(entity.columns)})) AS _characters",
        )

    return summarize(
        union_all(map_concurrently(folder.spark, ENTITIES, read_batches)),
        ["entidade", "data_processamento", "batch_id"],
        quantidade_registros="count(*)",
        quantidade_colunas="max(_source_file_columns)",
        quantidade_caracteres="sum(_characters)",
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each batch file's header with its entity's columns.

    A file that lacks a required column is incompatible, and validation would reject every one of
    its records. Extra columns are reported but allowed.
    """

    def case_by_entity(get_columns: Callable[[Entity], list[str]]) -> str:
        cases = (
            f"WHEN {literal(entity.name)} THEN {array_of(get_columns(entity))}"
            for entity in ENTITIES
        )
        return f"CASE _entity_name {' '.join(cases)} END"

    header_diffs = with_columns(
        with_columns(
            _extract_headers(_filter_record_lines(lines)),
            _names=csv_lines.fields("_header"),
        ),
        _missing=f"array_except({case_by_entity(lambda entity: entity.required_columns)}, _names)",
        _added=f"array_except(_names, {case_by_entity(lambda entity: ['', *entity.columns])})",
    )
    return header_diffs.selectExpr(
        "file_path",
        "_entity_name AS entidade",
        "array_join(transform(_missing, name -> 'coluna_ausente:' || name), '; ') AS erros",
        "array_join(sort_array(_added), '; ') AS colunas_novas",
        "size(_missing) = 0 AS compativel",
        "_records AS quantidade_registros",
        "if(size(_missing) = 0, 0, _records) AS registros_rejeitados",
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's. Loads truncate or pad them."""
    records = _filter_record_lines(lines)
    expected_expr = f"{csv_lines.field_count('_header')} AS campos_esperados"
    expected_counts = materialize(
        _extract_headers(records).selectExpr("file_path", expected_expr)
    )
    field_counts = lookup(
        records, expected_counts, "file_path", how="inner"
    ).selectExpr(
        "file_path",
        "line_no",
        "_entity_name AS entidade",
        "campos_esperados",
        f"{csv_lines.field_count('line_text')} AS campos_encontrados",
        "line_text AS _corrupt_record",
    )
    return field_counts.filter("campos_encontrados <> campos_esperados")


def _filter_record_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines (headers and records) of the batch files."""
    return filter_batch_files(lines).filter(csv_lines.has_visible_chars("line_text"))


def _extract_headers(record_lines: DataFrame) -> DataFrame:
    return summarize(
        record_lines,
        ["file_path", "_entity_name"],
        _header="min_by(line_text, line_no)",
        _records="count(*) - 1",
    )
