"""Bronze layer: valid rows cast to their declared types, with a record hash and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.entities import ENTITIES, OPERATION, Entity
from lastro.functions.hashing import row_hash
from lastro.functions.sql import literal, explode_rows
from lastro.operators.frames import with_columns, report_frame, summarize, union_all
from lastro.plans.validation import ERRORS, PAYLOAD_HASH, VALIDATED_AT
from lastro.runtime.concurrency import map_concurrently
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse

RECORD_HASH = "_record_hash"


def cast_to_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast string columns to their declared types. Values that fail to cast become null."""
    casts = {
        f.name: f"try_cast({f.name} AS {f.data_type})" for f in entity.typed_fields
    }
    return with_columns(df, **casts)


def with_record_hash(df: DataFrame, entity: Entity) -> DataFrame:
    """Add or replace the hash of the typed business values."""
    return with_columns(df, **{RECORD_HASH: row_hash(sorted(entity.columns))})


def to_bronze(valid: DataFrame, entity: Entity) -> DataFrame:
    """Convert valid rows to Bronze, casting first so that formatting doesn't change the hash."""
    return with_columns(
        with_record_hash(
            cast_to_schema(valid.drop(PAYLOAD_HASH, ERRORS), entity), entity
        ),
        _bronze_schema_version=entity.schema_version,
        _bronze_table_name=literal(f"bronze_{entity.name}"),
        _bronze_ingestion_timestamp="current_timestamp()",
    )


def load_bronze(warehouse: Warehouse) -> None:
    """Overwrite the six Bronze tables from the validated tables and verify their column types."""

    def load_entity(entity: Entity) -> None:
        table = warehouse.bronze(entity)
        if not warehouse.has_stored(table):
            table.replace(to_bronze(warehouse.validated(entity).read(), entity))
        actual_types = _get_column_types(table)
        if mismatched := [
            f.name for f in entity.fields if actual_types.get(f.name) != f.data_type
        ]:
            raise TypeError(
                f"{table.name} has unexpected types in {', '.join(mismatched)}"
            )

    map_concurrently(warehouse.spark, ENTITIES, load_entity)
    warehouse.report("bronze_technical_columns", check_technical_columns(warehouse))


def summarize_bronze(warehouse: Warehouse) -> DataFrame:
    """Return row counts and the record hash range for each entity and batch."""
    bronze_df = union_all(
        with_columns(
            warehouse.bronze(entity).read(), entidade=literal(entity.name)
        ).select("entidade", "_batch_id", "_bronze_schema_version", RECORD_HASH)
        for entity in ENTITIES
    )
    counts_by_hash = summarize(
        bronze_df,
        ["entidade", "_batch_id", RECORD_HASH],
        _rows="count(*)",
        _evolved="count_if(_bronze_schema_version = 'v2')",
    )
    return summarize(
        counts_by_hash,
        ["entidade", "_batch_id"],
        quantidade_registros="sum(_rows)",
        registros_v2="sum(_evolved)",
        hashes_distintos="count(*)",
        menor_hash=f"min({RECORD_HASH})",
        maior_hash=f"max({RECORD_HASH})",
    )


def check_types(warehouse: Warehouse) -> DataFrame:
    """Report the expected type, actual type and number of failed casts for each typed column.

    Bronze has one row per validated row, so failed casts equal the increase in the null count.
    """

    def check_entity(entity: Entity) -> DataFrame:
        bronze_table = warehouse.bronze(entity)
        actual_types = _get_column_types(bronze_table)
        null_flags = [
            f"{field.name} IS NULL AS {field.name}" for field in entity.typed_fields
        ]
        after_cast = bronze_table.read().selectExpr("true AS typed", *null_flags)
        before_cast = (
            warehouse.validated(entity).read().selectExpr("false AS typed", *null_flags)
        )
        null_counts = {
            f"{field.name}_{stage}": f"count_if({field.name} AND {condition})"
            for field in entity.typed_fields
            for stage, condition in (("before", "NOT typed"), ("after", "typed"))
        }
        report_rows = (
            {
                "entidade": literal(entity.name),
                "coluna": literal(field.name),
                "tipo_esperado": literal(field.data_type),
                "tipo_encontrado": literal(actual_types[field.name]),
                "tipo_correto": literal(actual_types[field.name] == field.data_type),
                "valores_nulos": f"{field.name}_after",
                "valores_perdidos": f"{field.name}_after - {field.name}_before",
            }
            for field in entity.typed_fields
        )
        return summarize(after_cast.union(before_cast), [], **null_counts).selectExpr(
            explode_rows(report_rows)
        )

    return union_all(map(check_entity, ENTITIES))


def check_technical_columns(warehouse: Warehouse) -> DataFrame:
    """Report each Bronze table's technical columns. Payload hash and errors should be absent."""
    columns = (RECORD_HASH, PAYLOAD_HASH, ERRORS, VALIDATED_AT)
    tables = [warehouse.bronze(entity) for entity in ENTITIES]
    report_rows = [
        (table.name, *(name in table.schema.names for name in columns))
        for table in tables
    ]
    flags_ddl = ", ".join(f"possui{name} boolean" for name in columns)
    return report_frame(warehouse.spark, report_rows, f"table_name string, {flags_ddl}")


def count_operations(change_logs: dict[Entity, DataFrame]) -> DataFrame:
    """Count inserts, updates and deletes per change log and batch."""
    changes = union_all(
        df.selectExpr(f"{literal(entity.name)} AS _entity_name", "_batch_id", OPERATION)
        for entity, df in change_logs.items()
    )
    counts = summarize(changes, changes.columns, quantidade_registros="count(*)")
    return counts.orderBy(*changes.columns)


def _get_column_types(table: Table) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in table.schema}
