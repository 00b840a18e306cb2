"""Small test corpora and shared test helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import records

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """key _key _fact _quality _lines _redaction hash bytes slot row home first group
    fingerprint owner line ids chunks block vector id digest page payload score a.b""".split()

_SYLLABLES = (
    "an ber ca de él for gi ha in jo ka lu mé no or pra qui ro sa tü ve".split()
)


def prose(seed: int, words: int = 60, lines: int = 1) -> str:
    rng = random.Random(seed)

    def generate_line() -> str:
        random_words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
        )
        return " ".join(random_words).capitalize() + "."

    return "\n".join(generate_line() for _ in range(lines))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, prose(1, lines=3)),
    (4, prose(1, lines=3)),
    (4, prose(2)),
    (None, prose(2) + "\n" + prose(3)),
    (None, None),
    (-5, "𝒳 é\x00  İ ΟΔΟΣ it's <|endoftext|>"),
    (6, prose(4, words=20, lines=3000)),
    (7, "x" * 40_000),
    (8, prose(1, lines=3)),
    (2**62, "two words"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    return make_df(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows, clashing)


def make_df(
    spark: SparkSession, schema: dict, rows: Iterable[tuple], clashing: bool = False
):
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    extra_columns = [
        f"'mine' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if clashing and name not in schema
    ]
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns`` (all by default)."""
    return Counter(
        tuple(row.values()) for row in records(df.selectExpr(*columns or "*"))
    )


def assert_other_columns_untouched(df: DataFrame) -> None:
    actual = count_values(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    assert set(actual) == {("mine",) * len(CONFLICTING_COLUMNS)}


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def count_sql_rows(data_dir: str, table: str, query: str) -> Counter:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return Counter(connection.sql(query).fetchall())


def format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
