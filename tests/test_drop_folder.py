from __future__ import annotations

import gzip
import random
from datetime import date

import pytest

from lastro.entities import CLIENTS, ENTITIES, REFUNDS
from lastro.plans import landing
from lastro.queries.landing import landing_table_profile
from lastro.runtime.session import settings
from lastro.sources.drop_folder import DropFolder
from lastro.sources.feeds import Feeds
from lastro.sources.line_archive import restore_drop_folder
from tests.feeds import make_df, make_row, write_files
from tests.support import assert_same_rows, query_expected_rows, records, table, values

BATCH_PATH = "estornos/data=2026-07-01/lote=b1"


@pytest.fixture
def folder_of(spark, tmp_path):
    return lambda files: DropFolder(
        spark, write_files(tmp_path / "drop [zone] 100%", files)
    )


def test_each_file_is_parsed_with_its_own_header(folder_of):
    folder = folder_of(
        {
            f"{BATCH_PATH}/a.csv": '\n \nestorno_id,transacao_id\n E1 ,"T,\\"1"\n\nE2\nE3,T3,surplus\n',
            f"{BATCH_PATH}/b.csv": "﻿transacao_id,estorno_id,terminal\r\nT4,E4,X\r\n,E5,\r\n",
            f"{BATCH_PATH}/c.csv": "estorno_id,transacao_id\nestorno_id,transacao_id\n#6,a\rb\n",
        }
    )
    df = folder.read(REFUNDS, numbered=True)
    assert values(
        df, "_source_file", "_row_number", "estorno_id", "transacao_id", "terminal"
    ) == [
        ("a.csv", 1, " E1 ", 'T,"1', None),
        ("a.csv", 2, "E2", None, None),
        ("a.csv", 3, "E3", "T3", None),
        ("b.csv", 1, "E4", "T4", "X"),
        ("b.csv", 2, "E5", None, None),
        ("c.csv", 1, "estorno_id", "transacao_id", None),
        ("c.csv", 2, "#6", "a\rb", None),
    ]


def test_preserves_backslashes_and_skips_whitespace_only_lines(folder_of):
    lines = ["\t", "estorno_id", r'"a,\\b"', "\t", r"c\\d", r'"e,\f\"g"', " \x0b"]
    folder = folder_of({f"{BATCH_PATH}/a.csv": "\n".join(lines) + "\n"})
    actual = values(folder.read(REFUNDS, numbered=True), "_row_number", "estorno_id")
    assert actual == [(1, r"a,\\b"), (2, r"c\\d"), (3, r'e,\f"g')]
    assert values(landing.check_headers(folder.lines()), "quantidade_registros") == [
        (3,)
    ]


def test_header_is_read_without_scanning_entire_file(spark, tmp_path):
    content = "\nterminal\n" + "".join(f"{hash(str(n))}\n" for n in range(100_000))
    (tmp_path / BATCH_PATH).mkdir(parents=True)
    (tmp_path / BATCH_PATH / "cut off.csv.gz").write_bytes(
        gzip.compress(content.encode())[:-1000]
    )
    df = DropFolder(spark, str(tmp_path)).read(REFUNDS)
    assert "terminal" in df.columns
    with pytest.raises(Exception, match="cut%20off"):
        df.count()


def test_extra_columns_do_not_collide_with_declared_or_lineage_columns(folder_of):
    folder = folder_of(
        {f"{BATCH_PATH}/a.csv": "ESTORNO_ID,_batch_id,a.b `c`,x,x,\n1,2,3,4,5,6\n"}
    )
    [row] = records(folder.read(REFUNDS))
    assert (row["estorno_id"], row["_batch_id"]) == (None, "b1")
    extra_columns = ("extra_estorno_id", "extra__batch_id", "a.b `c`", "x")
    assert [row[name] for name in extra_columns] == ["1", "2", "3", "4"]


@pytest.mark.parametrize("name", ["${system:user.name}", "acao"])
def test_column_name_is_not_interpreted_as_variable_or_merge_action(
    warehouse, folder_of, name
):
    folder = folder_of({f"{BATCH_PATH}/a.csv": f"estorno_id,{name}\n1,2\n"})
    for _ in range(2):
        warehouse.landing(REFUNDS).append(folder.read(REFUNDS))
    assert [row[name] for row in records(warehouse.landing(REFUNDS).read())] == [
        "2",
        "2",
    ]


def test_row_numbers_follow_file_order_across_splits(spark, folder_of):
    folder = folder_of(
        {
            f"{BATCH_PATH}/a.csv": "estorno_id\n"
            + "".join(f"{n}\n\n" for n in range(1, 3000))
        }
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        refunds_df = folder.read(REFUNDS, numbered=True)
        lines_df = folder.lines()
    assert values(refunds_df, "_row_number", "estorno_id") == [
        (n, str(n)) for n in range(1, 3000)
    ]
    assert values(lines_df.filter("line_text = '2999'"), "line_no") == [(5998,)]


def test_load_fails_when_entity_has_no_batches(warehouse, folder_of):
    with pytest.raises(landing.MissingBatches, match="clientes_cdc"):
        landing.load_landing(
            warehouse, folder_of({f"{BATCH_PATH}/a.csv": "estorno_id\n1\n"})
        )
    assert not warehouse.tables("landing")


def test_published_values_round_trip(spark, tmp_path):
    # Synthetic strings designed to stress CSV quoting, escaping and encoding.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(' ,"\\\n\r\t#aé𝒳', k=rng.randint(1, 5)))
        for _ in range(1500)
    ]
    df = make_df(
        spark,
        CLIENTS,
        [make_row(CLIENTS, cliente_id=t, nome=t, segmento_cliente=t) for t in texts],
    )
    folder = DropFolder(spark, str(tmp_path), multi_line=True, doubled_backslashes=True)
    folder.publish(CLIENTS, df)
    assert values(folder.read(CLIENTS), *CLIENTS.columns) == values(
        df, *CLIENTS.columns
    )


def test_backslashes_round_trip_in_source_csv_dialect(spark, tmp_path):
    names = [r"a,\\b", r"c\d", 'e,\\f"g', "h\\"]
    folder = DropFolder(spark, str(tmp_path))
    folder.publish(
        CLIENTS,
        make_df(spark, CLIENTS, [make_row(CLIENTS, nome=name) for name in names]),
    )
    assert values(folder.read(CLIENTS), "nome") == list(zip(names))


def test_republishing_overwrites_only_matching_batch(spark, tmp_path):
    folder = DropFolder(spark, str(tmp_path))
    folder.publish(
        CLIENTS,
        make_df(
            spark,
            CLIENTS,
            [make_row(CLIENTS, 1), make_row(CLIENTS, 2), make_row(CLIENTS, 2)],
        ),
    )
    folder.publish(
        CLIENTS,
        make_df(spark, CLIENTS, [make_row(CLIENTS, 2, segmento_cliente="VAREJO")]),
    )
    assert values(
        folder.read(CLIENTS),
        "_processing_date",
        "_schema_version",
        "_source_file_columns",
    ) == [
        (date(2026, 7, 1), "v1", 9),
        (date(2026, 7, 2), "v2", 10),
    ]


def test_archive_restore_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    lines = [
        ["a/b.csv", 2, ""],
        ["a/b.csv", 10, " é "],
        ["a/b.csv", 1, "x"],
        ["../out", 1, "x"],
    ]
    archive_df = table(
        spark, "file_path string, line_no bigint, line_text string", *lines
    )
    restore_drop_folder(archive_df, str(tmp_path / "drop"))
    assert (tmp_path / "drop/a/b.csv").read_bytes() == "x\n\n é \n".encode()
    assert not (tmp_path / "out").exists()


def test_checks_on_restored_files_match_reference_sql(spark, awkward_dir):
    lines_df = restore_drop_folder(Feeds(spark, awkward_dir).archived_lines()).lines()
    assert_same_rows(
        landing.check_headers(lines_df),
        query_expected_rows(awkward_dir, "landing_header_check"),
    )
    assert_same_rows(
        landing.find_malformed_lines(lines_df),
        query_expected_rows(awkward_dir, "landing_malformed_lines"),
    )


def test_landing_profile_reports_row_and_batch_counts_per_table(spark, small_dir):
    batches = query_expected_rows(small_dir, "landing_load")
    batch_sizes = {
        f"landing_{e.name}": [
            b["quantidade_registros"] for b in batches if b["_entity_name"] == e.name
        ]
        for e in ENTITIES
    }
    profile_df = landing_table_profile(spark, small_dir)
    assert values(
        profile_df, "table_name", "quantidade_registros", "quantidade_lotes"
    ) == sorted((name, sum(sizes), len(sizes)) for name, sizes in batch_sizes.items())
