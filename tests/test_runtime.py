from __future__ import annotations

from collections import Counter

import pytest

from lastro.queries.history import silver_contas
from lastro.queries.risk import client_identity_clusters
from lastro.queries.validation import quarantine_transacoes
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from lastro.runtime.session import DEFAULT_SETTINGS, configure
from tests.support import values


def test_materialized_rows_are_computed_once(spark):
    df = materialize(
        spark.range(20).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert values(df.select("id")) == values(df.select("id"))


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = map_concurrently(
            spark, range(2), lambda _: create_scratch_folder(spark, "test")
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert outer_folder.exists()
    assert not any(folder.exists() for folder in scoped_folders)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, [0, 1, 2], lambda divisor: results.append(2 // divisor))
    assert sorted(results) == [1, 2]


def test_write_new_does_not_overwrite_existing_file(spark, tmp_path):
    file = HadoopPath(spark, str(tmp_path)) / "folder" / "note"
    file.write_new("ação")
    with pytest.raises(FileExistsError):
        file.write_new("other")
    assert file.read_text() == "ação"


def test_checkpointer_retains_only_latest_checkpoints(spark):
    checkpointer = IterationCheckpointer(keep=2)
    df = spark.range(3)
    files = []
    for _ in range(4):
        df = checkpointer.advance(df.selectExpr("2 * id AS id"))
        files.append(HadoopPath(spark, df.inputFiles()[0]))
    assert values(df) == [(0,), (16,), (32,)]
    assert [file.exists() for file in files] == [False, False, True, True]


def test_configure_preserves_user_tuning_but_forces_utc(spark):
    session, (overridden_key, *default_keys) = spark.newSession(), DEFAULT_SETTINGS
    session.conf.set(overridden_key, "2m")
    session.conf.set("spark.sql.session.timeZone", "America/Bahia")
    configure(session)
    assert session.conf.get(overridden_key) == "2m"
    assert all(session.conf.get(key) == DEFAULT_SETTINGS[key] for key in default_keys)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


@pytest.mark.parametrize(
    "query", [silver_contas, quarantine_transacoes, client_identity_clusters]
)
def test_result_survives_loss_of_cached_blocks_and_shuffle_outputs(
    spark, awkward_dir, hot_keys, query
):
    df = query(spark, awkward_dir)
    expected = Counter(df.collect())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    assert Counter(df.collect()) == expected
