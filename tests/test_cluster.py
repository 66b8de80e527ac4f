"""Tests for session-configured scratch directories, staging, and fallbacks for inputs above size thresholds."""

from unittest.mock import Mock

import pytest

from shelfshift import cluster
from shelfshift.jobs import drafts, routes, sql
from shelfshift.operators import routes as route_operators
from tests.support import assert_matches_sql


def make_session(master, **conf):
    spark = Mock(conf=conf, sparkContext=Mock(master=master))
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_checkpoint_dir_from_session_config():
    spark = make_session("yarn", **{"spark.checkpoint.dir": "hdfs:///scratch"})
    assert cluster.new_shared_path(spark, "results").startswith("hdfs:///scratch/")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_checkpoint_dir_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert cluster.get_shared_dir(make_session("local[2]")).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(make_session("yarn"))


def test_staging_writes_to_shared_dir_and_restores_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    staged_df = cluster.stage(spark.range(9).repartition(2))
    assert staged_df.count() == 9 and spark.conf.get(conf_key) == "false"
    assert all(cluster.get_shared_dir(spark) in path for path in staged_df.inputFiles())


def test_staging_keeps_shuffle_cleanup_config_if_set_explicitly_or_other_queries_are_active(
    spark, monkeypatch
):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session = spark.newSession()
    monkeypatch.setattr(
        cluster, "materialize_large", lambda *_: session.conf.get(conf_key)
    )

    def get_conf_during_staging():
        return cluster.stage(session.range(1))

    assert (
        get_conf_during_staging() == "true" and session.conf.get(conf_key, None) is None
    )
    assert cluster.run_concurrently(
        session, get_conf_during_staging, get_conf_during_staging
    ) == ["false", "false"]
    query = (
        session.readStream.format("rate")
        .load()
        .writeStream.format("noop")
        .trigger(processingTime="1 hour")
        .start()
    )
    try:
        assert get_conf_during_staging() == "false"
    finally:
        query.stop()
    assert get_conf_during_staging() == "true"
    session.conf.set(conf_key, "false")
    assert (
        get_conf_during_staging() == "false"
        and session.conf.get(conf_key, None) == "false"
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        cluster.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("job", [drafts.plan_statistics, drafts.transfer_priority_list])
def test_joins_above_broadcast_threshold_preserve_all_rows(
    spark, odd_folder, many_partitions, monkeypatch, job
):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 2)
    assert_matches_sql(
        job(spark, odd_folder), odd_folder, sql.load_statement(job.__name__)
    )


def test_tiled_matrix_contains_each_route_exactly_once(
    spark, odd_folder, many_partitions, monkeypatch
):
    monkeypatch.setattr(route_operators, "TILE_STORES", 5)
    assert_matches_sql(
        routes.route_matrices(spark, odd_folder),
        odd_folder,
        sql.load_statement("route_matrices"),
    )
