"""Tests that stored tables and their feeds apply each change exactly once across restarts and replays."""

import os
import shutil

import pytest

from shelfshift.jobs import sql, upkeep
from shelfshift.sources.tables import SALES, STOCK_COUNTS, InputError
from shelfshift.streaming.feed import read_inbox_stream
from shelfshift.streaming.sales import SalesMetricsFeed
from tests import chains
from tests.chains import TODAY, days_ago
from tests.support import assert_matches_sql, write_data_folder, write_table

NAME_AMOUNT_SCHEMA = "name STRING, amount BIGINT"


def write_inbox_batches(inbox, table_name, *batches):
    for batch in batches:
        write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", table_name, batch)
    return str(inbox)


def test_weekly_refresh_is_incremental_and_idempotent(spark, odd_folder, tmp_path):
    results_dir = str(tmp_path / "results")
    for _ in range(2):
        refreshed_df = upkeep.weekly_status_refresh(spark, odd_folder, results_dir)
        assert_matches_sql(
            refreshed_df, odd_folder, sql.load_statement("weekly_status_refresh")
        )

    tables = chains.make_edge_case_chain()
    new_sales = [
        (days_ago(-1 - store % 7), store, 101, 40, 1.0, 1.0) for store in range(1, 15)
    ]
    incremental_folder = write_data_folder(
        tmp_path / "week", **tables | dict(sales_history=new_sales)
    )
    full_folder = write_data_folder(
        tmp_path / "all",
        **tables | dict(sales_history=tables["sales_history"] + new_sales),
    )
    with pytest.raises(InputError, match="fewer rows than were merged"):
        upkeep.weekly_status_refresh(spark, incremental_folder, results_dir)
    for batch_folder in (
        incremental_folder,
        shutil.copytree(incremental_folder, f"{incremental_folder}-again"),
    ):
        refreshed_df = upkeep.weekly_status_refresh(
            spark, batch_folder, results_dir, delivery_only=True
        )
        assert_matches_sql(
            refreshed_df, full_folder, sql.load_statement("weekly_status_refresh")
        )
    assert not refreshed_df.filter("status_changed").isEmpty()


def test_incremental_refresh_matches_full_refresh_without_rereading_merged_files(
    spark, tmp_path
):
    def make_sales(*ages):
        days = [None if age is None else days_ago(age) for age in ages]
        return [
            (day, store, 101 + store % 3, 10 * store, 1.0, 1.0)
            for day in days
            for store in range(1, 15)
        ]

    tables = chains.make_edge_case_chain()
    history = []
    late = make_sales(2, 7, 40)
    undated = make_sales(None)
    three_days = make_sales(-1, -3)
    two_weeks = make_sales(-4, -10, -11, -17)
    write_table(
        tmp_path / "data" / "inventory.parquet", "inventory", tables["inventory"]
    )
    for batch_id, batch in enumerate(
        [tables["sales_history"], late, undated, three_days, two_weeks]
    ):
        batch_path = (
            tmp_path / "data" / "sales_history.parquet" / f"delivery {batch_id}.parquet"
        )
        write_table(batch_path, "sales_history", batch)
        history += batch
        full_folder = write_data_folder(
            tmp_path / f"all-{batch_id}", **tables | dict(sales_history=history)
        )
        refreshed_df = upkeep.weekly_status_refresh(
            spark, str(tmp_path / "data"), str(tmp_path / "results")
        )
        assert_matches_sql(
            refreshed_df, full_folder, sql.load_statement("weekly_status_refresh")
        )

        # Corrupt the merged file, preserving its size and mtime, so that rereading it would fail.
        file_stat = batch_path.stat()
        batch_path.write_bytes(bytes(file_stat.st_size))
        os.utime(batch_path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_totals_are_rebuilt_when_merged_file_changes(spark, tmp_path, caplog):
    tables = chains.make_four_store_chain()
    for new_sales in (
        [],
        [(days_ago(30), 1, 5, 90, 8.0, 5.0), (None, 3, 5, -5, 8.0, 5.0)],
    ):
        folder = write_data_folder(
            tmp_path / "data",
            **tables | dict(sales_history=tables["sales_history"] + new_sales),
        )
        refreshed_df = upkeep.weekly_status_refresh(
            spark, folder, str(tmp_path / "results")
        )
        assert_matches_sql(
            refreshed_df, folder, sql.load_statement("weekly_status_refresh")
        )
        assert ("the totals are rebuilt" in caplog.text) == bool(new_sales)


def test_streaming_feed_ingests_new_files(spark, tmp_path):
    inbox = write_inbox_batches(
        tmp_path / "inbox", "sales_history", [(days_ago(9), 1, 5, 2, None, None)]
    )
    feed = SalesMetricsFeed(spark, str(tmp_path / "state"))
    query = feed.start(read_inbox_stream(spark, inbox, SALES), every="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([(TODAY, 2, 5, 4, None, None)], SALES.schema).write.mode(
            "append"
        ).parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert {
        row.store_id: row.days_since_last_sale for row in feed.current().collect()
    } == {1: 9, 2: 0}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
