"""Tests that jobs accept CSV files in place of Parquet tables, both from Python and from the CLI."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from shelfshift.cli import main
from shelfshift.jobs import network, stock
from shelfshift.sources import csv_files
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.tables import InputError
from tests.support import read_csv

# Synthetic data with the quirks of spreadsheet exports: a byte order mark, alternative column names,
# float-formatted and duplicate ids, and a non-numeric quantity.
CSV_FILES = {
    "sales_data.csv": (
        "﻿store_id,product_id,date,quantity_sold\n1,5,2025-01-02,1.5\n1,5,2025-01-03,2.5\n2,5,2025-01-03,2\n"
    ),
    "inventory_data.csv": "product_id,store_id,quantity\n5,1.0,40\n5,2.0,n/a\n5,1,22\n",
    "stores.csv": 'store_id,name,city\n1,"Quay, ""Old""\nMill",Port\n2,Old name,\n2,Hill,Port\n',
    "products.csv": "product_id,name,category,cost,price\n5,Kettle,Home Goods,20,30\n",
    "distance_matrix.csv": ",1,2\n1,0.0,12.5\n2,13.0,0.0\n",
    "transport_cost_matrix.csv": ",2,1\n1,1e3,\n2,,1100\n",
    "draft_transfers.csv": "from_store_id,to_store_id,product_id,units\n1,2,5,4\n1,2,5,6\n",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "data").mkdir()
    for name, text in CSV_FILES.items():
        (tmp_path / "data" / name).write_text(text, encoding="utf-8")
    return tmp_path / "data"


def test_builds_plan_from_csv_input_and_exports_it_as_network(spark, folder, tmp_path):
    assert (
        main(
            [
                "rule_based_rebalancing",
                f"--data-dir={folder}",
                f"--results-dir={tmp_path}",
                "--min-days=5",
            ]
        )
        == 0
    )
    (transfer,) = read_csv(tmp_path / "rule_based_transfers.csv")
    assert list(transfer.values()) == [
        "1",
        "2",
        "5",
        "10",
        "12.5",
        "10000.0",
        'Quay, "Old"\nMill',
        "Hill",
        "Kettle",
    ]

    edges_df = network.network_export(
        spark, str(folder), plans_path=str(tmp_path / "best_transfer_plan.csv")
    )
    assert edges_df.collect() == [(1, 1, 2, 10, 1, "Kettle", 10_000.0, 12.5, 10)]


def test_cli_saves_job_result_as_parquet(spark, folder, tmp_path):
    assert (
        main(
            [
                "sales_metrics",
                f"--data-dir={folder}",
                f"--save-to={tmp_path / 'metrics'}",
            ]
        )
        == 0
    )
    assert sorted(
        row.quantity_sum
        for row in spark.read.parquet(str(tmp_path / "metrics")).collect()
    ) == [2, 4]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ([], "Required input not found"),
        (["--mutation-probability=2"], "between 0 and 1"),
    ],
)
def test_cli_reports_missing_input_and_invalid_options(
    spark, tmp_path, capsys, options, complaint
):
    assert main(["genetic_rebalancing", f"--data-dir={tmp_path}", *options]) == 2
    assert complaint in capsys.readouterr().err


def test_inventory_analysis_does_not_require_stores_or_products(spark, tmp_path):
    for name in ("sales_data.csv", "inventory_data.csv"):
        (tmp_path / name).write_text(CSV_FILES[name], encoding="utf-8")
    rows = sorted(stock.inventory_analysis(spark, str(tmp_path)).collect())
    assert [row.inventory_status for row in rows] == ["Excess", "Needed"]
    assert {(row.city, row.category) for row in rows} == {(None, None)}


def test_plan_file_without_ids_is_read_as_single_plan(spark, folder):
    assert network.network_overview(spark, str(folder)).collect() == [
        (1, 2, 1, 0.5, 1.0, 10.0)
    ]


def test_missing_columns_and_malformed_ids_raise_errors(spark, folder):
    (folder / "inventory_data.csv").write_text("store_id,product_id,on_hand\n1,5,3\n")
    (folder / "stores.csv").write_text("store_id\nS-17\n")
    with pytest.raises(InputError, match="lacks the column quantity or current_stock"):
        stock.inventory_analysis(spark, str(folder))
    with pytest.raises(PySparkException, match="unreadable store_id: S-17"):
        DataFolder(spark, str(folder)).stores.collect()


def test_rejects_parquet_with_missing_required_column(spark, small_folder, tmp_path):
    data = DataFolder(spark, small_folder)
    data.inventory.write.partitionBy("store_id").parquet(
        str(tmp_path / "inventory.parquet")
    )
    data.sales.withColumnRenamed("quantity", "quantity_sold").write.parquet(
        str(tmp_path / "sales_history.parquet")
    )
    assert (
        DataFolder(spark, str(tmp_path)).inventory.filter("store_id = 4").count() == 2
    )
    with pytest.raises(InputError, match="lacks the column quantity"):
        stock.imbalance_summary(spark, str(tmp_path))


@pytest.mark.parametrize("last_name", ["Tea, green", "Tea,\ngreen"])
def test_large_product_csv_is_partitioned_even_with_multiline_field(
    small_splits, tmp_path, monkeypatch, last_name
):
    monkeypatch.setattr(csv_files, "_one_row_per_key", lambda df, _: df)
    lines = [f'{i},"Kettle ""{i}"", red"' for i in range(999)] + [f'999,"{last_name}"']
    (tmp_path / "products.csv").write_text("\n".join(["product_id,name", *lines]))
    rows = sorted(
        DataFolder(small_splits, str(tmp_path))
        .products.selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert max(Counter(row[-1] for row in rows).values()) < 400
    assert [row.product_name for row in rows] == [
        *(f'Kettle "{i}", red' for i in range(999)),
        last_name,
    ]


def test_matrix_header_is_parsed_before_data_rows(spark, folder, capsys):
    costs_df = DataFolder(spark, str(folder)).costs
    assert sorted(costs_df.dropna().collect()) == [(1, 2, 1000.0), (2, 1, 1100.0)]
    costs_df.explain()
    assert "array_contains" not in capsys.readouterr().out
