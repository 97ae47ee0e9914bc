from decimal import Decimal

import pytest

from starmart.cli import main
from starmart.sources.layer import Layer
from tests import sample_shop
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("csv")
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    sample_shop.write_csv_files(input_dir)
    (input_dir / "sellers.csv").rename(input_dir / "shops.csv")
    assert (
        main(["refresh", mart_dir, str(input_dir), "--file", "sellers", "shops.csv"])
        == 0
    )
    return mart_dir


def test_refresh_publishes_audit_and_reports(spark, mart):
    audit = Layer(spark, f"{mart}/audit")["audit"]
    counts = dict(collect_sorted_rows(audit.filter("published"), "name", "row_count"))
    assert len(counts) == 21
    assert (counts["sellers"], counts["dim_date"], counts["rows_filtered"]) == (
        5,
        1096,
        5,
    )
    reports = Layer(spark, f"{mart}/reports")
    assert {name: df.count() for name, df in reports.items()} == {
        "monthly_revenue_yoy": 4,
        "top_sellers_per_state": 3,
    }


def test_report_can_be_filtered_by_date_and_saved(spark, mart, tmp_path):
    output_path = f"{tmp_path}/result"
    assert (
        main(
            [
                "report",
                mart,
                "top_sellers",
                "--last-day",
                "2016-12-31",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    actual = collect_sorted_rows(
        spark.read.parquet(output_path), "seller_id", "revenue"
    )
    assert actual == [("s1", Decimal(100)), ("s2", Decimal(100))]


def test_rejected_refresh_exits_nonzero_and_leaves_warehouse_unchanged(
    spark, mart, tmp_path
):
    versions = {
        name: Layer(spark, f"{mart}/{name}").version
        for name in ("warehouse", "reports")
    }
    input_dir = sample_shop.write_csv_files(tmp_path)
    assert main(["refresh", mart, input_dir, "--first-day", "2017-01-01"]) == 1
    assert {
        name: Layer(spark, f"{mart}/{name}").version for name in versions
    } == versions
    assert Layer(spark, f"{mart}/audit")["audit"].filter("published").isEmpty()


def test_merged_updates_appear_in_sql_and_diff_output(spark, mart, tmp_path, capsys):
    updates = sample_shop.create_order_updates_df(
        spark, (1, 1, "o5,c3,returned,2018-01-20,,,,")
    )
    updates.write.parquet(f"{tmp_path}/changes")
    assert main(["merge", mart, f"{tmp_path}/changes"]) == 0
    statement = """
        SELECT order_status, price FROM fact_order_items NATURAL JOIN dim_order_status
        WHERE order_id = 'o5'"""
    assert main(["sql", mart, statement]) == 0
    assert "|returned    |999.00|" in capsys.readouterr().out
    assert main(["diff", mart, "--save", f"{tmp_path}/diff"]) == 0
    diff_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/diff"), "order_status", "row_change"
    )
    assert diff_rows == [("canceled", -1), ("returned", 1)]


def test_merged_cancellation_appears_in_order_based_reports(spark, mart, tmp_path):
    updates = sample_shop.create_order_updates_df(
        spark, (2, 1, "o1,c1,canceled,2016-01-10,2016-01-11,,,")
    )
    updates.write.parquet(f"{tmp_path}/changes")
    assert main(["merge", mart, f"{tmp_path}/changes"]) == 0
    for report in ("seller_scorecard", "fact_orders"):
        assert main(["report", mart, report, "--save", f"{tmp_path}/{report}"]) == 0
    scorecard = spark.read.parquet(f"{tmp_path}/seller_scorecard").filter(
        "seller_id = 's2'"
    )
    assert collect_sorted_rows(scorecard, "canceled_orders") == [(1,)]
    orders = spark.read.parquet(f"{tmp_path}/fact_orders").filter("order_id = 'o1'")
    assert collect_sorted_rows(orders, "order_status") == [("canceled",)]
    assert Layer(spark, f"{mart}/reports")["monthly_revenue_yoy"].count() == 3


def test_merge_rejects_and_reports_status_exceeding_max_length(
    spark, mart, tmp_path, capsys
):
    version = Layer(spark, f"{mart}/warehouse").version
    updates = sample_shop.create_order_updates_df(
        spark, (3, 1, "o2,c2,returned_after_delivery,2018-01-15,,,,")
    )
    updates.write.parquet(f"{tmp_path}/changes")
    assert main(["merge", mart, f"{tmp_path}/changes"]) == 1
    assert "returned_after_delivery" in capsys.readouterr().out
    assert Layer(spark, f"{mart}/warehouse").version == version


def test_transform_reruns_from_staging_and_publishes_warehouse_last(
    spark, mart, monkeypatch
):
    def failing_report(star):
        raise OSError("made-up outage")

    warehouse_before = Layer(spark, f"{mart}/warehouse")
    staging = Layer(spark, f"{mart}/staging")
    staging.publish_table("orders", staging["orders"].filter("order_id = 'o2'"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr("starmart.plans.full_refresh.STANDING_REPORTS", [failing_report])
        main(["transform", mart])
    assert Layer(spark, warehouse_before.root).version == warehouse_before.version
    assert main(["transform", mart, "--database", "mart"]) == 0
    assert (
        collect_sorted_rows(spark.sql("SELECT order_id FROM mart.fact_order_items"))
        == [("o2",)] * 2
    )


def test_usage_errors_are_logged_without_traceback(mart, tmp_path, caplog):
    assert main(["report", str(tmp_path), "top_sellers"]) == 1
    assert main(["report", mart, "duplicate_keys", "--first-day", "2018-01-01"]) == 1
    assert "No warehouse has been published" in caplog.text
    assert "can't be limited to a period" in caplog.text
