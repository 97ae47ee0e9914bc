"""Test streaming jobs with late-arriving data and failures."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.refresh import write_dimensions
from starmart.schemas import FACT, LANDED_FILES_SCHEMA, ORDER_UPDATES_SCHEMA, STAGING
from starmart.scratch import bucketed
from starmart.sources.layer import Layer
from starmart.streaming import ingest, orders, sales
from starmart.streaming.job import StreamJob, read_parquet_stream
from tests import sample_shop
from tests.helpers import get_executed_plan, collect_sorted_rows, settings, create_df


@pytest.fixture(autouse=True)
def little_state(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FileStreamSource:
    """A Parquet input directory and the streaming DataFrame that reads it."""

    def __init__(self, spark, input_dir, schema=None):
        input_dir.mkdir()
        self.spark, self.folder = spark, input_dir
        self.stream = read_parquet_stream(
            spark, str(input_dir), schema or STAGING[input_dir.name].schema
        )

    def land(self, df):
        df.coalesce(1).write.mode("append").parquet(str(self.folder))

    def land_records(self, *records):
        self.land(sample_shop.create_staging_df(self.spark, self.folder.name, records))


def run_with_injected_failure(job, monkeypatch, after_publishing):
    """Run a job, injecting a failure just before or just after it publishes a batch."""
    original_publish = Layer.publish

    def failing_publish(layer):
        if after_publishing:
            original_publish(layer)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(Layer, "publish", failing_publish)
        job.catch_up()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_order_state_is_correct_after_crash_recovery(
    spark, tmp_path, monkeypatch, after_publishing
):
    source = FileStreamSource(spark, tmp_path / "updates", ORDER_UPDATES_SCHEMA)
    job = orders.track_order_states(source.stream, f"{tmp_path}/layer")
    returned = (2, 9, "o1,c1,returned,,,,,")
    delivered = (7, 3, "o1,c1,delivered,,,,,")
    source.land(
        sample_shop.create_order_updates_df(
            spark, returned, (3, 1, "o1,c1,created,,,,,")
        )
    )
    run_with_injected_failure(job, monkeypatch, after_publishing)
    source.land(sample_shop.create_order_updates_df(spark, delivered, returned))

    timestamps = [datetime(2019, 1, day) for day in (9, 1, 3)]
    assert collect_sorted_rows(job.catch_up()[orders.ORDER_STATES]) == [
        ("o1", "returned", 2, *timestamps, 3)
    ]


def test_fact_load_keeps_duplicate_items_but_skips_replayed_batches(
    spark, tmp_path, monkeypatch
):
    staging = sample_shop.staging(spark)
    warehouse = Layer(spark, f"{tmp_path}/layer")
    write_dimensions(warehouse, staging)
    warehouse.publish()
    source = FileStreamSource(spark, tmp_path / "order_items")
    job = sales.load_fact(source.stream, staging, warehouse)
    source.land_records("o1,1,p1,s1,,1,1", "o2,1,p1,s1,,junk,1", "o3,1,p1,s1,,1,1")
    run_with_injected_failure(job, monkeypatch, after_publishing=True)
    source.land_records("o1,1,p1,s1,,1,1")

    layer = job.catch_up()
    fact_df = layer[FACT]
    violations_df = layer[sales.LOAD_VIOLATIONS]
    assert collect_sorted_rows(violations_df, "source_key", "column_name", "rule") == [
        ("o2", "price", "unreadable")
    ]
    assert collect_sorted_rows(fact_df, "order_item_fact_sk", "order_id") == [
        (1, "o1"),
        (2, "o3"),
        (3, "o1"),
    ]

    refreshed_layer = Layer(spark, warehouse.root)
    write_dimensions(refreshed_layer, staging)
    refreshed_layer.publish()
    source.land_records("o3,2,p1,s1,,1,1")
    with pytest.raises(StreamingQueryException, match="other keys"):
        job.catch_up()


def test_dimensions_are_rebucketed_only_when_changed(spark, tmp_path, monkeypatch):
    staging = sample_shop.staging(spark)
    warehouse = Layer(spark, f"{tmp_path}/layer")
    write_dimensions(warehouse, staging)
    warehouse.publish()
    source = FileStreamSource(spark, tmp_path / "order_items")
    bucket_keys = []

    def bucketed_spy(df, key):
        bucket_keys.append(key)
        return bucketed(df, key)

    monkeypatch.setattr(sales, "bucketed", bucketed_spy)
    job = sales.load_fact(source.stream, staging, warehouse)
    source.land_records("o1,1,p1,s1,,1,1", "o1,2,p8,s1,,1,1")
    layer = job.catch_up()
    new_product_df = (
        layer["dim_product"]
        .filter("product_id = 'p1'")
        .replace("p1", "p8")
        .replace(1, 4)
    )
    layer.append("dim_product", new_product_df)
    layer.publish()
    source.land_records("o3,1,p8,s1,,1,1")

    assert collect_sorted_rows(job.catch_up()[FACT], "order_id", "product_sk") == [
        ("o1", 1),
        ("o3", 4),
    ]
    assert bucket_keys == ["order_id", "seller_id", "product_id", "product_id"]


def test_lost_checkpoint_fails_job_instead_of_skipping_batches(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "sellers")
    job = StreamJob(
        "copy",
        source.stream,
        f"{tmp_path}/layer",
        lambda layer, batch_df: layer.append("copy", batch_df),
    )
    source.land_records("s1,,,")
    assert job.catch_up()["copy"].count() == 1
    source.land_records("s2,,,")
    monkeypatch.setattr(StreamJob, "checkpoint", f"{tmp_path}/elsewhere")
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        job.catch_up()


def test_unsettled_order_is_removed_when_settled_and_reinserted_when_overpaid(
    spark, tmp_path
):
    item_source, payment_source = (
        FileStreamSource(spark, tmp_path / name)
        for name in ("order_items", "order_payments")
    )
    job = orders.track_unsettled_orders(
        item_source.stream, payment_source.stream, f"{tmp_path}/layer"
    )

    def collect_unsettled_orders():
        return collect_sorted_rows(
            job.catch_up()[orders.UNSETTLED_ORDERS], "order_id", "paid", "outcome"
        )

    payment_source.land_records("o1,1,voucher,1,11.004")
    assert collect_unsettled_orders() == [("o1", Decimal("11.00"), "no_items")]
    item_source.land_records("o1,1,p1,s1,,10,1")
    assert collect_unsettled_orders() == []
    payment_source.land_records("o1,2,voucher,1,0.001")
    assert collect_unsettled_orders() == [("o1", Decimal("11.01"), "overpaid")]


def test_late_order_merges_two_sessions_without_rewriting_others(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "orders")
    customers_df = sample_shop.staging(spark)["customers"]
    job = orders.track_purchase_sessions(
        source.stream, customers_df, f"{tmp_path}/layer"
    )
    # A four-week period boundary falls between the first two orders.
    source.land_records(
        "a,c1,,2018-05-16 23:45:00,,,,", "b,c2,,2018-05-17 00:45:00,,,,"
    )
    source.land_records("far,c1,,2017-01-01,,,,")
    initial_sessions_df = job.catch_up()[orders.SESSIONS]
    assert initial_sessions_df.count() == len(initial_sessions_df.inputFiles()) == 3
    source.land_records(
        "c,c1,,2018-05-17 00:15:00,,,,", "a,c1,,2018-05-17 00:00:00,,,,"
    )

    layer = job.catch_up()
    old_order_time = datetime(2017, 1, 1)
    merged_session = (
        "u1",
        datetime(2018, 5, 16, 23, 45),
        datetime(2018, 5, 17, 0, 45),
        3,
    )
    assert collect_sorted_rows(orders.read_sessions(layer)) == [
        ("u1", old_order_time, old_order_time, 1),
        merged_session,
    ]
    assert (
        len(
            set(initial_sessions_df.inputFiles())
            & set(layer[orders.SESSIONS].inputFiles())
        )
        == 1
    )


def test_batch_join_does_not_shuffle_or_sort_bucketed_orders(spark, spread_out):
    staging = sample_shop.staging(spark)
    bucketed_orders_df = bucketed(staging["orders"], "order_id")
    joined_df = sales.join_bucketed_tables(
        staging["order_items"], {"order_id": bucketed_orders_df}
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(joined_df)
    semi_join_match = re.search(
        r"ShuffledHashJoin [^\n]*LeftSemi.*?Bucketed: true", plan, re.DOTALL
    )
    assert not re.search("Exchange|Sort", semi_join_match[0])
    assert joined_df.count() == staging["order_items"].count()


def test_refund_promotes_runner_up_to_top_seller(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "order_items")
    job = sales.track_top_sellers(
        source.stream, sample_shop.staging(spark), f"{tmp_path}/top", k=1
    )
    source.land_records("o1,1,p1,s1,,90,1", "o1,2,p1,s2,,40,1")
    assert collect_sorted_rows(job.catch_up()[sales.TOP_SELLERS], "seller_id") == [
        ("s1",)
    ]
    source.land_records("o2,1,p1,s1,,-60,0")
    assert collect_sorted_rows(job.catch_up()[sales.TOP_SELLERS]) == [
        ("SP", 1, "s2", Decimal(40), 1)
    ]


def test_ingestion_deduplicates_files_redelivered_years_later(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "files", LANDED_FILES_SCHEMA)
    job = ingest.ingest_csv_files(source.stream, f"{tmp_path}/layer")
    for year in (2016, 2019):
        # The second file is malformed on purpose.
        contents = enumerate(["h\ns1,1,vila,SP\n", "h\ns2,1\n"], year)
        files = [
            (file_id, datetime(year, 1, 1), "sellers", text)
            for file_id, text in contents
        ]
        source.land(create_df(spark, files, LANDED_FILES_SCHEMA))
        layer = job.catch_up()
    assert collect_sorted_rows(layer["sellers"]) == [("s1", "1", "vila", "SP")]
    assert collect_sorted_rows(ingest.summarize_ingestion(layer)) == [
        ("sellers", 1, 1, 2, 1)
    ]
