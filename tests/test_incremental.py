from starmart.plans import incremental
from starmart.sources.layer import Layer
from tests import sample_shop
from tests.helpers import collect_sorted_rows


def test_upsert_keeps_latest_update_regardless_of_batch_order(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    records = [
        "o1,c1,created,,,,,",
        "o2,c2,shipped,,,,,",
        "o2,c2,created,,,,,",
        '"",c3,x,,,,,',
    ]
    incremental.start_current_orders(
        layer, sample_shop.create_staging_df(spark, "orders", records)
    )
    newer_batch = sample_shop.create_order_updates_df(
        spark,
        (4, 9, "o1,,delivered,,,,,"),
        (3, 9, "o1,c1,shipped,,,,,"),
        (5, 2, "o3,c3,,,,,,"),
    )
    older_batch = sample_shop.create_order_updates_df(
        spark,
        (9, 1, "o1,c1,processing,,,,,"),
        (1, 3, "o3,c3,shipped,,,,,"),
        (2, 1, ",c4,x,,,,,"),
    )
    for batch in (newer_batch, older_batch, newer_batch):
        incremental.upsert_orders(Layer(spark, layer.root), batch)

    current_orders = Layer(spark, layer.root)[incremental.CURRENT_ORDERS]
    assert collect_sorted_rows(
        current_orders, "order_id", "customer_id", "order_status", "update_id", "action"
    ) == [
        ("o1", None, "delivered", 4, "updated"),
        ("o2", "c2", "created", None, "kept"),
        ("o3", "c3", "shipped", 1, "inserted"),
    ]
