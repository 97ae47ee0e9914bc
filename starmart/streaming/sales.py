"""Stream-static joins of order items to orders and dimensions.

The static side is prepared once and stored as bucketed tables. Each micro-batch probes them with
just its join keys and is then joined to the matching rows. This keeps the shuffle about the size
of the batch, and lets Spark split skewed keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.functions.amounts import sum_amount
from starmart.functions.dates import DEFAULT_CALENDAR, Calendar
from starmart.operators.joins import lookup_join, probe, semi_join
from starmart.plans import dimensions, item_fact, validation
from starmart.plans.refresh import get_warehouse_calendar
from starmart.plans.star import DELIVERED
from starmart.reports import measures
from starmart.reports.sellers import rank_sellers_by_state
from starmart.schemas import FACT, natural_key, surrogate_key
from starmart.scratch import bucketed, materialize
from starmart.session import map_concurrently
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging
from starmart.streaming.job import StreamJob

LOAD_VIOLATIONS = "load_faults"
SELLER_TOTALS = "seller_totals"
TOP_SELLERS = "top_sellers"


def join_bucketed_tables(
    batch: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join a micro-batch to bucketed tables, given as a mapping of join key to table."""
    joined = batch
    for key, table in tables.items():
        joined = lookup_join(joined, probe(table, batch, key), key)
    return joined


class _DimensionKeyCache:
    """Cache of bucketed product and seller key lookups, invalidated by a dimension merge."""

    def __init__(self) -> None:
        self._paths: dict[str, list[str]] = {}
        self._buckets: dict[str, DataFrame] = {}

    def of(self, warehouse: Layer) -> Mapping[str, DataFrame]:
        """Return each dimension's natural-to-surrogate key lookup, by natural key column."""
        for dimension in item_fact.ITEM_DIMENSIONS:
            key = natural_key(dimension)
            paths = warehouse.tables[dimension].paths
            if self._paths.get(key) != paths:
                lookup = warehouse[dimension].select(key, surrogate_key(dimension))
                self._buckets[key], self._paths[key] = bucketed(lookup, key), list(
                    paths
                )
        return self._buckets


def load_fact(
    items: DataFrame,
    staging: Staging,
    warehouse: Layer,
    fail_on_violation: bool = False,
) -> StreamJob:
    """Append streamed items to the fact table of a warehouse with published dimensions.

    Each batch's surrogate keys continue from the last stored key. Every validation violation is
    recorded in the ``load_faults`` table, and rows that can't be loaded are skipped. With
    ``fail_on_violation``, a violation fails the job instead, and the batch is not published. A
    refresh reassigns the dimension keys, after which the job fails and must be recreated.
    """
    headers = bucketed(item_fact.build_keyed_headers(staging, warehouse), "order_id")
    key_cache = _DimensionKeyCache()
    calendar = get_warehouse_calendar(warehouse)
    key_version = warehouse.notes["keyed_in_version"]

    def append_batch(layer: Layer, batch: DataFrame) -> None:
        if layer.notes.get("keyed_in_version") != key_version:
            raise RuntimeError(
                f"The published dimensions of {layer.root} have other keys now."
            )
        lookups = key_cache.of(layer)
        keyed_items = join_bucketed_tables(
            batch, {"order_id": headers, **lookups}
        ).drop(*lookups)
        candidates = item_fact.materialize_in_storage_order(keyed_items, calendar)
        violations = validation.get_violation_details({}, candidates)
        if violation_counts := validation.count_violations(violations):
            if fail_on_violation:
                raise ValueError(
                    f"A batch of items is refused: {'; '.join(map(str, violation_counts))}"
                )
            layer.append(LOAD_VIOLATIONS, violations)
        layer.append(
            FACT,
            item_fact.build_incremental_fact_rows(layer, candidates),
            item_fact.FACT_LAYOUT,
        )

    return StreamJob(FACT, item_fact.parse_items(items), warehouse.root, append_batch)


def track_top_sellers(
    items: DataFrame,
    staging: Staging,
    root: str,
    k: int = 3,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamJob:
    """Publish the top ``k`` sellers per state to ``top_sellers`` after every micro-batch.

    A negative price can drop a seller out of the top ``k``, so ``seller_totals`` stores the totals
    of all sellers. Each batch updates only its own sellers and re-ranks only their states.
    """
    headers = item_fact.build_order_headers(
        staging["orders"], staging["customers"], within=calendar
    )
    seller_columns = ["seller_id", "seller_state"]
    lookups = {
        "order_id": headers.filter(col("order_status") == DELIVERED).select("order_id"),
        "product_id": dimensions.get_member_keys(staging, "dim_product"),
        "seller_id": dimensions.build_members(staging, "dim_seller").select(
            seller_columns
        ),
    }
    bucketed_lookups = map_concurrently(
        items.sparkSession, lambda key: bucketed(lookups[key], key), lookups
    )

    def update_ranking(layer: Layer, batch: DataFrame) -> None:
        sales = join_bucketed_tables(batch, dict(zip(lookups, bucketed_lookups)))
        subtotals = materialize(
            sales.groupBy(seller_columns).agg(
                sum_amount("price").alias("revenue"), measures.items_sold()
            )
        )
        if SELLER_TOTALS in layer:
            subtotals = subtotals.union(
                layer[SELLER_TOTALS].join(subtotals, "seller_id", "left_semi")
            )
        totals = subtotals.groupBy(seller_columns).agg(
            sum_amount("revenue").alias("revenue"),
            F.sum("items_sold").alias("items_sold"),
        )
        changed = layer.upsert(SELLER_TOTALS, totals, ["seller_id"])
        ranked = rank_sellers_by_state(
            semi_join(layer[SELLER_TOTALS], changed, "seller_state"), k
        )
        columns = [
            "seller_state",
            "rank_in_state",
            "seller_id",
            "total_revenue",
            "items_sold",
        ]
        layer.upsert(TOP_SELLERS, ranked.select(columns), ["seller_state"])

    valid_items = item_fact.parse_valid_items(items).select(
        "order_id", "product_id", "seller_id", "price"
    )
    return StreamJob(TOP_SELLERS, valid_items, root, update_ranking)
