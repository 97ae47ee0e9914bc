"""Incremental merge of customers, products and orders into a stored warehouse.

A merge gives the same result as a full refresh from the changed sources, except that existing
dimension members and unaffected fact rows keep their surrogate keys. It applies the same validation
rules as a refresh, and publishes all its tables atomically.

The warehouse stores the merged ``orders`` and ``products`` and the added customer rows, so that
reports which read them are consistent with the fact. It also tracks the version of each applied
update, so update batches are idempotent and may arrive out of order.
"""

import logging
from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from starmart.operators.dedup import get_distinct_values
from starmart.operators.joins import (
    bloom_anti_join,
    lookup_join,
    bloom_semi_join,
    semi_join,
    bloom_filter,
    union_all,
)
from starmart.plans import dimensions, item_fact, validation
from starmart.plans.incremental import (
    INSERTED,
    KEPT,
    UPDATED,
    get_latest_updates,
    filter_unapplied_updates,
)
from starmart.plans.product_changes import validate_product_updates
from starmart.plans.refresh import Refresh, get_warehouse_calendar, publish_if_valid
from starmart.schemas import FACT, STAGING, WAREHOUSE, natural_key, surrogate_key
from starmart.scratch import discarding_intermediates, materialize
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging

log = logging.getLogger(__name__)

ORDERS = "orders"
PRODUCTS = "products"
ADDED_CUSTOMERS = "added_customers"
ORDER_VERSIONS = "order_versions"
PRODUCT_VERSIONS = "product_versions"
MERGE_VIOLATIONS = "merge_faults"
REJECTED_PRODUCTS = "rejected_product_updates"


@dataclass(frozen=True)
class Batch:
    """Changes to merge: new customer and order staging rows, and product and order updates.

    Appending staging rows is not idempotent, so a batch that has any is merged once per ``name``.
    """

    name: str
    customers: DataFrame | None = None
    orders: DataFrame | None = None
    product_updates: DataFrame | None = None
    order_updates: DataFrame | None = None


def get_merged_staging(warehouse: Layer, staging: Staging) -> Staging:
    """Return the warehouse's source staging tables with all merged changes applied."""
    merged = {name: warehouse[name] for name in (ORDERS, PRODUCTS) if name in warehouse}
    if ADDED_CUSTOMERS in warehouse:
        merged["customers"] = staging["customers"].unionByName(
            warehouse[ADDED_CUSTOMERS]
        )
    return ChainMap(merged, staging)


def open_rejects_layer(warehouse: Layer) -> Layer:
    """Open the layer of violations and rejected updates from all merges, published or not."""
    return Layer(warehouse.spark, f"{warehouse.root}/rejects")


def merge_batch(warehouse: Layer, staging: Staging, batch: Batch) -> Refresh:
    """Merge a batch into the warehouse built from ``staging``, and publish it if it is valid.

    An invalid product update is only quarantined. Any other violation rejects the batch: readers
    still see the previous version, but ``warehouse`` holds the rejected tables, so reopen it for
    the next batch. The target may also be a layer with only the dimensions that the batch changes.
    """
    return publish_if_valid(build_merge(warehouse, staging, batch))


@discarding_intermediates()
def build_merge(warehouse: Layer, staging: Staging, batch: Batch) -> Refresh:
    """Write and validate the tables of a merge, and leave publishing to the caller."""
    if batch.customers is not None or batch.orders is not None:
        if batch.name in warehouse.notes.setdefault("merged_batches", []):
            log.info("%s has been merged before", batch.name)
            return Refresh(warehouse, validation.get_recorded_violations(warehouse))
        warehouse.notes["merged_batches"].append(batch.name)

    merge = _Merge(warehouse, staging, batch)
    if batch.customers is not None:
        merge.add_customers()
    if batch.product_updates is not None:
        merge.update_products()
    if batch.orders is not None or batch.order_updates is not None:
        merge.change_orders()
    if FACT in warehouse:
        merge.update_fact()
    return Refresh(warehouse, merge.validate())


def get_dimension_changes(
    before: DataFrame, after: DataFrame, dimension: str
) -> DataFrame:
    """Return a merged dimension with each member's previous key (``start_sk``) and ``action``."""
    sk_column, join_key, *attributes = WAREHOUSE[dimension].columns
    previous = before.select(
        join_key, col(sk_column).alias("start_sk"), struct(*attributes).alias("was")
    )
    action = (
        when(isnull("start_sk"), INSERTED)
        .when(col("was") != struct(*attributes), UPDATED)
        .otherwise(KEPT)
    )
    joined = after.join(previous, join_key, "left")
    return joined.select(*after.columns, "start_sk", action.alias("action"))


class _Merge:
    """The steps of one merge, and the state they share with the fact update and validation."""

    def __init__(self, warehouse: Layer, staging: Staging, batch: Batch) -> None:
        self._warehouse = warehouse
        self._staging = staging
        self._batch = batch
        self._before = get_merged_staging(warehouse, staging)
        self._rejects = open_rejects_layer(warehouse)
        self._new_customers: DataFrame | None = None
        self._new_products: DataFrame | None = None
        self._changed_orders: DataFrame | None = None
        self._replaced: DataFrame | None = None
        self._candidates: DataFrame | None = None
        self._written: dict[str, DataFrame] = {}

    def add_customers(self) -> None:
        """Append customer rows and recompute those customers' addresses from all their rows."""
        self._new_customers = self._warehouse.append(
            ADDED_CUSTOMERS, self._batch.customers
        )
        affected_customers = semi_join(
            self._after()["customers"], self._new_customers, "customer_unique_id"
        )
        self._upsert_members(
            "dim_customer",
            dimensions.build_customer_members(affected_customers).drop("customer_id"),
        )

    def update_products(self) -> None:
        """Apply each product's latest valid update, and quarantine invalid updates."""
        translations = self._staging["category_translation"]
        validated = materialize(
            validate_product_updates(self._batch.product_updates, translations)
        )
        self._set_aside(
            REJECTED_PRODUCTS, validated.filter(isnotnull("reason")).drop("category")
        )
        latest_updates = self._winners(
            validated.filter(isnull("reason")), PRODUCTS, PRODUCT_VERSIONS
        )
        self._change_source(PRODUCTS, latest_updates, replaced=latest_updates)
        members = dimensions.build_product_members(latest_updates, translations)
        self._new_products = self._upsert_members("dim_product", members)

    def change_orders(self) -> None:
        """Add new order rows, and replace all rows of each updated order with its latest update."""
        warehouse = self._warehouse
        batch = self._batch
        staged_orders = self._staging["orders"]
        latest_updates = new_orders = staged_orders.limit(0)
        if batch.order_updates is not None:
            latest_updates = self._winners(
                batch.order_updates, "orders", ORDER_VERSIONS
            )
        if batch.orders is not None:
            new_orders = batch.orders
            if ORDER_VERSIONS in warehouse:
                new_orders = bloom_anti_join(
                    new_orders, warehouse[ORDER_VERSIONS], "order_id"
                )

        self._changed_orders = self._change_source(
            ORDERS, latest_updates.unionByName(new_orders), latest_updates
        )
        self._replaced = latest_updates
        statuses = get_distinct_values(self._changed_orders, "order_status")
        self._upsert_members("dim_order_status", statuses)

    def update_fact(self) -> None:
        """Write fact rows for changed orders, new customer rows and new products.

        A row that falls into several of these groups is only produced by the first.
        """
        warehouse = self._warehouse
        before = self._before
        after = self._after()
        sources = []
        if self._changed_orders is not None:
            sources.append({**after, "orders": self._changed_orders})
        if self._new_customers is not None:
            related_orders = self._unchanged_orders(self._new_customers, "customer_id")
            sources.append(
                {**after, "orders": related_orders, "customers": self._new_customers}
            )
        if self._new_products is not None:
            items = materialize(
                bloom_semi_join(before["order_items"], self._new_products, "product_id")
            )
            related_orders = self._unchanged_orders(items, "order_id")
            sources.append({**before, "orders": related_orders, "order_items": items})
        if not sources:
            return

        filtered_sources = map(_filter_to_related_rows, sources)
        candidates = union_all(
            item_fact.build_keyed_candidates(tables, warehouse)
            for tables in filtered_sources
        )
        self._candidates = item_fact.materialize_in_storage_order(
            candidates, get_warehouse_calendar(warehouse)
        )
        fact_rows = item_fact.build_incremental_fact_rows(warehouse, self._candidates)
        if self._batch.order_updates is None:
            self._written[FACT] = warehouse.append(FACT, fact_rows)
        else:
            self._written[FACT] = warehouse.upsert(
                FACT, fact_rows, ["order_id"], self._replaced
            )

    def validate(self) -> list[validation.Violation]:
        """Validate the written rows and the changed tables' keys, and store violation details."""
        violations = validation.get_recorded_violations(self._warehouse)
        written = self._written
        if written:
            details = validation.get_violation_details(
                written, self._candidates, self._changed_orders
            )
            violations += validation.count_violations(
                self._set_aside(MERGE_VIOLATIONS, details)
            )
            # Existing fact rows were validated on load, and their dimension keys never change.
            added_facts = {name: df for name, df in written.items() if name == FACT}
            violations += validation.find_key_violations(
                ChainMap(added_facts, self._warehouse), [*written]
            )
            self._rejects.publish()
        return sorted(violations)

    def _after(self) -> Staging:
        return get_merged_staging(self._warehouse, self._staging)

    def _unchanged_orders(self, keys_df: DataFrame, join_key: str) -> DataFrame:
        """Return the existing order rows that match ``keys_df`` and aren't replaced by the batch."""
        orders = bloom_semi_join(self._before["orders"], keys_df, join_key)
        if self._replaced is not None:
            orders = lookup_join(orders, self._replaced, "order_id", "left_anti")
        return materialize(orders, dense=True)

    def _change_source(
        self, table: str, df: DataFrame, replaced: DataFrame
    ) -> DataFrame:
        """Upsert into the warehouse's copy of a staging table, creating it on the first change."""
        warehouse, (key,) = self._warehouse, STAGING[table].key
        if table in warehouse:
            return warehouse.upsert(table, df, [key], replaced)
        warehouse.write(table, bloom_anti_join(self._staging[table], replaced, key))
        return warehouse.append(table, df)

    def _set_aside(self, table: str, df: DataFrame) -> DataFrame:
        return self._rejects.append(
            table, df.select(lit(self._batch.name).alias("batch"), "*")
        )

    def _winners(
        self, updates: DataFrame, table: str, versions_table: str
    ) -> DataFrame:
        """Return each key's latest update as a staging row, and record its version.

        Updates that are not newer than the stored version are skipped.
        """
        (key,) = STAGING[table].key
        latest_updates = materialize(get_latest_updates(updates, table), dense=True)
        if versions_table in self._warehouse:
            latest_updates = materialize(
                filter_unapplied_updates(
                    self._warehouse[versions_table], latest_updates, key
                )
            )
        self._warehouse.upsert(
            versions_table, latest_updates.select(key, "changed_at", "update_id"), [key]
        )
        return latest_updates.select(STAGING[table].columns)

    def _upsert_members(self, dimension: str, members: DataFrame) -> DataFrame:
        """Upsert new and changed dimension members, and return the new ones."""
        warehouse = self._warehouse
        sk_column = surrogate_key(dimension)
        join_key = natural_key(dimension)
        existing = warehouse[dimension].select(
            join_key, sk_column, struct(*members.columns).alias("was")
        )
        is_changed = ~col("was").eqNullSafe(struct(*members.columns))
        changed = materialize(
            members.join(existing, join_key, "left").filter(is_changed).drop("was")
        )
        new_members = changed.filter(isnull(sk_column)).drop(sk_column)
        if not changed.isEmpty():
            first_key = dimensions.get_next_surrogate_key(warehouse, dimension)
            inserts = dimensions.assign_surrogate_keys(
                new_members, dimension, first_key
            )
            df = dimensions.conform_to_schema(
                changed.filter(isnotnull(sk_column)).unionByName(inserts), dimension
            )
            self._written[dimension] = warehouse.upsert(dimension, df, [join_key])
        return new_members


def _filter_to_related_rows(tables: Staging) -> Staging:
    """Prefilter the tables by their orders' keys, so large tables are scanned but not shuffled."""
    orders = tables["orders"]
    join_keys = {
        "order_items": "order_id",
        "order_payments": "order_id",
        "customers": "customer_id",
    }
    # The later joins with the orders drop the Bloom filter's false positives.
    filtered_tables = {
        name: bloom_filter(tables[name], orders, key) for name, key in join_keys.items()
    }
    return {**filtered_tables, "orders": orders}
