"""Full refresh of the warehouse from staging: write, validate, then publish atomically."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from starmart.functions.dates import DEFAULT_CALENDAR, Calendar
from starmart.plans import dimensions, item_fact
from starmart.plans.validation import Violation, find_violations
from starmart.schemas import DIMENSIONS, FACT, WAREHOUSE
from starmart.scratch import discarding_intermediates
from starmart.session import map_concurrently, run_concurrently
from starmart.sources.layer import Layer, MissingTable
from starmart.sources.staging import Staging

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


@dataclass(frozen=True)
class Refresh:
    """The tables written by a refresh or merge, and any violations that block publishing."""

    warehouse: Layer
    faults: list[Violation]

    @property
    def published(self) -> bool:
        """Whether the tables are visible to readers."""
        return not self.faults


def log_progress(table: str) -> None:
    """Log that a table has been written."""
    log.info("Wrote %s", table)


def refresh_warehouse(
    warehouse: Layer,
    staging: Staging,
    calendar: Calendar = DEFAULT_CALENDAR,
    tables: Sequence[str] = tuple(WAREHOUSE),
    on_written: ProgressCallback = log_progress,
) -> Refresh:
    """Rebuild the given warehouse ``tables`` from staging and publish them if validation passes.

    Surrogate keys restart at 1. Readers see the previous version until the final publish, so a
    rejected or interrupted refresh does not affect them and can be rerun without cleanup.
    """
    return publish_if_valid(
        build_warehouse(warehouse, staging, calendar, tables, on_written)
    )


@discarding_intermediates()
def build_warehouse(
    warehouse: Layer,
    staging: Staging,
    calendar: Calendar = DEFAULT_CALENDAR,
    tables: Sequence[str] = tuple(WAREHOUSE),
    on_written: ProgressCallback = log_progress,
) -> Refresh:
    """Write and validate the tables of a refresh, and leave publishing to the caller."""
    dim_names = [table for table in tables if table != FACT]
    write_dimensions(warehouse, staging, calendar, dim_names, on_written)

    def load_fact() -> list[Violation]:
        if FACT not in tables:
            return []
        candidates = write_fact(warehouse, staging)
        on_written(FACT)
        return find_violations(warehouse, staging, [FACT], candidates)

    # Validate the dimensions concurrently with the fact table build.
    results = run_concurrently(
        warehouse.spark,
        lambda: find_violations(warehouse, staging, dim_names),
        load_fact,
    )
    return Refresh(
        warehouse,
        sorted({violation for violations in results for violation in violations}),
    )


def publish_if_valid(result: Refresh) -> Refresh:
    """Publish a valid load, or mark its tables as rejected so that no later load publishes them."""
    if result.faults:
        reasons = "; ".join(map(str, result.faults))
        log.warning("Refused to publish %s: %s", result.warehouse.root, reasons)
        result.warehouse.notes["refused_for"] = result.faults
    else:
        result.warehouse.publish()
    return result


def register_warehouse(warehouse: Layer, database: str) -> None:
    """Register the warehouse in the SQL catalog as ``database``, now and on every later publish.

    Tables that have not been loaded yet are declared as empty tables.
    """
    warehouse.declare(WAREHOUSE.values())
    warehouse.database = database
    warehouse.publish()


@discarding_intermediates()
def draft_warehouse(
    warehouse: Layer, staging: Staging, calendar: Calendar = DEFAULT_CALENDAR
) -> Layer:
    """Write all seven tables for the caller's own use, without validating or publishing them."""
    write_dimensions(warehouse, staging, calendar)
    write_fact(warehouse, staging)
    return warehouse


@discarding_intermediates()
def write_dimensions(
    warehouse: Layer,
    staging: Staging,
    calendar: Calendar = DEFAULT_CALENDAR,
    names: Sequence[str] = tuple(DIMENSIONS),
    on_written: ProgressCallback = log_progress,
) -> None:
    """Write the given dimensions with new surrogate keys, without validating or publishing them.

    Writing all six resets the warehouse. Writing a subset leaves the other tables unchanged, and
    raises ``ValueError`` if a fact table exists, because the new keys would break its foreign keys.
    """

    def write_dimension(name: str) -> None:
        if name == "dim_date":
            warehouse.write(name, dimensions.dim_date(warehouse.spark, calendar))
            warehouse.notes["calendar"] = [
                str(calendar.first_day),
                str(calendar.last_day),
            ]
        else:
            warehouse.write(name, dimensions.build_dimension(staging, name))
        on_written(name)

    if set(names) == set(DIMENSIONS):
        warehouse.reset()
    elif FACT in warehouse:
        raise ValueError(
            f"{warehouse.root} holds a fact. Refresh it whole, or merge into it."
        )
    warehouse.notes["keyed_in_version"] = warehouse.version + 1
    if isinstance(staging, Layer):
        warehouse.notes["staging_version"] = staging.version
    map_concurrently(warehouse.spark, write_dimension, names)


def write_fact(warehouse: Layer, staging: Staging) -> DataFrame:
    """Write the fact table using the stored dimensions and return candidate rows for validation."""
    keyed_df = item_fact.build_keyed_candidates(staging, warehouse)
    candidates = item_fact.materialize_in_storage_order(
        keyed_df, get_warehouse_calendar(warehouse)
    )
    warehouse.write(FACT, item_fact.build_fact_rows(candidates), item_fact.FACT_LAYOUT)
    return candidates


def get_warehouse_calendar(warehouse: Layer) -> Calendar:
    """Return the calendar that the warehouse was built with."""
    if "calendar" not in warehouse.notes:
        raise MissingTable(f"No warehouse has been published at {warehouse.root}")
    return Calendar(*map(date.fromisoformat, warehouse.notes["calendar"]))
