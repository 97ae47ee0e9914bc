"""Validation checks that a load must pass before it is published.

Parquet does not enforce constraints, so they are checked on the written tables. This takes three
queries regardless of the number of tables and rules: one for row-level rules, one for natural keys,
and one for surrogate keys and the fact table's foreign keys.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
)

from starmart.functions.parsing import exceeds_length, is_unparseable
from starmart.operators.constraints import (
    find_rule_violations,
    find_integer_key_violations,
    find_duplicate_keys,
)
from starmart.operators.dedup import filter_non_empty, split_duplicate_candidates
from starmart.operators.joins import semi_join, union_all
from starmart.plans.dimensions import PRODUCT_NUMERIC_COLUMNS
from starmart.schemas import FACT, STAGING, WAREHOUSE, natural_key, surrogate_key
from starmart.scratch import discarding_intermediates
from starmart.session import run_concurrently
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging

Rules = dict[tuple[str, str], Column]
Tables = Mapping[str, DataFrame]


class Violation(NamedTuple):
    """A violated rule and the number of offending rows (or keys, for key constraints)."""

    table_name: str
    column_name: str
    rule: str
    violations: int

    def __str__(self) -> str:
        return f"{self.table_name}.{self.column_name}: {self.violations} {self.rule}"


def find_violations(
    warehouse: Layer,
    staging: Staging,
    tables: Sequence[str],
    candidates: DataFrame | None = None,
) -> list[Violation]:
    """Return all violations in the written tables, their sources and the candidate fact rows.

    Sources are checked for problems that building a table would mask: duplicates removed by
    deduplication, and unparseable strings converted to null.
    """
    row_checks = [
        (table, warehouse[table], _build_schema_rules(table)) for table in tables
    ]
    unique_keys = _select_natural_keys(warehouse, tables)
    if "dim_seller" in tables:
        unique_keys["sellers"] = filter_non_empty(
            staging["sellers"], "seller_id"
        ).select("seller_id")
    if "dim_product" in tables:
        products = filter_non_empty(staging["products"], "product_id")
        category_key = "product_category_name"
        row_checks.append(
            (
                "products",
                products,
                _build_parsing_rules("products", PRODUCT_NUMERIC_COLUMNS),
            )
        )
        unique_keys["products"] = products.select("product_id")
        translations = staging["category_translation"].select(category_key)
        unique_keys["category_translation"] = semi_join(
            translations, products, category_key
        )
    if candidates is not None:
        payment_rules = _build_parsing_rules(
            "order_payments", ["payment_value", "payment_installments"]
        )
        row_checks.append(("order_payments", staging["order_payments"], payment_rules))
        row_checks.append((FACT, candidates, _build_candidate_rules()))

    results = run_concurrently(
        warehouse.spark,
        lambda: _find_row_violations(row_checks),
        lambda: _find_uniqueness_violations(unique_keys),
        lambda: _find_surrogate_key_violations(warehouse, tables),
    )
    return sorted(violation for violations in results for violation in violations)


def find_key_violations(warehouse: Tables, tables: Sequence[str]) -> list[Violation]:
    """Return duplicate key violations and, if the fact is included, foreign key violations."""
    duplicates = _find_uniqueness_violations(_select_natural_keys(warehouse, tables))
    return sorted(duplicates + _find_surrogate_key_violations(warehouse, tables))


def get_violation_details(
    written_tables: Tables,
    candidates: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Return one row per rule violated by an inserted row, candidate fact row or updated order.

    The columns are ``table_name``, ``source_key`` (the order id or natural key), ``record`` (an id
    shared by all violations of the same row), ``column_name``, ``rule`` and ``value``. The value is
    null if it failed to parse or overflowed.
    """

    def build_details(table: str, df: DataFrame, key: str, rules: Rules) -> DataFrame:
        indexed_df = df.withColumn("record", monotonically_increasing_id())
        source_columns = lit(table).alias("table_name"), col(key).alias("source_key")
        return find_rule_violations(indexed_df, rules, *source_columns, col("record"))

    detail_dfs = [
        build_details(table, df, natural_key(table), _build_schema_rules(table))
        for table, df in written_tables.items()
        if table != FACT
    ]
    if candidates is not None:
        schema_rules = {
            rule: col("loadable") & condition
            for rule, condition in _build_schema_rules(FACT).items()
        }
        del schema_rules[surrogate_key(FACT), "missing"]
        detail_dfs.append(
            build_details(
                FACT, candidates, "order_id", schema_rules | _build_candidate_rules()
            )
        )
    if orders is not None:
        status_field = WAREHOUSE["dim_order_status"].field("order_status")
        length_rules = {
            (status_field.name, "overlong"): exceeds_length(
                status_field.name, status_field.length
            )
        }
        detail_dfs.append(build_details("orders", orders, "order_id", length_rules))
    return union_all(detail_dfs)


def count_violations(details: DataFrame) -> list[Violation]:
    """Count violations by table, column and rule."""
    rule_counts = details.groupBy("table_name", "column_name", "rule").count()
    return [Violation(*row) for row in rule_counts.collect()]


def get_recorded_violations(warehouse: Layer) -> list[Violation]:
    """Return the violations recorded when the layer's unpublished tables were rejected, if any."""
    return [
        Violation(*violation) for violation in warehouse.notes.get("refused_for", [])
    ]


def _build_schema_rules(table: str) -> Rules:
    rules = {}
    for field in WAREHOUSE[table].fields:
        if field.required:
            rules[field.name, "missing"] = isnull(field.name)
        if field.length:
            rules[field.name, "overlong"] = exceeds_length(field.name, field.length)
    return rules


def _build_parsing_rules(table: str, columns: Sequence[str]) -> Rules:
    data_types = {name: STAGING[table].field(name).reads_as for name in columns}
    return {
        (name, "unreadable"): is_unparseable(name, data_type)
        for name, data_type in data_types.items()
    }


def _build_candidate_rules() -> Rules:
    """Build rules checking that candidate fact rows are loadable and their totals do not overflow."""
    has_amounts = isnotnull("price") & isnotnull("freight_value")
    return {
        ("order_item_id", "missing"): isnull("order_item_id"),
        ("price", "unreadable"): isnull("price"),
        ("freight_value", "unreadable"): isnull("freight_value"),
        ("date_sk", "unreadable"): isnull("date_sk"),
        ("date_sk", "outside_calendar"): ~col("in_calendar"),
        ("total_value", "overflow"): has_amounts & isnull("total_value"),
        ("payment_value", "overflow"): col("value_overflows"),
        ("payment_installments", "overflow"): col("installments_overflow"),
    }


def _select_natural_keys(
    warehouse: Tables, tables: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        table: warehouse[table].select(natural_key(table))
        for table in tables
        if table != FACT
    }


def _find_row_violations(
    row_checks: Sequence[tuple[str, DataFrame, Rules]],
) -> list[Violation]:
    violations = union_all(
        find_rule_violations(df, rules, lit(table).alias("table_name"))
        for table, df, rules in row_checks
    )
    return count_violations(violations)


@discarding_intermediates()
def _find_uniqueness_violations(unique: Mapping[str, DataFrame]) -> list[Violation]:
    """Count duplicate keys. ``unique`` maps each table to a DataFrame of just its key column."""
    if not unique:
        return []
    keys_df = union_all(
        df.select(lit(table), df[0].cast("string")).toDF("table_name", "value")
        for table, df in unique.items()
    )
    _, duplicate_candidates = split_duplicate_candidates(keys_df, *keys_df.columns)
    table_counts = (
        find_duplicate_keys(duplicate_candidates, keys_df.columns)
        .groupBy("table_name")
        .count()
        .collect()
    )
    return [
        Violation(table, unique[table].columns[0], "repeated", count)
        for table, count in table_counts
    ]


def _find_surrogate_key_violations(
    warehouse: Tables, tables: Sequence[str]
) -> list[Violation]:
    table_by_key = {surrogate_key(table): table for table in tables}
    foreign_keys = None
    if FACT in tables:
        referenced_tables = {
            field.name: field.references
            for field in WAREHOUSE[FACT].fields
            if field.references
        }
        foreign_keys = warehouse[FACT].select(*referenced_tables)
        table_by_key |= referenced_tables
    df_by_key = {key: warehouse[table] for key, table in table_by_key.items()}
    violations = []
    for key, duplicate_count, orphan_count in find_integer_key_violations(
        df_by_key, foreign_keys
    ).collect():
        violations.append(
            Violation(table_by_key[key], key, "repeated", duplicate_count)
        )
        violations.append(Violation(FACT, key, "unknown_reference", orphan_count))
    return [violation for violation in violations if violation.violations]
