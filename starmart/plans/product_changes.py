"""The product change log: update validation and category history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    date_add,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from starmart.functions.parsing import (
    empty_to_null,
    is_non_empty,
    exceeds_length,
    is_unparseable,
)
from starmart.operators.joins import lookup_join
from starmart.plans import dimensions
from starmart.plans.dimensions import PRODUCT_NUMERIC_COLUMNS
from starmart.schemas import STAGING
from starmart.sources.staging import Staging

CATEGORY, ENGLISH = STAGING["category_translation"].columns


def validate_product_updates(updates: DataFrame, translations: DataFrame) -> DataFrame:
    """Add each update's ``category`` and first rejection ``reason``, which is null if it is valid.

    An update is rejected if a refresh would drop its product or fail validation because of it.
    """
    product_schema = STAGING["products"]
    english_field = STAGING["category_translation"].field(ENGLISH)
    rejection_rules: dict[str, Column] = {
        "product_id missing": ~is_non_empty("product_id")
    }
    for field in (
        product_schema.field("product_id"),
        product_schema.field(CATEGORY),
        english_field,
    ):
        rejection_rules[f"{field.name} overlong"] = exceeds_length(
            field.name, field.length
        )
    for name in PRODUCT_NUMERIC_COLUMNS:
        rejection_rules[f"{name} unreadable"] = is_unparseable(
            name, product_schema.field(name).reads_as
        )
    rejection_rules[f"{CATEGORY} translated twice"] = col("translations") > 1

    translation_lookup = translations.groupBy(CATEGORY).agg(
        F.min(ENGLISH).alias(ENGLISH), count("*").alias("translations")
    )
    return lookup_join(updates, translation_lookup, CATEGORY, "left").select(
        *updates.columns,
        dimensions.display_category(empty_to_null(ENGLISH), empty_to_null(CATEGORY)),
        coalesce(
            *(when(condition, reason) for reason, condition in rejection_rules.items())
        ).alias("reason"),
    )


def build_category_history(staging: Staging, updates: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 ``category`` history, dated ``valid_from`` to ``valid_to``.

    Periods have no gaps or overlaps, and a null bound is open-ended. A change takes effect the next
    day, so a product has at most one version per day, however many updates it gets.
    """
    translations = staging["category_translation"]
    valid_updates = validate_product_updates(updates, translations).filter(
        isnull("reason")
    )
    valid_from = date_add(col("changed_at").cast("date"), 1).alias("valid_from")
    latest_category = F.max(struct("changed_at", "update_id", "category"))[
        "category"
    ].alias("category")
    initial_products = dimensions.build_product_members(
        staging["products"], translations
    )
    versions = valid_updates.groupBy("product_id", valid_from).agg(latest_category)
    versions = versions.union(
        initial_products.select("product_id", lit(None), dimensions.display_category())
    )

    window = Window.partitionBy("product_id").orderBy(asc_nulls_first("valid_from"))
    is_unchanged = col("category").eqNullSafe(lag("category").over(window))
    changes = versions.withColumn("same", is_unchanged).filter(~col("same"))
    valid_to = lead("valid_from").over(window).alias("valid_to")
    return changes.select("product_id", "category", "valid_from", valid_to)
