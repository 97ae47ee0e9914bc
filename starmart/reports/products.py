"""Product and category rankings and revenue drivers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    struct,
    when,
)

from starmart.functions import alias_columns
from starmart.functions.amounts import average, coalesce_zero, round_to_cents
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import add_running_totals, top_k_per_group
from starmart.plans.star import Star
from starmart.reports import measures
from starmart.scratch import materialize


def top_categories(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by revenue, then name. An order can count in several."""
    totals = (
        star.sales("category", "order_id", "price")
        .groupBy("category")
        .agg(measures.revenue(), measures.items_sold(), measures.orders_count())
    )
    ranked = top_k_per_group(
        totals, [], [desc("revenue"), "category"], k, "category_rank"
    )
    return ranked.select("category_rank", *totals.columns).orderBy("category_rank")


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue per category and year, with their prior-year rank.

    The prior-year rank may be far outside the top ``k``. It is computed by counting the products
    ranked at least as high, which avoids a full sort of each category.
    """
    product_key = star.key("dim_product")
    totals = (
        star.sales(product_key, "year", "price")
        .groupBy(product_key, "year")
        .agg(measures.revenue(), measures.items_sold())
    )
    yearly_sales = materialize(
        star.describe(totals, "product_id", "category")
    ).withColumns(
        {
            "contest": struct("category", "year"),
            "standing": struct((-col("revenue")).alias("shortfall"), "product_id"),
        }
    )
    top_products = materialize(
        top_k_per_group(yearly_sales, ["category", "year"], ["standing"], k, "rank")
    )

    next_year = (col("year") + 1).cast("smallint").alias("year")
    prior_sales = yearly_sales.select(
        "product_id", next_year, "contest", col("standing").alias("own")
    )
    prior_sales = prior_sales.join(top_products, ["product_id", "year"], "left_semi")
    prior_ranks = (
        lookup_join(yearly_sales.select("contest", "standing"), prior_sales, "contest")
        .filter(col("standing") <= col("own"))
        .groupBy("product_id", "year")
        .agg(count("*").alias("prev_year_rank"))
    )
    return top_products.join(prior_ranks, ["product_id", "year"], "left").select(
        "category",
        "year",
        col("rank").cast("bigint").alias("product_rank"),
        "product_id",
        "revenue",
        "items_sold",
        "prev_year_rank",
    )


def product_abc_classes(star: Star, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by preceding cumulative share."""
    product_key = star.key("dim_product")
    revenue = col("revenue")
    product_revenue = (
        star.sales(product_key, "price").groupBy(product_key).agg(measures.revenue())
    )
    ranked = add_running_totals(
        star.describe(product_revenue.filter(revenue > 0), "product_id"),
        keys=[],
        order_by=[revenue.desc(), "product_id"],
        product_rank=lit(1),
        earned=revenue,
    )
    preceding_scaled = (col("earned") - revenue) * 100
    total = col("earned_total")
    abc_class = (
        when(preceding_scaled < total * a_pct, "A")
        .when(preceding_scaled < total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "product_rank",
        "revenue",
        round_to_cents("earned").alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive components.

    These are new products (sold this year only), lost products (sold the prior year only), and for
    the rest, the volume effect (change in units at the prior average price) and the price effect.
    """
    product_key = star.key("dim_product")
    year = col("year")
    grouped_sales = star.sales(product_key, "year", "price").groupBy(
        product_key, "year"
    )
    comparison_years = posexplode(array(year, (year + 1).cast("smallint"))).alias(
        "years_ago", "year"
    )

    def get_metric(name: str, years_ago: int) -> Column:
        return F.max(when(col("years_ago") == years_ago, col(name)))

    revenue = get_metric("revenue", 0)
    prior_revenue = get_metric("revenue", 1)
    prior_items = get_metric("items_sold", 1)
    volume_effect = average(
        prior_revenue * (get_metric("items_sold", 0) - prior_items), prior_items
    )
    components = {
        "prev_year_revenue": prior_revenue,
        "new_products": when(prior_revenue.isNull(), revenue),
        "lost_products": when(revenue.isNull(), -prior_revenue),
        "volume_effect": volume_effect,
        "price_effect": revenue - prior_revenue - volume_effect,
        "revenue": revenue,
    }
    per_product = (
        grouped_sales.agg(measures.revenue(), measures.items_sold())
        .select(product_key, "revenue", "items_sold", comparison_years)
        .filter(
            year.between(star.calendar.first_day.year + 1, star.calendar.last_day.year)
        )
        .groupBy(product_key, "year")
        .agg(*alias_columns(components))
    )
    per_category = star.describe(per_product, "category").groupBy("category", "year")
    return per_category.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in components)
    )


def compute_category_sales_as_sold(star: Star, history: DataFrame) -> DataFrame:
    """Aggregate yearly sales by each product's category at the time of sale and current category.

    ``history`` comes from ``product_changes.build_category_history``. Sales are pre-aggregated per
    product and day to limit skew from best-selling products in the point-in-time join.
    """
    sale_date = col("date_actual")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    daily_sales = (
        star.sales("product_id", "year", "date_actual", "price")
        .groupBy("product_id", "year", sale_date)
        .agg(measures.revenue("price"), measures.items_sold())
    )
    current_category = F.max(when(valid_to.isNull(), col("category"))).over(
        Window.partitionBy("product_id")
    )
    return (
        daily_sales.join(
            history.withColumn("current_category", current_category), "product_id"
        )
        .filter(
            (valid_from.isNull() | (valid_from <= sale_date))
            & (valid_to.isNull() | (sale_date < valid_to))
        )
        .groupBy("year", col("category").alias("sold_category"), "current_category")
        .agg(
            measures.revenue(),
            F.sum("items_sold").alias("items_sold"),
            count_distinct("product_id").alias("products"),
        )
    )
