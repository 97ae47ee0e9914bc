"""Test each model against a simple baseline on held-out rows, and on degenerate training data."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regexp_replace, trim, when

from starmart.functions.dates import Calendar
from starmart.models import (
    delivery,
    forecast,
    freight,
    queries,
    recommendations,
    reviews,
    segments,
)
from starmart.plans.orders import TIMESTAMP_COLUMNS
from starmart.plans.star import StagedStar
from starmart.session import map_concurrently
from starmart.sources.staging import ParquetExport
from starmart.sql_checks import with_dependencies
from tests import sample_shop
from tests.helpers import run_sql, assert_same_rows, collect_sorted_rows

TEST_DATE_FILTER = ">= DATE '2018-07-01'"
TRAIN_DATE_FILTER = "< DATE '2018-07-01'"
DELIVERED_ORDERS_SQL = (
    "FROM order_timelines WHERE order_status = 'delivered' AND delivered_at IS NOT NULL"
)
DELIVERY_DAYS_SQL = "(delivered_at::DATE - purchased_at::DATE)::INTEGER"

# Expected output rows for each model, excluding the prediction column.
PREDICTION_ROWS_SQL = {
    "delivery_days_model": f"""
        SELECT order_id, {DELIVERY_DAYS_SQL} AS actual_days
        {DELIVERED_ORDERS_SQL} AND purchased_at <= delivered_at AND purchased_at {TEST_DATE_FILTER}""",
    "late_delivery_risk": f"""
        SELECT order_id, delivered_at::DATE > estimated_at::DATE AS is_late
        {DELIVERED_ORDERS_SQL} AND is_late IS NOT NULL AND purchased_at {TEST_DATE_FILTER}""",
    "freight_model": f"""
        SELECT order_id, order_item_id, product_id, seller_id, freight_value
        FROM star_rows WHERE date_actual {TEST_DATE_FILTER}""",
    "low_review_model": f"""
        SELECT order_id, review_score <= 2 AS is_low
        FROM order_latest_review WHERE review_comment_message <> '' AND answered_at {TEST_DATE_FILTER}""",
    "customer_segments": "FROM customer_activity",
    "revenue_forecast": """
        SELECT r.customer_state, date_actual, revenue AS actual_revenue
        FROM daily_revenue_rolling r
        SEMI JOIN (SELECT customer_state FROM delivered_rows WHERE date_sk < 20181001) known
            ON known.customer_state IS NOT DISTINCT FROM r.customer_state
        WHERE date_actual BETWEEN '2018-10-01' AND '2018-10-28'""",
}

# Reference recommendations built from all product pairs in each order. Item numbers are ignored.
TOP_COPURCHASES_SQL = f"""
    WITH past AS (FROM delivered_rows WHERE date_actual {TRAIN_DATE_FILTER}),
    owned AS (SELECT DISTINCT customer_unique_id AS person, product_id FROM past),
    members AS (
        SELECT *, 1 / (buyers + 5) AS weight, count(*) OVER (PARTITION BY order_id) AS size
        FROM (SELECT DISTINCT order_id, product_id FROM past)
        JOIN (SELECT product_id, count(*) AS buyers FROM owned GROUP BY ALL) USING (product_id)
    ),
    scored AS (
        SELECT person, b.product_id, max(a.weight * (b.buyers * b.weight / (b.size - 1))) AS score
        FROM owned JOIN members a USING (product_id) JOIN members b USING (order_id)
        GROUP BY ALL
    )
    SELECT
        person, row_number() OVER (PARTITION BY person ORDER BY -score, product_id) AS n, product_id
    FROM scored ANTI JOIN owned USING (person, product_id)
    QUALIFY n <= 5"""


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def relative_mae(baseline, actual, predicted):
    actual = actual.astype(float)
    return (actual - predicted).abs().mean() / (actual - float(baseline)).abs().mean()


def test_every_row_gets_a_finite_prediction_on_dirty_input(spark, rough_export):
    def run_model(name):
        return getattr(queries, name)(spark, rough_export).toArrow()

    for name, result in zip(
        PREDICTION_ROWS_SQL, map_concurrently(spark, run_model, PREDICTION_ROWS_SQL)
    ):
        *base_columns, prediction_column = result.column_names
        assert_same_rows(
            result.select(base_columns),
            rough_export,
            with_dependencies(PREDICTION_ROWS_SQL[name]),
        )
        values = result[prediction_column].to_numpy()
        assert np.isfinite(values).all() and (values >= 0).all(), name


def test_empty_tables_give_empty_results(spark, empty_export):
    names = [*PREDICTION_ROWS_SQL, "review_topics", "product_recommendations"]
    models = [getattr(queries, name) for name in names]
    assert not any(
        map_concurrently(
            spark, lambda model: model(spark, empty_export).collect(), models
        )
    )


def test_delivery_days_model_beats_median_without_data_leakage(spark, export):
    staging = ParquetExport(spark, export)
    result = (
        delivery.delivery_days(staging).toPandas().set_index("order_id").sort_index()
    )
    [(median,)] = run_sql(
        export,
        f"SELECT median({DELIVERY_DAYS_SQL}) {DELIVERED_ORDERS_SQL} AND purchased_at {TRAIN_DATE_FILTER}",
    )
    assert relative_mae(median, result.actual_days, result.predicted_days) < 0.8

    is_holdout = col("order_purchase_timestamp") >= "2018-07"
    outcome_columns = [
        TIMESTAMP_COLUMNS[name]
        for name in ("approved_at", "shipped_at", "delivered_at")
    ]
    overrides = {
        name: when(is_holdout, "2019-06-01").otherwise(col(name))
        for name in outcome_columns
    }
    rerun_df = delivery.delivery_days(
        {**staging, "orders": staging["orders"].withColumns(overrides)}
    )
    predicted = rerun_df.toPandas().set_index("order_id").predicted_days
    assert list(predicted[result.index]) == pytest.approx(list(result.predicted_days))


def test_late_orders_get_higher_risk_scores(spark, export):
    result = queries.late_delivery_risk(spark, export).toPandas()
    assert result.risk.between(0, 1).all()
    assert area_under_roc(result.is_late, result.risk) > 0.7


@pytest.mark.parametrize(("earlier", "risk"), [(None, None), ("02", 0.0), ("20", 1.0)])
def test_risk_with_zero_or_one_training_order(spark, earlier, risk):
    records = ["new,c9,delivered,2018-08-01,,,2018-08-05,2018-08-09"]
    if earlier:
        records.append(f"old,c1,delivered,2018-03-01,,,2018-03-{earlier},2018-03-09")
    scored_df = delivery.late_delivery_risk(sample_shop.staging(spark, orders=records))
    assert collect_sorted_rows(scored_df) == [("new", False, risk)]


def test_freight_model_beats_median(spark, export):
    result = queries.freight_model(spark, export).toPandas()
    median_sql = f"SELECT median(freight_value) FROM star_rows WHERE date_actual {TRAIN_DATE_FILTER}"
    [(median,)] = run_sql(export, median_sql)
    assert relative_mae(median, result.freight_value, result.predicted_freight) < 0.6


def test_low_review_model_exceeds_auc_threshold(spark, export):
    result = queries.low_review_model(spark, export).toPandas()
    assert area_under_roc(result.is_low, result.low_probability) > 0.87


def test_review_scoring_ignores_case_accent_encoding_and_padding(spark):
    # Synthetic reviews: two for training, then four variants of a complaint and one unseen text.
    messages = ["está péssimo", "ficou ótimo"]
    messages += ["Péssimo", "PÉSSIMO", "pe\u0301ssimo", " péssimo ", "?"]
    records = [
        f"r{i},o{i},{5 if i == 1 else 1},,{message},,2018-0{1 if i < 2 else 8}-01"
        for i, message in enumerate(messages)
    ]
    scored_df = reviews.low_review_probabilities(
        sample_shop.staging(spark, order_reviews=records)
    )
    *variant_scores, unseen_score = (
        probability for _, _, probability in collect_sorted_rows(scored_df)
    )
    assert len(variant_scores) == 4 and len(set(variant_scores)) == 1
    assert variant_scores[0] > unseen_score > 0


def test_messages_are_assigned_topics_per_sentiment(spark, export):
    result = queries.review_topics(spark, export).toPandas()
    messages_sql = (
        "SELECT DISTINCT * FROM raw_order_reviews WHERE review_comment_message <> ''"
    )
    assert len(result) == len(run_sql(export, messages_sql))
    assert result.topic.notna().mean() > 0.95
    topics = result.dropna(subset="topic")[
        ["topic", "tone", "topic_terms"]
    ].drop_duplicates()
    assert topics.topic.is_unique and topics.topic_terms.is_unique
    assert set(topics.tone) == set(reviews.SENTIMENTS)


def test_every_message_gets_a_topic_with_large_corpus_and_vocabulary(spark):
    # Synthetic messages with unique tokens, plus one with only stop words and one without a score.
    records = [f"r{i},o,1,,w{i} v{i % 9},," for i in range(25_000)]
    records += ["stop,o,1,,de que,,", "blank,o,,,bom,,"]
    topics_df = reviews.review_topics(sample_shop.staging(spark, order_reviews=records))
    counts_df = topics_df.groupBy("tone").agg(count("topic_terms"))
    assert collect_sorted_rows(counts_df) == [("complaint", 25_001), ("unscored", 1)]


def test_topic_model_separates_synthetic_themes(spark):
    # Synthetic complaints, each sampled from the vocabulary of one theme.
    themes = ["entrega atrasou prazo correio", "tampa rachada vidro quebrado"]
    rng = random.Random(6)
    records = [
        f"r{i},{i % 2},1,,{' '.join(rng.sample(themes[i % 2].split(), 3))},,"
        for i in range(200)
    ]
    staging = sample_shop.staging(spark, order_reviews=records)
    topics_df = reviews.review_topics(staging, topics_per_tone=2)
    theme_terms = collect_sorted_rows(
        topics_df.select("order_id", "topic_terms").distinct()
    )
    assert [theme for theme, _ in theme_terms] == ["0", "1"]
    for (_, terms), theme in zip(theme_terms, themes):
        assert set(terms.replace(",", "").split()) == set(theme.split())


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    export_dir = str(data_dir / "sf0.1")
    forecast_rows = queries.revenue_forecast(spark, export_dir).collect()
    daily_sql = "SELECT customer_state, date_actual, revenue FROM daily_revenue_rolling"
    last_week = run_sql(
        export_dir,
        f"{daily_sql} WHERE date_actual BETWEEN '2018-09-24' AND '2018-09-30'",
    )
    baseline = {
        (state, day.weekday()): float(revenue) for state, day, revenue in last_week
    }
    actual = np.array([float(row.actual_revenue) for row in forecast_rows])
    predicted = np.array([row.forecast_revenue for row in forecast_rows])
    naive = np.array(
        [
            baseline[row.customer_state, row.date_actual.weekday()]
            for row in forecast_rows
        ]
    )
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert ((predicted - actual) ** 2).sum() < 0.8 * ((naive - actual) ** 2).sum()


def test_forecast_extrapolates_trend_and_seasonality_despite_gap():
    revenue = np.outer(np.arange(1, 23), [3, 1, 1, 1, 1, 1, 0]).astype(float).ravel()
    history = revenue[:140].copy()
    future = revenue[140:]
    history[35:56] = 0
    assert forecast.forecast_market_revenue(
        history, 14, damping=1, caution=0
    ) == pytest.approx(future)
    assert history[-7] < forecast.forecast_market_revenue(history, 14)[7] < future[7]


def test_forecast_uses_old_sales_and_ignores_sales_after_cutoff(spark):
    def get_forecast_totals(**extra_records):
        forecast_df = forecast.revenue_forecast(
            StagedStar(sample_shop.staging(spark, **extra_records)), cutoff
        )
        return collect_sorted_rows(
            forecast_df.groupBy("customer_state").sum("forecast_revenue")
        )

    cutoff = date(2018, 1, 1)
    totals = get_forecast_totals()
    assert totals == [("MG", 0), ("SP", pytest.approx(4 * 200))]
    assert get_forecast_totals(order_items=["o2,3,p1,s1,,5000,1"]) == totals


def risks(staging):
    return delivery.late_delivery_risk(staging).drop("is_late")


def quotes(staging):
    return freight.freight_quotes(StagedStar(staging), staging).drop("freight_value")


def review_scores(staging):
    return reviews.low_review_probabilities(staging).drop("is_low")


def recommended(staging):
    return recommendations.recommend_products(StagedStar(staging))


@pytest.mark.parametrize(
    ("predict", "table", "column", "pattern", "outcome"),
    [
        (risks, "orders", "order_delivered_carrier_date", ".+", "2019-06-01"),
        (quotes, "order_items", "freight_value", r"^\d+\.\d+$", "999"),
        (review_scores, "order_reviews", "review_score", "^[1-5]$", "1"),
        (recommended, "order_items", "product_id", ".+", "unknown"),
    ],
)
def test_models_do_not_train_on_data_after_cutoff(
    spark, export, predict, table, column, pattern, outcome
):
    staging = ParquetExport(spark, export)
    first_purchase = F.min(trim("order_purchase_timestamp")).alias("purchased")
    purchases_df = staging["orders"].groupBy("order_id").agg(first_purchase)
    event_time = trim(
        "review_answer_timestamp" if table == "order_reviews" else "purchased"
    )
    override = when(event_time >= "2018-07", regexp_replace(column, pattern, outcome))
    df = staging[table].join(purchases_df, "order_id", "left")
    df = df.withColumn(column, coalesce(override, column)).select(
        staging[table].columns
    )
    inputs = [staging, {**staging, table: df}]
    baseline, perturbed = map_concurrently(
        spark, lambda tables: collect_sorted_rows(predict(tables)), inputs
    )
    assert baseline and perturbed == [pytest.approx(row, abs=1e-3) for row in baseline]


def test_segments_are_compact_and_match_nearest_centroid(spark, export):
    result = queries.customer_segments(spark, export).toPandas()
    log_revenue = np.log1p(result.revenue.astype(float).clip(lower=0))
    features = np.column_stack(
        [result.recency_days, np.log(result.orders_count), log_revenue]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.segment.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (features**2).sum()


def test_segment_and_freight_models_handle_single_training_row(spark):
    orders = ["o8,c3,created,2018-08-01,,,,"]
    items = ["o8,1,p3,s4,,5,6"]
    staging = sample_shop.staging(spark, orders=orders, order_items=items)
    star = StagedStar(staging, Calendar(first_day=date(2018, 2, 1)))
    assert collect_sorted_rows(
        segments.customer_segments(star), "customer_unique_id", "segment"
    ) == [("u2", 1)]
    assert collect_sorted_rows(
        freight.freight_quotes(star, staging), "predicted_freight"
    ) == [(3.0,)]


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(spark, export):
    purchases_sql = "SELECT DISTINCT customer_unique_id, product_id FROM delivered_rows WHERE date_actual"
    train_pairs, test_pairs = (
        set(run_sql(export, f"{purchases_sql} {period}"))
        for period in (TRAIN_DATE_FILTER, TEST_DATE_FILTER)
    )
    buyer_counts = Counter(product for _, product in train_pairs)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    customers = sorted({customer for customer, _ in train_pairs})
    best_sellers = {
        (customer, product)
        for customer in customers
        for product in [
            product
            for product in ranked_products
            if (customer, product) not in train_pairs
        ][:5]
    }

    actual = collect_sorted_rows(queries.product_recommendations(spark, export))
    recommended_pairs = {(customer, product) for customer, _, product in actual}
    assert [row[:2] for row in actual] == [
        (customer, rank) for customer in customers for rank in range(1, 6)
    ]
    assert len(recommended_pairs) == len(actual) and not recommended_pairs & train_pairs
    assert {product for _, product in recommended_pairs} <= buyer_counts.keys()
    assert len(dict(recommended_pairs & test_pairs)) >= 2 * len(
        dict(best_sellers & test_pairs)
    )
    assert set(run_sql(export, TOP_COPURCHASES_SQL)) <= set(actual)


def test_recommends_only_remaining_products_when_most_are_purchased(spark):
    products = [f"q{i:04}" for i in range(4_000)]
    items = [f"o1,9,{product},s1,,1,1" for product in products[:-2]]
    items += [f"o3,9,{product},s1,,1,1" for product in products]
    staging = sample_shop.staging(
        spark,
        products=[f"{product},,,,,,,," for product in products],
        order_items=items,
    )
    recommendations_df = recommendations.recommend_products(
        StagedStar(staging), cutoff=date(2018, 1, 1)
    )
    assert collect_sorted_rows(recommendations_df) == [
        ("u1", 1, "q3998"),
        ("u1", 2, "q3999"),
        ("u2", 1, "p2"),
    ]


def test_recommendations_use_numeric_keys_and_break_ties_by_product_id(
    spark, monkeypatch
):
    scored_types = set()
    original_materialize = recommendations.materialize

    def materialize_spy(df, **options):
        if "score" in df.columns:
            scored_types.update(dict(df.dtypes).values())
        return original_materialize(df, **options)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    products = [f"q{i}" for i in range(20)]
    staging = sample_shop.staging(
        spark,
        products=[f"{product},,,,,,,," for product in products],
        order_items=[f"o3,9,{product},s1,,1,1" for product in products],
    )
    recommendations_df = recommendations.recommend_products(
        StagedStar(staging), cutoff=date(2018, 1, 1)
    )
    tied_rows = [
        ("u1", rank, product) for rank, product in enumerate(sorted(products)[:5], 1)
    ]
    assert collect_sorted_rows(recommendations_df) == [*tied_rows, ("u2", 1, "p2")]
    assert scored_types and "string" not in scored_types
