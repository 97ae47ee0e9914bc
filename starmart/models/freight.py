"""Fit a freight pricing model for quoting freight and detecting anomalous charges."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p

from starmart.functions import alias_columns
from starmart.models import training
from starmart.models.training import DEFAULT_CUTOFF, RIDGE, soft_clip
from starmart.plans.places import (
    CUSTOMER_ZIP,
    SELLER_ZIP,
    with_distance,
    build_zip_positions,
)
from starmart.plans.star import Star
from starmart.scratch import materialize
from starmart.sources.staging import Staging

ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "freight_value"]
DIMENSION_COLUMNS = ["product_length_cm", "product_height_cm", "product_width_cm"]

# Freight charges are approximately linear up to this parcel weight and volume.
PARCEL_KG = 50
PARCEL_LITRES = 500


def freight_quotes(
    star: Star, staging: Staging, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual and predicted freight for each fact row purchased on or after the cutoff.

    Like a carrier's tariff, the model is a base charge plus rates for weight, volume, distance and
    price. It is fitted with Huber loss for robustness to outliers.
    """
    input_columns = [
        "date_actual",
        "price",
        "product_weight_g",
        *DIMENSION_COLUMNS,
        SELLER_ZIP,
        CUSTOMER_ZIP,
    ]
    sales = star.sales(*ITEM_COLUMNS, *input_columns, status=None)
    length, height, width = (col(column) / 10 for column in DIMENSION_COLUMNS)
    features = {
        "kg": soft_clip(col("product_weight_g") / 1000, PARCEL_KG),
        "litres": soft_clip(length * height * width, PARCEL_LITRES),
        "km": col("km"),
        "log_price": log1p(F.abs("price")),
    }
    shipments = with_distance(sales, build_zip_positions(staging["geolocation"]))
    dataset = materialize(
        shipments.select(*ITEM_COLUMNS, "date_actual", *alias_columns(features))
    )
    train_df, test_df = training.split_at_cutoff(dataset, "date_actual", cutoff)

    label = col("freight_value").cast("double")
    estimator = LinearRegression(loss="huber", regParam=RIDGE, tol=1e-9)
    model = training.fit(train_df.withColumn("label", label), list(features), estimator)
    predicted_freight = greatest("prediction", lit(0.0))
    predictions = training.predict(
        model, test_df, "predicted_freight", predicted_freight
    )
    return predictions.select(*ITEM_COLUMNS, "predicted_freight")
