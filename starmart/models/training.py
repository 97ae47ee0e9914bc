"""Shared helpers for supervised models: time-based splitting, fitting and prediction."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, col, count, lit

from starmart.functions.dates import date_literal

DEFAULT_CUTOFF = date(2018, 7, 1)
# L2 regularization strength: enough to stabilize fits on collinear features, with negligible bias.
RIDGE = 0.001


def is_before(time_column: str, cutoff: date) -> Column:
    """Return whether a timestamp or date column falls before the cutoff date."""
    return col(time_column).cast("date") < date_literal(cutoff)


def split_at_cutoff(
    df: DataFrame, time_column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before the cutoff and test rows on or after it."""
    is_train = is_before(time_column, cutoff)
    return df.filter(is_train), df.filter(~is_train)


def fit(
    train_df: DataFrame, features: Sequence[str], estimator: Estimator
) -> PipelineModel | None:
    """Fit the estimator to ``label`` and numeric features, or return None if no feature has data.

    Missing values are imputed with the feature's mean, and all-null features are dropped.
    """
    non_null_counts = train_df.select(
        *(count(name).alias(name) for name in features)
    ).first()
    usable_columns = [name for name in features if non_null_counts[name]]
    if not usable_columns:
        return None
    imputed_columns = [f"{name}_filled" for name in usable_columns]
    stages = [
        Imputer(inputCols=usable_columns, outputCols=imputed_columns),
        VectorAssembler(inputCols=imputed_columns, outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(
    model: PipelineModel | None, df: DataFrame, output_column: str, expr: Column
) -> DataFrame:
    """Add a column computed from the model's output, or null if there is no model."""
    if model is None:
        return df.withColumn(output_column, lit(None).cast("double"))
    return model.transform(df).withColumn(output_column, expr)


def probability() -> Column:
    """Return a classifier's predicted probability of the positive class."""
    return vector_to_array(col("probability"))[1]


def soft_clip(value: Column, scale: float = 1) -> Column:
    """Apply an asinh transform that is near-linear well within ``scale`` and logarithmic beyond it.

    This keeps outliers such as data-entry errors from dominating a fit while preserving order.
    """
    return scale * asinh(value / scale)
