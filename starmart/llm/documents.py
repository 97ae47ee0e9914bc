"""Document keys that tolerate null or duplicate ids, and helpers to join results on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, xxhash64

# ``position`` is the id, with nulls last. ``variant`` is a text hash that deterministically orders
# different texts with the same id. Rows that match on both are the same document.
KEY = ("position", "variant")
KEY_SCHEMA = "position bigint, variant bigint"

_MAX_POSITION = 2**63 - 1


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Derive the ``KEY`` columns from ``doc_id`` and ``text``."""
    position = coalesce(col("doc_id").cast("bigint"), lit(_MAX_POSITION))
    return [position.alias("position"), xxhash64(text_bytes()).alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``KEY`` and its ``text`` as bytes."""
    return docs.select(*key_columns(), text_bytes().alias("text"))


def join_on_key(df: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per ``KEY``, handling hot keys as ``joins.lookup_join`` does."""
    return df.join(
        results.withColumn("variant", greatest("variant", "variant")), [*KEY], how
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and left join ``results`` on ``KEY``."""
    wrapped = docs.select(*key_columns(), struct("*").alias("row"))
    return join_on_key(wrapped, results, "left")
