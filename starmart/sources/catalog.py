"""Manage views in the Spark catalog so that SQL clients and BI tools can query stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def replace_views(
    spark: SparkSession, database: str, location: str, queries: Mapping[str, str]
) -> None:
    """Create or replace these views in ``database`` and drop the rest. No files are deleted."""
    quoted_db = _quote_identifier(database)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION '{escaped_location}'"
    )
    for view in spark.sql(f"SHOW VIEWS IN {quoted_db}").collect():
        if not view.isTemporary and view.viewName not in queries:
            spark.sql(f"DROP VIEW {quoted_db}.{_quote_identifier(view.viewName)}")
    for name, query in queries.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_db}.{_quote_identifier(name)} AS {query}"
        )


def build_parquet_query(
    columns: Mapping[str, str], base_path: str, paths: Sequence[str]
) -> str:
    """Build SQL that selects ``columns`` from the Parquet ``paths`` under ``base_path``.

    With no paths, the query returns an empty result with the declared column types.
    """
    if not paths:
        typed_nulls = (
            f"CAST(NULL AS {data_type}) AS {_quote_identifier(name)}"
            for name, data_type in columns.items()
        )
        return f"SELECT {', '.join(typed_nulls)} WHERE false"
    path_glob = f"{base_path}/{{{','.join(paths)}}}"
    return f"SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{_quote_identifier(path_glob)}"


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return ``table_schema`` and ``table_name`` for each table and view, sorted by name."""
    return (
        spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}")
        .filter(~col("isTemporary"))
        .select(
            col("namespace").alias("table_schema"), col("tableName").alias("table_name")
        )
        .orderBy("table_name")
    )


def read_database_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read every table and view in ``database`` through the catalog, keyed by name."""
    names = (row.table_name for row in list_tables(spark, database).collect())
    return {
        name: spark.table(f"{_quote_identifier(database)}.{_quote_identifier(name)}")
        for name in names
    }


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
