"""The nine string-typed staging tables, and the Parquet exports that can be read in their place."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import (
    LANDED_FILES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    PRODUCT_UPDATES_SCHEMA,
    STAGING,
)
from starmart.session import configure_session

# Staging tables by name: a published ``Layer``, a ``ParquetExport`` or a plain dictionary.
Staging = Mapping[str, DataFrame]


class ParquetExport(Staging):
    """A folder with one ``raw_<table>.parquet`` per staging table. Tables are read lazily.

    The folder may also contain the two change logs and a table of landed CSV files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __iter__(self) -> Iterator[str]:
        return iter(STAGING)

    def __len__(self) -> int:
        return len(STAGING)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(f"raw_{name}", STAGING[name].schema)

    def order_updates(self) -> DataFrame:
        """Read the order change log."""
        return self._read("order_updates", ORDER_UPDATES_SCHEMA)

    def product_updates(self) -> DataFrame:
        """Read the product change log."""
        return self._read("product_updates", PRODUCT_UPDATES_SCHEMA)

    def landed_files(self) -> DataFrame:
        """Read the unparsed CSV files, one per row."""
        return self._read("csv_files", LANDED_FILES_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")


def tuned_export(spark: SparkSession, folder: str) -> ParquetExport:
    """Configure the session passed to an entry point and open the exports in ``folder``."""
    return ParquetExport(configure_session(spark), folder)
