"""Storage layers: sets of Parquet tables whose changes are committed atomically.

Plain Parquet has no transactions, so every write goes to a new folder, and a versioned JSON
manifest lists the paths of each table. Changes are published only by creating the next manifest.
A job that is interrupted or fails validation leaves uncommitted folders that readers never see.

Upserts are copy-on-write: they rewrite the affected files, so a read is always a single plain scan.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    shiftright,
    struct,
    substring_index,
)

from starmart.schemas import Table
from starmart.scratch import (
    COMPACT_PARQUET_OPTIONS,
    discarding_intermediates,
    materialize,
    new_scratch_path,
)
from starmart.sources import catalog
from starmart.sources.files import Folder

# Identifies each write's folder. Spark treats it as a partition column, which is never selected.
_WRITE_ID = "write_id"
# Replaced rows are tracked in a deletion bitmap of 64-bit words, broadcast up to this many words.
BROADCAST_WORDS = 1_000_000


class MissingTable(KeyError):
    """Raised when a required table doesn't exist in a layer."""


class Layout(NamedTuple):
    """A table's partition columns, and the columns by which writers sort its files."""

    partition_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()


DEFAULT_LAYOUT = Layout()


@dataclass
class ManifestEntry:
    """A table's manifest metadata. ``paths`` are folders or files relative to the table folder."""

    columns: dict[str, str]
    layout: Layout = DEFAULT_LAYOUT
    paths: list[str] = field(default_factory=list)


class Layer(Mapping[str, DataFrame]):
    """The latest published tables under ``root``, plus this instance's pending changes.

    Changes are invisible to other readers until ``publish``. ``notes`` is a small metadata dict
    published together with the tables. If ``database`` is set, every publish also refreshes that
    database's views of the tables. Pass an earlier ``version`` to read a previous snapshot.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, ManifestEntry] = {}
        self.notes: dict = {}
        self.database: str | None = None
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self.version = version or self._latest_version()
        if self.version:
            manifest = json.loads(
                self._manifests.read_text(_manifest_name(self.version))
            )
            self.notes = manifest["notes"]
            self.database = manifest["database"]
            for name, table in manifest["tables"].items():
                layout = Layout(*table["layout"])
                self.tables[name] = ManifestEntry(
                    table["columns"], layout, table["paths"]
                )

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.tables))

    def __len__(self) -> int:
        return len(self.tables)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTable(f"{self.root} has no table {name}")
        return self._read(name, self.tables[name].paths)

    def reset(self, table_defs: Iterable[Table] = ()) -> None:
        """Drop all tables and notes, then create an empty table for each definition."""
        self.notes, self.tables = {}, {}
        self.declare(table_defs)

    def declare(self, table_defs: Iterable[Table]) -> None:
        """Create an empty table for each definition, unless it already exists."""
        for table in table_defs:
            columns = {column.name: column.type for column in table.fields}
            self.tables.setdefault(table.name, ManifestEntry(columns))

    def write(self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Create or overwrite a table."""
        self.tables[name] = ManifestEntry(
            dict(df.dtypes), layout, self._store(name, df, layout)
        )

    def append(
        self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Append rows and return them as stored. ``layout`` applies only to a new table."""
        table = self.tables.setdefault(name, ManifestEntry(dict(df.dtypes), layout))
        if dict(df.dtypes) != table.columns:
            raise ValueError(
                f"{name} has the columns {table.columns}, not {dict(df.dtypes)}"
            )
        paths = self._store(name, df, table.layout)
        table.paths += paths
        return self._read(name, paths)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        replaced: DataFrame | None = None,
        partition_filter: Column | None = None,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> DataFrame:
        """Upsert rows by key and return them as stored.

        If ``replaced`` is given, existing rows matching its keys are deleted instead, whether or
        not ``df`` has replacements. Key comparison is null-safe. ``partition_filter`` prunes the
        partitions scanned for matches, and must hold for every row to be deleted.
        """
        existing_paths = list(self.tables[name].paths) if name in self else []
        appended_df = self.append(name, df, layout)
        if existing_paths:
            keys_df = (appended_df if replaced is None else replaced).select(
                struct(*key_columns).alias("_key")
            )
            target_df = self._read(name, existing_paths).filter(
                lit(True) if partition_filter is None else partition_filter
            )
            self._rewrite_without(
                name, target_df, struct(*key_columns) == col("_key"), keys_df
            )
        return appended_df

    def compact(self, name: str) -> None:
        """Compact a table's small files, preserving its partitioning and sort order."""
        layout = self.tables[name].layout
        self.write(name, _apply_layout(self[name], layout), layout)

    def publish(self) -> None:
        """Commit all pending changes atomically.

        Raises ``FileExistsError``, and publishes nothing, if another job has published since this
        layer was opened.
        """
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = {"tables": tables, "notes": self.notes, "database": self.database}
        self._manifests.create_text(
            _manifest_name(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version += 1
        if self.database:
            views = {name: self._view(name) for name in self.tables}
            catalog.replace_views(
                self.spark, self.database, f"{self.root}/_catalog", views
            )

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table, publish the layer and return the stored table."""
        self.write(name, df)
        self.publish()
        return self[name]

    def unused_folders(self) -> list[str]:
        """List folders left by old versions or uncommitted writes, for a retention job to delete."""
        data_folder = Folder(self.spark, f"{self.root}/data")
        stored = {
            (name, write_folder)
            for name in data_folder.names()
            for write_folder in (data_folder / name).names()
        }
        referenced = {
            (name, path.split("/")[0])
            for name in self
            for path in self.tables[name].paths
        }
        return [
            f"{data_folder.path}/{name}/{write_folder}"
            for name, write_folder in sorted(stored - referenced)
        ]

    def _latest_version(self) -> int:
        """Find the latest manifest version by exponential search.

        Streaming creates too many manifests to list. Versions are contiguous, so a few existence
        checks are enough.
        """
        latest, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _folder(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def _entries(self, name: str, folders: Iterable[str]) -> list[str]:
        table_folder = Folder(self.spark, self._folder(name))
        return [
            f"{folder}/{entry}"
            for folder in folders
            for entry in (table_folder / folder).names()
        ]

    def _store(self, name: str, df: DataFrame, layout: Layout) -> list[str]:
        """Write ``df`` under a new write ID and return the relative paths of its leaf folders."""
        paths = [f"{_WRITE_ID}=w{uuid.uuid4().hex}"]
        writer = df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *layout.partition_by
        )
        writer.parquet(f"{self._folder(name)}/{paths[0]}")
        for _ in layout.partition_by:
            paths = self._entries(name, paths)
        return paths

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        columns = self.tables[name].columns
        folder = self._folder(name)
        if not paths:
            null_columns = (
                lit(None).cast(dtype).alias(column) for column, dtype in columns.items()
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        # Data under a path is immutable, so reuse the DataFrame to avoid listing files again.
        if tuple(paths) not in self._opened:
            schema = ", ".join(
                f"`{column}` {dtype}" for column, dtype in columns.items()
            )
            reader = self.spark.read.schema(schema).option("basePath", folder)
            df = reader.parquet(*(f"{folder}/{path}" for path in paths))
            self._opened[tuple(paths)] = df.select(*columns)
        return self._opened[tuple(paths)]

    @discarding_intermediates()
    def _rewrite_without(
        self,
        name: str,
        target_df: DataFrame,
        join_condition: Column,
        keys_df: DataFrame,
    ) -> None:
        """Delete the rows of ``target_df`` that match ``keys_df`` by rewriting the affected files.

        Matching shuffles only keys and row positions. Retained rows are copied from file to file.
        """
        table = self.tables[name]
        matched_df = _with_row_position(target_df).join(
            keys_df, join_condition, "left_semi"
        )
        bitmap_df = materialize(
            matched_df.groupBy("_file", "_word").agg(bit_or("_bit").alias("_gone"))
        )
        words_per_file = dict(bitmap_df.groupBy("_file").count().collect())
        if not words_per_file:
            return
        affected_files = {f"{_WRITE_ID}={unquote(file)}" for file in words_per_file}
        file_index_expr = posexplode(lit(list(words_per_file))).alias(
            "_file_number", "_file"
        )
        file_index_df = broadcast(
            self.spark.range(1, numPartitions=1).select(file_index_expr)
        )
        delete_masks_df = bitmap_df.join(file_index_df, "_file").drop("_file")
        if sum(words_per_file.values()) <= BROADCAST_WORDS:
            delete_masks_df = broadcast(delete_masks_df)
        existing_df = _with_row_position(self._read(name, sorted(affected_files))).join(
            file_index_df, "_file"
        )
        is_retained = isnull("_gone") | (col("_gone").bitwiseAND(col("_bit")) == 0)
        joined_df = existing_df.join(delete_masks_df, ["_file_number", "_word"], "left")
        retained_df = joined_df.filter(is_retained).select(*table.columns)
        rewritten_paths = self._store(
            name, _sort_within_partitions(retained_df, table.layout), table.layout
        )
        affected_folders = {
            posixpath.dirname(file) for file in affected_files
        }.intersection(table.paths)
        candidate_paths = [
            *table.paths,
            *self._entries(name, sorted(affected_folders)),
            *rewritten_paths,
        ]
        table.paths = [
            path
            for path in candidate_paths
            if path not in affected_folders and path not in affected_files
        ]

    def _view(self, name: str) -> str:
        """Build the SQL for a table's view, excluding partition columns."""
        table = self.tables[name]
        partition_columns = table.layout.partition_by
        view_columns = {
            column: dtype
            for column, dtype in table.columns.items()
            if column not in partition_columns
        }
        return catalog.build_parquet_query(
            view_columns, self._folder(name), table.paths
        )


def _with_row_position(df: DataFrame) -> DataFrame:
    """Add each row's source ``_file``, bitmap word index (``_word``) and bitmask (``_bit``)."""
    return df.withColumns(
        {
            "_file": substring_index("_metadata.file_path", f"{_WRITE_ID}=", -1),
            "_word": shiftright("_metadata.row_index", 6),
            "_bit": expr("shiftleft(1L, int(_metadata.row_index & 63))"),
        }
    )


def _apply_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance by the partition columns into evenly sized tasks, and sort each by the layout."""
    return _sort_within_partitions(df.hint("rebalance", *layout.partition_by), layout)


def _sort_within_partitions(df: DataFrame, layout: Layout) -> DataFrame:
    sort_columns = [*layout.partition_by, *layout.sorted_by]
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def open_output_layer(spark: SparkSession, root: str | None = None) -> Layer:
    """Open the layer at ``root``, defaulting to a new one in the shared scratch folder."""
    return Layer(spark, root or new_scratch_path(spark, "layer"))
