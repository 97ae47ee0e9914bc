import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starmart import scratch
from starmart.schemas import STAGING
from starmart.session import JOIN_SETTINGS, map_concurrently
from starmart.sources import catalog
from starmart.sources.layer import Layer, Layout
from starmart.sources.staging import ParquetExport
from tests.helpers import get_executed_plan, collect_sorted_rows, create_df

KEY_VALUE_SCHEMA = "key string, value int"


def test_readers_see_changes_only_after_publish(spark, tmp_path):
    writer = Layer(spark, str(tmp_path))
    snapshot_df = writer.publish_table(
        "a", create_df(spark, [("k", 1)], KEY_VALUE_SCHEMA)
    )
    writer.write("a", create_df(spark, [("k", 2)], KEY_VALUE_SCHEMA))
    writer.write("b", create_df(spark, [], KEY_VALUE_SCHEMA))
    assert list(Layer(spark, str(tmp_path))) == ["a"]
    assert collect_sorted_rows(Layer(spark, str(tmp_path))["a"]) == [("k", 1)]

    writer.publish()
    reader = Layer(spark, str(tmp_path))
    assert {name: collect_sorted_rows(df) for name, df in reader.items()} == {
        "a": [("k", 2)],
        "b": [],
    }
    assert collect_sorted_rows(snapshot_df) == [("k", 1)]
    assert collect_sorted_rows(Layer(spark, str(tmp_path), version=1)["a"]) == [
        ("k", 1)
    ]
    assert len(reader.unused_folders()) == 1


def test_concurrent_publish_conflict_rejects_second_writer(spark, tmp_path):
    first = Layer(spark, str(tmp_path))
    second = Layer(spark, str(tmp_path))
    first.notes["writer"], second.notes["writer"] = "first", "second"
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert Layer(spark, str(tmp_path)).notes == {"writer": "first"}


def test_layer_opens_latest_version(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    for version in range(1, 12):
        layer.publish()
        assert Layer(spark, str(tmp_path)).version == version


def test_append_rejects_schema_mismatch(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.reset(STAGING.values())
    assert (
        layer["sellers"].columns == STAGING["sellers"].columns
        and layer["sellers"].isEmpty()
    )
    with pytest.raises(ValueError, match="sellers has the columns"):
        layer.append("sellers", create_df(spark, [], KEY_VALUE_SCHEMA))


def test_upserts_and_deletes_read_as_single_scan_and_update_catalog(spark, tmp_path):
    rng = random.Random(5)
    layer = Layer(spark, f"{tmp_path}/a layer")
    expected = {}
    layer.database = "changed"
    for step in range(7):
        deleted_key, *upserted_keys = rng.sample([None, "", *"abcdefgh"], 4)
        upserts_df = create_df(
            spark, [(key, step) for key in upserted_keys], KEY_VALUE_SCHEMA
        )
        expected |= dict.fromkeys(upserted_keys, step)
        if step % 3:
            layer.upsert("pairs", upserts_df, ["key"])
        else:
            deletes_df = create_df(spark, [(deleted_key, 0)], KEY_VALUE_SCHEMA)
            layer.upsert(
                "pairs", upserts_df, ["key"], replaced=upserts_df.union(deletes_df)
            )
            expected.pop(deleted_key, None)
    layer.publish()

    reader = Layer(spark, layer.root)
    expected_rows = collect_sorted_rows(
        create_df(spark, expected.items(), KEY_VALUE_SCHEMA)
    )
    assert (
        collect_sorted_rows(reader["pairs"])
        == collect_sorted_rows(spark.table("changed.pairs"))
        == expected_rows
    )
    plan = get_executed_plan(reader["pairs"])
    assert plan.count("FileScan") == 1 and "Join" not in plan

    reader.reset([STAGING["sellers"]])
    assert collect_sorted_rows(catalog.list_tables(spark, "changed")) == [
        ("changed", "pairs")
    ]
    reader.publish()
    assert collect_sorted_rows(catalog.list_tables(spark, "changed")) == [
        ("changed", "sellers")
    ]


def test_compaction_restores_layout_after_appends(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    for value in reversed(range(3)):
        df = create_df(spark, [("a", value), ("b", value)], KEY_VALUE_SCHEMA)
        layer.append("pairs", df, Layout(partition_by=["key"], sorted_by=["value"]))
    layer.compact("pairs")

    assert collect_sorted_rows(layer["pairs"]) == [
        (key, value) for key in "ab" for value in range(3)
    ]
    [file] = (path for path in layer["pairs"].inputFiles() if "key=a" in path)
    assert pq.ParquetFile(urlparse(file).path).read()["value"].to_pylist() == [0, 1, 2]


def test_opening_tables_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    Layer(session, str(tmp_path))
    ParquetExport(session, str(tmp_path))
    assert not any(session.conf.get(key, None) for key in JOIN_SETTINGS)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(**settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=settings)

    assert (
        scratch.get_scratch_root(
            mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:/a/"})
        )
        == "hdfs:/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_cluster_session())


def test_materialize_writes_under_scratch_root(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert all(scratch_root in path for path in materialized_df.inputFiles())


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    earlier_df = scratch.materialize(spark.range(3))
    with scratch.discarding_intermediates():
        [job_df] = map_concurrently(spark, scratch.materialize, [earlier_df])
        files = [Path(urlparse(path).path) for path in job_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    later_df = scratch.materialize(earlier_df)
    assert not any(path.exists() for path in files)
    assert earlier_df.count() == later_df.count() == 3
