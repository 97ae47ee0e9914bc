import os
from pathlib import Path

import pytest

from starmart.session import build_session
from tests import exports
from tests.helpers import settings

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    # DST skipped midnight in this zone in the years the data covers. Results must not be affected.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    "spark.driver.memory": "6g",
    # The tables are small, so planning, compilation and opening files dominate the runtime.
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    return build_session(SESSION_SETTINGS | catalog_settings)


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and broadcast joins to get the query plans of large tables."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export(data_dir):
    """Return the path to a typical set of marketplace exports."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_export(export, tmp_path_factory):
    """Copy the exports, injecting edge-case values, duplicate rows and skewed keys."""
    return exports.transform_exports(
        export, tmp_path_factory.mktemp("rough"), exports.roughened
    )


@pytest.fixture(scope="session")
def empty_export(export, tmp_path_factory):
    return exports.transform_exports(
        export, tmp_path_factory.mktemp("empty"), lambda name, rows: []
    )
