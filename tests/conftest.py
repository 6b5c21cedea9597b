import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from crewtally import build_session
from crewtally.queries.index import QUERIES
from crewtally.sources.schemas import get_schema_ddl
from tests import samples
from tests.comparison import assert_same_rows
from tests.dense import write_dense_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "crewtally-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a DST time zone far from the data's: results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Small memory pages and minimal JIT optimization speed up tests on tiny inputs.
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Build an input DataFrame from dicts, filling omitted columns with nulls."""
    return lambda name, *rows: spark.createDataFrame(
        samples.make_arrow_table(name, rows), get_schema_ddl(name)
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables with many extra nulls, duplicates and conflicts."""
    output_dir = tmp_path_factory.mktemp("rough")
    samples.copy_with_edge_cases(data_dir / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def dense_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with frequent ties and key collisions."""
    return write_dense_tables(tmp_path_factory.mktemp("dense"))


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def expect(spark, tmp_path) -> Callable[..., None]:
    """Assert that a registered query returns exactly the expected rows for the given tables."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        input_dir = samples.write_tables(tmp_path / query_name, **tables)
        assert_same_rows(QUERIES[query_name](spark, input_dir).collect(), expected)

    return assert_query_result
