from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from crewtally import Sources
from crewtally.sources.digests import find_changed_dates, compute_daily_digests
from crewtally.sources.schemas import SCHEMAS, SchemaError
from crewtally.sources.scratch import new_scratch_path, get_shared_folder
from tests.samples import at, aug, shift, trip


@pytest.fixture
def telemetry(table):
    return table("telemetry", trip(at(1, "10:00"), 50.0))


def test_extra_columns_are_dropped(spark, telemetry, tmp_path):
    telemetry.selectExpr("1 AS extra", "*").write.parquet(
        str(tmp_path / "telemetry.parquet")
    )
    assert Sources.in_folder(spark, tmp_path).telemetry.dtypes == [
        *SCHEMAS["telemetry"].items()
    ]


def test_schema_mismatch_fails_batch_and_streaming_reads(spark, telemetry, tmp_path):
    invalid_df = telemetry.selectExpr("string(worker_id) AS worker_id", "started_at")
    invalid_df.write.parquet(str(tmp_path / "telemetry.parquet"))
    sources = Sources.in_folder(spark, tmp_path)
    for read in (sources.read, sources.stream):
        with pytest.raises(
            SchemaError, match="worker_id is string.*max_speed_kmh is missing"
        ):
            read("telemetry")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Sources.in_folder(spark, tmp_path).read("shifts")


def test_reads_tables_from_catalog(spark, telemetry):
    spark.sql("CREATE DATABASE field")
    telemetry.write.saveAsTable("field.telemetry")
    sources = Sources.in_catalog(spark, "field")
    assert sources.telemetry.collect() == telemetry.collect()
    assert sources.stream("telemetry").isStreaming


def test_digests_detect_changes_and_ignore_row_order(table):
    def compute_digests(*rows):
        return compute_daily_digests(
            shifts=(table("shifts", *rows), F.col("shift_date"))
        )["shifts"]

    unchanged = [shift(1), shift(1, worker_id=None)]
    before = compute_digests(
        *unchanged,
        shift(2),
        shift(3),
        shift(3),
        shift(4, start_s=None, end_s=0),
        shift(5),
    )
    after = compute_digests(
        *reversed(unchanged),
        *[shift(2)] * 3,
        *[shift(3, branch="South")] * 2,
        shift(4, start_s=0, end_s=None),
        shift(6),
        shift(shift_date=None),
    )
    assert find_changed_dates(before, after) == {aug(day) for day in range(2, 7)}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def make_fake_cluster_session(conf):
    """Return a stub cluster session with only the attributes that get_shared_folder uses."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///a"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
