"""Schema-validated access to the input tables, in a folder or in a catalog."""

from abc import ABC, abstractmethod
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.functions.dates import timestamp_ntz_lit
from crewtally.sources.schemas import SCHEMAS, check_schema, get_schema_ddl


def _make_table_property(name: str) -> property:
    return property(lambda sources: sources.read(name), doc=f"The ``{name}`` table.")


class Sources(ABC):
    """The input tables of one run.

    Each table is opened and validated on first access, and its files are listed at that point, so
    every step of a run sees the same snapshot. Create a new instance to pick up later loads.
    """

    services = _make_table_property("services")
    shifts = _make_table_property("shifts")
    telemetry = _make_table_property("telemetry")
    employees = _make_table_property("employees")
    branch_plan = _make_table_property("branch_plan")
    excluded_workers = _make_table_property("excluded_workers")
    tool_losses = _make_table_property("tool_losses")
    submissions = _make_table_property("submissions")
    conduct_reviews = _make_table_property("conduct_reviews")
    ticket_feed = _make_table_property("ticket_feed")
    gateway_replies = _make_table_property("gateway_replies")

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def in_folder(spark: SparkSession, folder: str) -> "Sources":
        """Create sources backed by ``<folder>/<name>.parquet`` files or folders."""
        return _FolderSources(spark, str(folder).rstrip("/"))

    @staticmethod
    def in_catalog(spark: SparkSession, database: str) -> "Sources":
        """Create sources backed by ``<database>.<name>`` catalog tables."""
        return _CatalogSources(spark, database)

    def before_load(self, cutoff: datetime) -> "Sources":
        """Return a point-in-time view that excludes tickets loaded at or after ``cutoff``."""
        return _AsOfSources(self, cutoff, services="loaded_at")

    def known_by(self, as_of_date: date) -> "Sources":
        """Return a view without ticket loads, shifts, trips or tool losses after ``as_of_date``."""
        time_columns = {
            "shifts": "shift_date",
            "telemetry": "started_at",
            "tool_losses": "loss_date",
        }
        return _AsOfSources(
            self, as_of_date + timedelta(days=1), services="loaded_at", **time_columns
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns. Raises ``SchemaError`` if one is missing or mistyped."""
        if name not in self._opened:
            self._opened[name] = self.read_latest(name)
        return self._opened[name]

    @abstractmethod
    def read_latest(self, name: str) -> DataFrame:
        """Like :meth:`read`, but reopen the table so that long-running jobs see new loads."""

    @abstractmethod
    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Stream a table's existing and future rows, passing ``options`` to the reader."""


class _FolderSources(Sources):
    def read_latest(self, name: str) -> DataFrame:
        path = f"{self.location}/{name}.parquet"
        # Validate first: an explicit schema reads a missing column as null, causing incorrect pay.
        check_schema(name, self.spark.read.parquet(path))
        return self.spark.read.schema(get_schema_ddl(name)).parquet(path)

    def stream(self, name: str, **options: str | int) -> DataFrame:
        reader = self.spark.readStream.schema(self.read(name).schema).options(**options)
        # A literal path must be a folder, whereas a glob also matches a single file.
        return reader.parquet(f"{self.location}/{{{name}}}.parquet")


class _CatalogSources(Sources):
    def read_latest(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.location}.{name}")
        check_schema(name, df)
        return df.select(*SCHEMAS[name])

    def stream(self, name: str, **options: str | int) -> DataFrame:
        df = self.spark.readStream.options(**options).table(f"{self.location}.{name}")
        check_schema(name, df)
        return df.select(*SCHEMAS[name])


class _AsOfSources(Sources):
    def __init__(self, latest: Sources, cutoff: date | datetime, **time_columns: str):
        super().__init__(latest.spark, latest.location)
        self._latest = latest
        self._moment = cutoff
        self._times = time_columns

    def read_latest(self, name: str) -> DataFrame:
        return self._loaded(name, self._latest.read(name))

    def stream(self, name: str, **options: str | int) -> DataFrame:
        return self._loaded(name, self._latest.stream(name, **options))

    def _loaded(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self._times:
            return df
        return df.filter(F.col(self._times[name]) < timestamp_ntz_lit(self._moment))
