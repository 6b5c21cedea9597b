"""Partitioned Parquet output tables with support for retry-safe writes."""

import json
import secrets
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewtally.skewsafe.joins import lookup_join
from crewtally.sources import catalog
from crewtally.sources.catalog import get_write_version
from crewtally.sources.files import HadoopFolder
from crewtally.sources.scratch import materialize

#: Number of uncompacted pieces at which the next append compacts them. No row is compacted twice.
MAX_LOOSE_PIECES = 512

#: One partition of one write: the write ID and the partition value as a string.
Piece = list[str]


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that has no committed writes."""


class StagedWrite(NamedTuple):
    """A completed but uncommitted write: its version and the table properties before and after."""

    version: int
    before: dict[str, Any]
    after: dict[str, Any]


class Table:
    """An output table at ``<warehouse>/<name>``, partitioned by date, fortnight or a short code.

    Each write goes to a new folder of partitioned Parquet under ``data/``. It is committed by a
    single new manifest under ``versions/``, which lists the partitions of each write that make up
    the table. Commits are therefore atomic, and in-flight reads keep a consistent snapshot.
    Concurrent writers are not supported.

    A table with the ``catalog_name`` property can also be queried by that name. Updating the
    catalog entry is then the commit point, so path and catalog reads always agree.

    Rows are rebalanced by partition column on write. Set ``arranged`` to skip this shuffle when the
    input is already distributed with only a few table partitions per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        name: str,
        partition_by: str,
        arranged: bool = False,
    ):
        self.spark = spark
        self.arranged = arranged
        self.partition_by = partition_by
        self.folder = HadoopFolder(spark, f"{warehouse}/{name}")
        self._data_path = f"{self.folder.path}/data"

    def current(self) -> tuple[int, dict[str, Any]]:
        """Return the latest manifest version and the committed table properties."""
        if (name := self.folder.last_name_in("versions")) is None:
            return 0, {}
        manifest = json.loads(self.folder.read_text(f"versions/{name}"))
        pending = manifest.pop("pending", None)
        return int(name), (
            pending
            if pending and catalog.is_published(self.spark, pending)
            else manifest
        )

    def properties(self) -> dict[str, Any]:
        """Return the table properties, which are empty until the first commit."""
        return self.current()[1]

    def exists(self) -> bool:
        return bool(self.properties())

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions, without listing any other files."""
        if not (properties := self.properties()):
            raise MissingTableError(f"no table has been written at {self.folder.path}")
        selected = (
            None if partitions is None else _get_partition_folder_names(partitions)
        )
        pieces = [
            piece
            for piece in properties["pieces"]
            if selected is None or piece[1] in selected
        ]
        return self._read(pieces, StructType.fromJson(properties["schema"]))

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions as strings."""
        return {value for _, value in self.properties().get("pieces", ())}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partition values in ``rows`` as strings, at most one per partition folder."""
        values_df = rows.select(self.partition_by).distinct()
        return _get_partition_folder_names(
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        )

    def replace(
        self, rows: DataFrame, partitions: Iterable | None = None, **properties: Any
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        A target partition with no new rows becomes empty. ``rows`` may be derived from the table
        itself. Keyword arguments are saved as table properties in the same commit.
        """
        if partitions is None:
            self.publish(self.prepare(rows, **properties))
            return
        replaced = _get_partition_folder_names(partitions)
        staged = self.prepare(
            rows, lambda piece: piece[1] not in replaced, **properties
        )
        written = {
            value
            for write_id, value in staged.after["pieces"]
            if write_id == staged.after["write"]
        }
        if not written <= replaced:
            raise ValueError(
                f"rows lie outside the given partitions: {written - replaced}"
            )
        self.publish(staged)

    def prepare(
        self,
        rows: DataFrame,
        should_retain: Callable[[Piece], bool] = lambda piece: False,
        **properties: Any,
    ) -> StagedWrite:
        """Stage a version containing ``rows`` and the existing pieces matching ``should_retain``."""
        version, before = self.current()
        write_id = f"v{version + 1}_{secrets.token_hex(4)}"
        pieces = list(filter(should_retain, before.get("pieces", ())))
        pieces += [
            [write_id, value]
            for value in self._write(rows, f"data/{catalog.WRITE}={write_id}")
        ]
        layout = {"schema": rows.schema.jsonValue(), "partition_by": self.partition_by}
        after = before | properties | layout | {"write": write_id, "pieces": pieces}
        return StagedWrite(version + 1, before, after)

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write. Fails if the table has changed since staging began."""
        version = staged.version
        if staged.after.get("catalog_name"):
            self._record(version, staged.before | {"pending": staged.after})
            catalog.publish_version(self.spark, staged.after, self._data_path)
            version += 1
        self._record(version, staged.after)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        touches: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        **properties: Any,
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``combine(their existing rows, rows)``.

        If new rows can supersede rows in other partitions, pass ``touches(all existing rows,
        rows)`` to select those rows so that their partitions are rewritten too.
        """
        if not self.exists():
            self.replace(combine(rows.limit(0), rows), **properties)
            return
        rows = materialize(rows)
        partitions = self.partitions_of(rows)
        if partitions and touches:
            partitions |= self.partitions_of(touches(self.read(), rows))
        if partitions:
            self.replace(combine(self.read(partitions), rows), partitions, **properties)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same partition value and ``key``."""
        key = [self.partition_by, *key]
        self.merge(
            rows,
            lambda existing, new: lookup_join(existing, new, key, "anti").unionByName(
                new
            ),
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a write with this or a later ``batch_id`` property has been committed.

        Non-idempotent writes, such as incrementing counts, need this check to skip replays.
        """
        return self.properties().get("batch_id", -1) >= batch_id

    def append(self, rows: DataFrame) -> None:
        version, properties = self.current()
        uncompacted = [
            p
            for p in properties.get("pieces", ())
            if get_write_version(p[0]) > properties.get("packed", 0)
        ]
        if len(uncompacted) < MAX_LOOSE_PIECES:
            self.publish(self.prepare(rows, lambda piece: True))
        else:
            rows = rows.unionByName(self._read(uncompacted, rows.schema))
            self.publish(
                self.prepare(
                    rows, lambda piece: piece not in uncompacted, packed=version + 1
                )
            )

    def append_unseen(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose ``key`` is not in the table yet, making the write idempotent."""
        self.append(self.unseen(rows, key))

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return self.mark_unseen(rows, key).filter("unseen").drop("unseen")

    def mark_unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add an ``unseen`` column that is true when a row's ``key`` is not in the table yet.

        The key must be unique in the table and determine the partition.
        """
        if not self.exists():
            return rows.selectExpr("*", "true AS unseen")
        rows = materialize(rows)
        existing_keys = self.read(self.partitions_of(rows)).selectExpr(
            *key, "false AS unseen"
        )
        return lookup_join(rows, existing_keys, key).fillna({"unseen": True})

    def _read(self, pieces: list[Piece], schema: StructType) -> DataFrame:
        folders = (
            f"{catalog.WRITE}={write_id}/{self.partition_by}={value}"
            for write_id, value in pieces
        )
        reader = self.spark.read.schema(schema).option("basePath", self._data_path)
        df = reader.parquet(*(f"{self._data_path}/{folder}" for folder in folders))
        return df.selectExpr(*schema.names)

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        """Write ``rows`` to a new folder and return the partition values written."""
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        writer = (
            rows if self.arranged else rows.hint("rebalance", self.partition_by)
        ).write
        writer.option("compression", "zstd")
        writer.parquet(f"{self.folder.path}/{folder}", partitionBy=self.partition_by)
        return sorted(self.folder.partitions_in(folder))

    def _record(self, version: int, properties: dict[str, Any]) -> None:
        manifest_json = json.dumps(properties, ensure_ascii=False)
        self.folder.write_text(
            f"versions/{version:012}", manifest_json, overwrite=False
        )


def _get_partition_folder_names(partitions: Iterable) -> set[str]:
    return {
        catalog.NULL_PARTITION if value is None else str(value) for value in partitions
    }
