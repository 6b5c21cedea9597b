"""Maintenance utilities for stored tables, run outside the jobs that write them."""

from pyspark.sql import SparkSession

from crewtally.sources.catalog import validate_name, get_write_version
from crewtally.sources.table import MissingTableError, Table


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at ``path``."""
    warehouse, _, name = path.rstrip("/").rpartition("/")
    table_args = (spark, warehouse or ".", name)
    if not (properties := Table(*table_args, partition_by="").properties()):
        raise MissingTableError(f"no table has been written at {path}")
    return Table(*table_args, properties["partition_by"])


def register_table(table: Table, name: str) -> None:
    """Register a table in the catalog as ``name``. Later writes keep the entry up to date."""
    table.replace(table.read([]), [], catalog_name=validate_name(name))


def list_superseded_paths(table: Table) -> list[str]:
    """List the version files and data folders that the table no longer references.

    Delete them only after in-flight reads have finished. Writes that may still be in progress are
    excluded.
    """
    folder, (version, properties) = table.folder, table.current()
    paths = [
        f"versions/{name}"
        for name in folder.names_in("versions")
        if int(name) < version
    ]
    for write_id, write_path in folder.partitions_in("data").items():
        if referenced := {
            value
            for piece_write_id, value in properties["pieces"]
            if piece_write_id == write_id
        }:
            partition_paths = folder.partitions_in(write_path)
            paths += [
                partition_paths[value] for value in partition_paths.keys() - referenced
            ]
        elif get_write_version(write_id) <= get_write_version(properties["write"]):
            paths.append(write_path)
    return [f"{folder.path}/{path}" for path in sorted(paths)]
