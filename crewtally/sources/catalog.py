"""Publish stored tables in the Spark catalog so that other jobs can query them at any time.

The published name is a view. Each table version is registered as a separate external table. Once
registration is complete, a single update to the view definition switches all readers to it. Recent
versions stay registered for in-flight queries that have already resolved the view.
"""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

#: The partition column above a table's own partitions, and the folder value for a null partition.
WRITE = "write_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: How many past version numbers stay registered. Each write to a published table uses two.
KEPT_VERSIONS = 32


def publish_version(spark: SparkSession, version: Mapping[str, Any], path: str) -> None:
    """Publish a version's data, description and labels under its ``catalog_name``."""
    name = version["catalog_name"]
    schema = StructType.fromJson(version["schema"]).toNullable()
    table = f"{name}_{version['write']}"
    partition_by = version["partition_by"]
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}, {WRITE} string) USING parquet "
        f"PARTITIONED BY ({WRITE}, {partition_by}) LOCATION {_quote_sql_string(path)}"
    )
    partition_specs = [
        f"PARTITION ({WRITE} = {_quote_sql_string(write_id)}, {partition_by} = {_quote_sql_string(value)})"
        for write_id, value in version["pieces"]
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")

    properties = {
        **version.get("labels", {}),
        "comment": version.get("description", ""),
    }
    properties_sql = ", ".join(
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in properties.items()
    )
    query = f"SELECT {', '.join(schema.names)} FROM {table}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({properties_sql})")
        # Unlike CREATE OR REPLACE, ALTER VIEW keeps the view available throughout the update.
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        comment = _quote_sql_string(properties["comment"])
        spark.sql(
            f"CREATE VIEW {name} COMMENT {comment} TBLPROPERTIES ({properties_sql}) AS {query}"
        )
    _unregister_old_versions(
        spark, name, below=get_write_version(version["write"]) - KEPT_VERSIONS
    )


def is_published(spark: SparkSession, version: Mapping[str, Any]) -> bool:
    """Return whether the ``catalog_name`` view points to this version."""
    if not spark.catalog.tableExists(name := version["catalog_name"]):
        return False
    return version["write"] in spark.sql(f"SHOW CREATE TABLE {name}").first()[0]


def get_write_version(write: str) -> int:
    """Parse the version number that a write originally targeted from its write ID."""
    return int(write[1:].partition("_")[0])


def validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name such as bonus.daily")
    return name


def _unregister_old_versions(spark: SparkSession, name: str, below: int) -> None:
    """Drop the external tables for versions older than ``below``, keeping their data files."""
    database, _, view = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    for row in spark.sql(f"SHOW TABLES IN {database} LIKE '{view}_v*'").collect():
        match = re.fullmatch(rf"{view.lower()}_(v\d+_[0-9a-f]{{8}})", row.tableName)
        if match and get_write_version(match[1]) < below:
            spark.sql(f"DROP TABLE {database}.{row.tableName}")


def _quote_sql_string(text: str) -> str:
    if text == NULL_PARTITION:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
