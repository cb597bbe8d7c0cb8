"""Register a lake's tables in the Spark catalog under names that are stable across versions."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from remitlake.folders import HadoopFileSystem
from remitlake.session import get_setting

# Comma-separated "<database>=<lake>" pairs. An unlisted lake's database name is derived from a hash of its path.
DATABASES_SETTING = "spark.remitlake.databases"


def get_qualified_name(spark: SparkSession, lake: str, name: str) -> str:
    """Return the database-qualified name of a table or view in a lake."""
    path = HadoopFileSystem(spark, lake).absolute(lake)
    for pair in filter(None, (get_setting(spark, DATABASES_SETTING) or "").split(",")):
        database, _, folder = pair.partition("=")
        if HadoopFileSystem(spark, folder).absolute(folder) == path:
            return f"{database}.{name}"
    return f"lake_{hashlib.sha256(path.encode()).hexdigest()[:12]}.{name}"


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    ddl: str,
    partition_col: str | None = None,
) -> None:
    """Register ``name`` as an external table at ``location``, with an optional integer ``partition_col``.

    ``ddl`` is the table definition, starting at the column list.
    """
    _drop_unless_at_location(spark, name, location)
    partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {ddl} {partition_clause} LOCATION :location",
        args={"location": location},
    )
    if partition_col:
        registered = {
            row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        discovered = {
            f"{partition_col}={value}"
            for value in HadoopFileSystem(spark, location).numbers(
                location, partition_col
            )
        }
        if partition_specs := " ".join(
            f"PARTITION ({partition})" for partition in discovered - registered
        ):
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
    spark.catalog.refreshTable(name)


def create_union_view(
    spark: SparkSession, name: str, columns: Sequence[str], *relations: str
) -> None:
    """Create or replace a UNION ALL view over ``relations``, each a table with an optional WHERE clause."""
    query = " UNION ALL ".join(
        f"SELECT {', '.join(columns)} FROM {relation}" for relation in relations
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _drop_unless_at_location(spark: SparkSession, name: str, location: str) -> None:
    """Drop ``name`` if it is a view, or an external table at another location. Data files are not deleted."""
    if not spark.catalog.tableExists(name):
        return
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if details["Type"] == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif details["Type"] != "EXTERNAL":
        raise ValueError(f"{name} is taken by a table that is not the lake's")
    elif (
        HadoopFileSystem(spark, details["Location"]).absolute(details["Location"])
        != location
    ):
        spark.sql(f"DROP TABLE {name}")
