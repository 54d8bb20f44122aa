"""Catalog tables: create delimited tables, load files into them, save joins.

Tables are data-source tables (``USING csv``), which every Spark session supports; no
metastore service is needed. Loading reads the files and appends their rows with
``insertInto``, so earlier rows stay and the input files are left in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from keyflow.session import fresh_dir

# Options of the delimited tables: comma-separated, text kept exactly (no trimming).
DELIMITED_OPTIONS = {
    "sep": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _options_sql(options: Mapping[str, str]) -> str:
    return ", ".join(f"'{k}' '{v}'" for k, v in options.items())


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it does not exist, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_delimited_table(
    spark: SparkSession, table: str, columns: str, options: Mapping[str, str] = DELIMITED_OPTIONS
) -> None:
    """Create a comma-delimited table with typed ``columns`` (DDL) if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING csv OPTIONS ({_options_sql(options)})"
    )


def load_delimited_files(
    spark: SparkSession, table: str, path: str, options: Mapping[str, str] = DELIMITED_OPTIONS
) -> None:
    """Append the rows of the delimited files at ``path`` to ``table``; inputs stay in place."""
    schema = spark.table(table).schema
    rows = spark.read.schema(schema).options(**options).csv(path)
    rows.write.insertInto(table)


def save_as_table(df: DataFrame, table: str) -> None:
    """Store ``df`` as a new catalog table; fails if the table exists."""
    df.write.mode("errorifexists").saveAsTable(table)


def replace_table(df: DataFrame, table: str) -> None:
    """Store ``df`` as the whole content of catalog table ``table``, which may be what ``df`` reads.

    The rows are first written to a new folder, and then the table points to it. Readers
    see the old or the new content, never a part, and a write that fails leaves the old one.
    The old folder stays, as queries may still be reading it."""
    spark = df.sparkSession
    folder = fresh_dir(spark, "table-content")
    df.write.parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
