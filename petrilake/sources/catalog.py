"""Register tables and views under stable catalog names for SQL and reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrilake.schemas import PARTITIONED_BY, TABLES
from petrilake.sources.storage import Folder

_COMMENT = "Registered by petrilake"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """A database of external tables and views whose names stay stable when their files move.

    A missing database is created at ``location`` if given, or in the session's warehouse. Spark
    treats a table's location as a glob pattern, so it must not contain wildcards or brackets.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self._spark, self._name = spark, name
        location_clause = (
            f"LOCATION {_quote_sql_string(Folder(spark, location).location)}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {location_clause}", [name]
        )

    def read(self, table: str) -> DataFrame:
        return self._spark.table(f"{self._name}.{table}").select(TABLES[table].names)

    def point(self, table: str, path: str) -> None:
        """Create or update the external table to point at ``path`` and sync its partitions."""
        folder = Folder(self._spark, path)
        partition_col = PARTITIONED_BY.get(table)
        location = _quote_sql_string(folder.location)
        existing_partitions = set()
        if self._is_registered(table):
            self._run("ALTER TABLE", table, f"SET LOCATION {location}")
            if partition_col:
                existing_partitions = {
                    row.partition
                    for row in self._run("SHOW PARTITIONS", table).collect()
                }
        else:
            partition_clause = (
                f"PARTITIONED BY ({partition_col})" if partition_col else ""
            )
            definition = f"({TABLES[table].toDDL()}) USING parquet {partition_clause} LOCATION {location}"
            self._run("CREATE TABLE", table, f"{definition} COMMENT '{_COMMENT}'")
        for partition in existing_partitions:
            if folder.holds(partition):
                partition_location = _quote_sql_string(f"{folder.location}/{partition}")
                self._run(
                    "ALTER TABLE",
                    table,
                    f"PARTITION ({partition}) SET LOCATION {partition_location}",
                )
            else:
                self._run("ALTER TABLE", table, f"DROP PARTITION ({partition})")
        if partition_col:
            self._run("ALTER TABLE", table, "RECOVER PARTITIONS")

    def define(self, view: str, query: str) -> None:
        """Create or update a view with the given query."""
        if self._is_registered(view):
            self._run("ALTER VIEW", view, f"AS {query}")
        else:
            self._run("CREATE VIEW", view, f"COMMENT '{_COMMENT}' AS {query}")

    def _run(self, command: str, table: str, clauses: str = "") -> DataFrame:
        qualified_name = ".".join(
            f"`{part.replace('`', '``')}`" for part in [*self._name.split("."), table]
        )
        return self._spark.sql(f"{command} {qualified_name} {clauses}")

    def _is_registered(self, table: str) -> bool:
        catalog = self._spark.catalog
        qualified_name = f"{self._name}.{table}"
        exists = catalog.tableExists(qualified_name)
        if exists and catalog.getTable(qualified_name).description != _COMMENT:
            raise ValueError(
                f"{qualified_name} is somebody else's table, so it is left alone"
            )
        return exists
