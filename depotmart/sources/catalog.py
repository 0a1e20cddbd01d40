"""A Spark catalog database as the write target for jobs that overwrite whole tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from depotmart.errors import PublishError
from depotmart.sources.scratch import COMPRESSION
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import FACT_SALES, Table

CATALOG_PREFIX = "catalog:"

log = logging.getLogger(__name__)


class Catalog:
    """Reads and writes managed tables in ``database``, which downstream consumers query by name.

    If the database does not exist, it is created on the first write, at ``location`` if provided.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def name(self, table: Table) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read the table from the catalog by name."""
        return table.conform(self.spark.table(self.name(table)))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Create or replace the table, regardless of its existing schema or location."""
        name = self.name(table)
        try:
            self._create_database()
            # Facts are read from stored files with evenly sized splits, so they need no rebalance.
            balanced_df = (
                table.conform(df)
                if table is FACT_SALES
                else table.conform(df).hint("rebalance")
            )
            balanced_df.write.saveAsTable(
                name, mode="overwrite", compression=COMPRESSION
            )
        except Exception as error:
            raise PublishError([name]) from error
        log.info("replaced %s with %d rows", name, self.spark.table(name).count())

    def _create_database(self) -> None:
        location_sql = self.location and "LOCATION '{}'".format(
            self.location.replace("'", "\\'")
        )
        statement = (
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) {location_sql or ''}"
        )
        self.spark.sql(statement, {"name": self.database})


Target = Warehouse | Catalog
