"""Readers for a data directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from depotmart import tables
from depotmart.sources import files
from depotmart.sources.catalog import CATALOG_PREFIX, Catalog
from depotmart.sources.ledger_source import read_ledger
from depotmart.sources.warehouse import Warehouse
from depotmart.tables import StarSchema, Table

# Names of the four star schema tables in a data directory.
MART_TABLE_NAMES = ("mart_waktu", "mart_pelanggan", "mart_layanan", "mart_penjualan")


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` on demand, using their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def ledger(self) -> DataFrame:
        """The raw ledger. It is maintained manually, so its columns are validated on read."""
        return read_ledger(self.spark, self._path(tables.LEDGER))

    @property
    def edits(self) -> DataFrame:
        return self.read(tables.EDITS)

    @property
    def exports(self) -> DataFrame:
        return self.read(tables.EXPORTS)

    @property
    def route_sales(self) -> DataFrame:
        return self.read(tables.ROUTE_SALES)

    @property
    def models(self) -> DataFrame:
        return self.read(tables.SAVED_MODELS)

    @property
    def dates(self) -> DataFrame:
        return self.read(tables.DIM_DATE)

    @property
    def customers(self) -> DataFrame:
        return self.read(tables.DIM_CUSTOMER)

    @property
    def services(self) -> DataFrame:
        return self.read(tables.DIM_SERVICE)

    @property
    def facts(self) -> DataFrame:
        return self.read(tables.FACT_SALES)

    @property
    def mart(self) -> StarSchema:
        return StarSchema(self.dates, self.customers, self.services, self.facts)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the data directory."""
        return files.exists(self.spark, self._path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self._path(table))

    def _path(self, table: Table) -> str:
        is_star_table = table in tables.STAR_TABLES
        name = (
            MART_TABLE_NAMES[tables.STAR_TABLES.index(table)]
            if is_star_table
            else table.name
        )
        return f"{self.folder}/{name}.parquet"


def read_mart(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a star schema table from a warehouse, a data directory or ``catalog:<database>``."""
    if location.startswith(CATALOG_PREFIX):
        return Catalog(spark, location.removeprefix(CATALOG_PREFIX)).read(table)
    dataset = Dataset(spark, location)
    return (
        dataset.read(table)
        if dataset.exists(table)
        else Warehouse(spark, location).read(table)
    )
