"""Raw landing tables of the contact centre, read with their declared schemas (scan_raw)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the landed tables. Reading with a declared schema skips
# inference and fails fast when a landing job changes a type.
RAW_SCHEMAS = {
    "calltable": "call_id string, call_start_epoch bigint, call_duration int, "
                 "customer_id string, agent_id string, loaded_at timestamp",
    "calldispositions": "disposition_epoch bigint, customer_id string, agent_id string, "
                        "disp_code string, loaded_at timestamp",
    "outcomes": "outcome_date date, customer_id string, outcome_code string, loaded_at timestamp",
    "crm": "data_date date, customer_id string, customer_cat_attrib string, "
           "customer_num_attrib decimal(38,10)",
    "product_ownership": "customer_id string, product_id string, subscription_date date, "
                         "deactivation_date date",
}


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, directory: str, name: str, schema: str | None = None) -> DataFrame:
    """Read raw table ``name`` stored as Parquet under ``directory``.

    Tables with a declared schema in :data:`RAW_SCHEMAS` are read with it; any
    other table is read with the schema stored in its files.
    """
    schema = schema or RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(directory, name))


class RawTables:
    """Resolves raw table names used in recipes (``source_raw``) to DataFrames.

    Names resolve to ``<directory>/<name>.parquet``; with ``directory=None`` they
    are catalog tables (``spark.table``), schema prefix included. ``overrides``
    supplies DataFrames for some names, such as one micro-batch of a stream.
    """

    def __init__(self, spark: SparkSession, directory: str | None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark, self.directory = spark, directory
        self.overrides = dict(overrides or {})

    def __call__(self, name: str) -> DataFrame:
        short = name.split(".")[-1]
        if short in self.overrides:
            return self.overrides[short]
        if self.directory is None:
            return self.spark.table(name)
        return read_raw(self.spark, self.directory, short)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a raw table from a relational database (for example PostgreSQL) over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run in parallel by the executors; without
    them the whole table comes through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()
