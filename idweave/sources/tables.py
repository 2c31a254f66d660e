"""Declared schemas of the landed tables and readers that use them.

Tables are read with a fixed schema (no inference), so a landing with a
missing or extra column fails fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GRID_SCHEMA = "page_num BIGINT, pos BIGINT, total_count BIGINT, landed_at TIMESTAMP, row_json STRING"
ACCOUNT_ROLE_SCHEMA = "account_id STRING, pos BIGINT, landed_at TIMESTAMP, row_json STRING"
DATASTORE_SCHEMA = ("seq BIGINT, id STRING, `from` STRING, `to` STRING, dataSourceId STRING, type STRING, "
                    "entity STRING, tombstoned BOOLEAN, landed_at TIMESTAMP")
DICTIONARY_SCHEMA = "attribute_ref STRING, name STRING, first_written_by STRING, first_seen_at TIMESTAMP"

SCHEMAS = {
    "account_grid": GRID_SCHEMA,
    "group_grid": GRID_SCHEMA,
    "owner_grid": GRID_SCHEMA,
    "role_grid": GRID_SCHEMA,
    "membership_grid": GRID_SCHEMA,
    "owner_account_grid": GRID_SCHEMA,
    "account_role_grid": ACCOUNT_ROLE_SCHEMA,
    "datastore_records": DATASTORE_SCHEMA,
    "attribute_dictionary": DICTIONARY_SCHEMA,
}


# Set to "true" for small landings of one file each; otherwise no raw feed is ever shuffled.
SPREAD_SETTING = "spark.idweave.spreadScans"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table below ``root`` with its declared schema."""
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return spread(table) if spark.conf.get(SPREAD_SETTING, "false") == "true" else table


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows round-robin over the cluster's cores when it has fewer tasks than cores.

    Parsing and flattening JSON happen before the first shuffle, so they run
    with the scan's parallelism, and a landing written as one row group is read
    by a single task.  Landings of many files or row groups are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


class Feeds:
    """The landed tables of one inventory, read lazily from a folder.

    Jobs take a ``Feeds`` so tests can hand in small DataFrames instead.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name!r} given and no folder to read it from")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Feeds":
        """The same feeds with some tables replaced by the given frames."""
        return Feeds(self.spark, self.root, **{**self._frames, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
