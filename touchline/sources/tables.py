"""Raw table access by logical name.

A raw folder holds one Parquet table (file or directory) per feed table:

* ``feed_loads`` - one root row per bootstrap load (game settings and lists)
* ``club_loads``, ``position_loads``, ``player_loads``, ``gameweek_loads`` -
  the ``teams``, ``element_types``, ``elements`` and ``events`` arrays of
  each bootstrap load, with lineage columns
* ``fixture_loads`` - the fixtures feed, one batch per load
* ``landed_files`` - raw payloads waiting in the landing folder

Reading is lazy: nothing is scanned until a query runs, and Catalyst prunes
the columns and pushes filters down into each scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "feed_loads",
    "club_loads",
    "position_loads",
    "player_loads",
    "gameweek_loads",
    "fixture_loads",
    "landed_files",
)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table by its logical name, from ``<root>/<name>.parquet`` or else ``<root>/<name>``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def read_ingested(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A raw table that ingest wrote under ``target``, or None if no load has reached it yet.

    Loads can differ in columns; those that a load lacks are NULL for its rows.
    """
    path = f"{target.rstrip('/')}/{name}"
    try:
        rows = spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as err:
        # A missing table, or one that was written without any rows.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return rows.withColumn("_load_id", F.col("_load_id").cast("bigint")) if "_load_id" in rows.columns else None


class RawTables:
    """The raw tables of one folder, read on first use.

    ``ingested`` names a folder that ingest has written newer loads to; both
    are then read as one table.
    """

    def __init__(self, spark: SparkSession, root: str, ingested: str | None = None):
        self.spark = spark
        self.root = root
        self.ingested = ingested
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            rows = read_source(self.spark, self.root, name)
            newer = read_ingested(self.spark, self.ingested, name) if self.ingested else None
            self._frames[name] = rows if newer is None else rows.unionByName(newer, allowMissingColumns=True)
        return self._frames[name]

    def of_editions(self, editions: DataFrame) -> RawTables:
        """The same tables with the loads of some league editions only."""
        some = RawTables(self.spark, self.root, self.ingested)
        some._frames = {name: getattr(self, name).join(editions, editions.columns, "left_semi")
                        for name in RAW_TABLES if name != "landed_files"}
        return some
