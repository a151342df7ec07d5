"""Sinks and incremental reads: full refresh, guarded append, CSV export,
high-water reads, keyed merges and type-2 history.

Tables are plain Parquet folders.  Plain Parquet has no ``MERGE``, so keyed
updates are pure functions from (stored table, new rows) to the next
version, and each version is written to a new folder beside the old one;
the folder being read is never overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from touchline.functions import keep_first


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if nothing is there yet.

    Only a missing path counts as empty; any other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path) if _exists(spark, path) else \
            spark.createDataFrame([], schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_table(df: DataFrame, path: str) -> None:
    """Full refresh: replace the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


class SchemaChanged(ValueError):
    """A stored table's columns or types differ from the rows being added."""


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def append_checked(spark: SparkSession, df: DataFrame, target: str, load_id: int,
                   partition: str = "_load_id") -> DataFrame:
    """Store ``df`` under ``partition = load_id`` in ``target``; return the stored table.

    The first run creates the table.  A later run replaces the rows already
    stored for the same load (dynamic partition overwrite), so replaying a
    load adds nothing and other loads stay as they are.  If the stored
    columns or types differ from ``df``'s, nothing is written and
    ``SchemaChanged`` is raised.
    """
    rows = df.withColumn(partition, F.lit(load_id).cast("bigint"))
    if _exists(spark, target):
        stored = [c for c in _columns(spark.read.parquet(target).schema) if c[0] != partition]
        if stored != _columns(df.schema):
            raise SchemaChanged(
                f"{target} has columns {stored}, the new rows have {_columns(df.schema)}")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(target))
    return spark.read.schema(rows.schema).parquet(target)


def export_csv(df: DataFrame, target: str) -> None:
    """Write rows as UTF-8 CSV with one header line; NULL is an empty field.

    Fields holding a comma, quote or line break are quoted.  Part files are
    written in parallel; a reader takes the whole folder.
    """
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("quoteAll", False).option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))


# Stands for a quoted empty field while reading: the reader itself takes "" for NULL.
_EMPTY_TEXT = "\x00"


def read_csv(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder back with the given types; texts return exactly, '' and NULL apart."""
    rows = (spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"')
            .option("multiLine", True).option("nullValue", "").option("emptyValue", _EMPTY_TEXT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(target))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def newer_than(source: DataFrame, target: DataFrame | None, column: str = "_load_id") -> DataFrame:
    """Rows of ``source`` strictly above the target's greatest ``column``.

    Every row passes when the target is absent or empty.  The high-water
    mark is one value, read first and applied as a literal, so the filter
    reaches the Parquet scan and prunes files and partitions of older loads.
    """
    if target is None:
        return source
    row = target.agg(F.max(column).alias("high")).first()
    high = row["high"] if row else None
    return source if high is None else source.filter(F.col(column) > F.lit(high))


def upsert_latest(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Merge ``batch`` into ``stored``: per key the row first by ``order`` wins.

    New keys are inserted, a stored row is replaced only by a row that sorts
    before it (a newer load), keys are never deleted.  Replaying a batch or
    merging an older one changes nothing.
    """
    return keep_first(stored.unionByName(batch, allowMissingColumns=False), list(keys), list(order))


_VERSION = "table_version"
# Every so many versions of a merged table, one holds all its rows again.
WHOLE_EVERY = 50


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the completely written versions under ``root``, in order."""
    if not _exists(spark, root):
        return []
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = path_of(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path):
        match = re.fullmatch(rf"{_VERSION}=(\d+)", status.getPath().getName())
        if match and fs.exists(path_of(status.getPath(), "_SUCCESS")):
            found.append(int(match[1]))
    return sorted(found)


def version_path(root: str, number: int) -> str:
    return f"{root}/{_VERSION}={number}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest version under ``root``, or None."""
    versions = complete_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def next_version(spark: SparkSession, root: str) -> str:
    return version_path(root, max(complete_versions(spark, root), default=0) + 1)


def read_merged(spark: SparkSession, root: str, schema: T.StructType, part_by: Sequence[str]) -> DataFrame:
    """The merged table at ``root`` (see ``merge_into``); empty if nothing is there yet."""
    versions = complete_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    last_whole = versions[-1] // WHOLE_EVERY * WHOLE_EVERY
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField(_VERSION, T.LongType())]))
            .option("basePath", root).parquet(*[version_path(root, n) for n in versions if n >= last_whole]))
    # One row per part, each a folder of its own; broadcast, so that the rows stay where they are.
    newest = F.broadcast(rows.groupBy(*part_by).agg(F.max(_VERSION).alias(_VERSION)))
    return rows.join(newest, [*part_by, _VERSION], "left_semi").select(*schema.names)


def merge_into(spark: SparkSession, batch: DataFrame, root: str, keys: Sequence[str],
               order: Sequence[Column], part_by: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into the versioned table at ``root`` and return the table.

    The table is kept in parts, one per value of ``part_by`` (columns of
    ``keys`` that are never NULL).  A new version holds only the parts that
    ``batch`` touches, merged; the other parts stay where they are.  Nothing
    that was read is overwritten, and only a complete write counts as a
    version, so a failed run leaves the table as it was and the next attempt
    replaces its unfinished folder.
    """
    number = max(complete_versions(spark, root), default=0) + 1
    stored = read_merged(spark, root, batch.schema, part_by)
    if number % WHOLE_EVERY:
        stored = stored.join(batch.select(*part_by).distinct(), [*part_by], "left_semi").select(*batch.columns)
    merged = upsert_latest(stored, batch, keys, order)
    merged.hint("rebalance", *part_by).write.mode("overwrite").partitionBy(*part_by).parquet(version_path(root, number))
    return read_merged(spark, root, batch.schema, part_by)


def merge_new_loads(spark: SparkSession, source: DataFrame, root: str, keys: Sequence[str],
                    order: Sequence[Column], part_by: Sequence[str], load: str = "_load_id") -> DataFrame:
    """Merge the loads of ``source`` that the table at ``root`` hasn't seen, late ones included.

    Each version notes the loads merged so far, a row per load, beside its
    rows.  A load counts as merged as a whole; copies of it change nothing.
    ``order`` puts newer loads first, so only loads that are the newest for
    some key can change the table.  They are found from the keys alone, and
    whole rows are read, moved and sorted for these loads only.
    """
    versions = complete_versions(spark, root)
    new = loads = source.select(*part_by, load).distinct()
    if versions:
        seen = spark.read.schema(loads.schema).parquet(f"{root}/_loads/{versions[-1]}")
        new = loads.join(seen, [*part_by, load], "left_anti")
        loads = seen.unionByName(new)
    first, last = new.agg(F.min(load), F.max(load)).first()
    if first is None:
        return read_merged(spark, root, source.schema, part_by)
    number = max(versions, default=0) + 1
    loads.write.mode("overwrite").parquet(f"{root}/_loads/{number}")
    # The bounds reach the scan; older and newer loads' files are skipped.
    batch = source.where(F.col(load).between(first, last))
    unseen = batch.select(*keys, load)
    if versions:
        unseen = unseen.join(new, [*part_by, load], "left_semi")
    newest = unseen.groupBy(*keys).agg(F.max(load).alias(load)).select(*part_by, load).distinct()
    # Written first, so that the join knows how small it is.
    newest.write.mode("overwrite").parquet(f"{root}/_newest/{number}")
    newest = spark.read.schema(newest.schema).parquet(f"{root}/_newest/{number}")
    batch = batch.join(newest, [*part_by, load], "left_semi")
    return merge_into(spark, batch.select(*source.columns), root, keys, order, part_by)
