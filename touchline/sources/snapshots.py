"""Type-2 histories kept on disk, where a new version costs as much as what changed.

Open and closed rows lie apart under a history's folder, each in one folder per
version: ``opened`` holds the rows that a version opened, ``closed`` those that
it closed.  Every row carries a hash of its key and compared values, so finding
changes is one join on that hash and the version that opened the row.  Every
fiftieth version writes all rows that are open again, so that finding them never
reads more than fifty versions and no closed rows of earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources import sinks

_HASH, _OPENED_BY = "row_hash", "opened_by"
_IDENTITY = [_HASH, _OPENED_BY]


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(_HASH, T.StringType()), T.StructField(_OPENED_BY, T.LongType())])


def _read(spark: SparkSession, root: str, part: str, versions: Sequence[int], schema: T.StructType) -> DataFrame:
    paths = [sinks.version_path(f"{root}/{part}", n) for n in versions]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _open_rows(spark: SparkSession, root: str, versions: Sequence[int], schema: T.StructType) -> DataFrame:
    last_whole = versions[-1] // sinks.WHOLE_EVERY * sinks.WHOLE_EVERY if versions else 0
    recent = [n for n in versions if n >= last_whole]
    ended = _read(spark, root, "closed", recent, schema).select(*_IDENTITY).distinct()
    return _read(spark, root, "opened", recent, schema).join(ended, _IDENTITY, "left_anti")


def read_history(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of the history at ``root``, open and closed; empty if nothing is there yet."""
    versions = sinks.complete_versions(spark, f"{root}/opened")
    stored = _stored_schema(schema)
    rows = _open_rows(spark, root, versions, stored).unionByName(_read(spark, root, "closed", versions, stored))
    return rows.select(*schema.names)


def store_snapshot(spark: SparkSession, current: DataFrame, root: str, key: Sequence[str], compared: Sequence[str],
                   as_of) -> DataFrame:
    """Advance the history at ``root`` to the rows of ``current`` and return it.

    The result equals that of ``scd2_snapshot``: open rows whose key is gone or
    whose compared values changed get ``valid_to = as_of``, current rows without
    an equal open row are added, closed rows never change, and NULL equals NULL.
    Only rows that open or close are written.  Without any, no version is added.
    A version counts once both its parts are written, so a run that died leaves
    the history as it was and the next one replaces what it left.
    """
    schema = T.StructType([*current.schema.fields, T.StructField("valid_from", T.TimestampType()),
                           T.StructField("valid_to", T.TimestampType())])
    stored, stamp = _stored_schema(schema), F.lit(as_of).cast("timestamp")
    versions = sinks.complete_versions(spark, f"{root}/opened")
    number = max(versions, default=0) + 1
    now = current.withColumn(_HASH, F.sha2(F.to_json(F.struct(*key, *compared)), 256))
    before = _open_rows(spark, root, versions, stored)

    closing = before.join(now.select(_HASH), _HASH, "left_anti").withColumn("valid_to", stamp).select(*stored.names)
    opening = now.join(before.select(_HASH), _HASH, "left_anti").withColumns({
        "valid_from": stamp, "valid_to": F.lit(None).cast("timestamp"), _OPENED_BY: F.lit(number).cast("long")}).select(*stored.names)
    closed_path, opened_path = (sinks.version_path(f"{root}/{part}", number) for part in ("closed", "opened"))
    closing.write.mode("overwrite").parquet(closed_path)
    if number % sinks.WHOLE_EVERY == 0:
        opening = opening.unionByName(before.join(now.select(_HASH), _HASH, "left_semi").select(*stored.names))
    elif opening.isEmpty() and spark.read.schema(stored).parquet(closed_path).isEmpty():
        return read_history(spark, root, schema)
    opening.write.mode("overwrite").parquet(opened_path)
    return read_history(spark, root, schema)
