"""Continuous ingest of landed payloads with Structured Streaming.

The landing table is read as a file stream; each micro-batch is handed to
the batch ingest step (``touchline.sources.ingest``), which is idempotent:
files named in the manifest are skipped, and a replayed micro-batch gets
the same load ids and overwrites its own ``_load_id`` partitions.  With the
stream's own checkpoint of processed source files, a stop at any point -
even inside a micro-batch - and a restart give the same final tables.  A
landed file is one row, so it never spans two micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.sources import ingest
from touchline.sources.sinks import read_or_empty

LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])


def start_landed_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                        base_load_id: int = 0, files_per_batch: int = 1):
    """Start ingesting the landed-file table at ``source`` into ``target``.

    Processes everything present (``availableNow``); run again with the same
    checkpoint for files that arrived since.
    """
    landed = (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def step(batch: DataFrame, _epoch: int) -> None:
        ingest.ingest_landed_files(spark, batch, target, base_load_id)

    return (landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
            .trigger(availableNow=True).start())


def ingest_report(spark: SparkSession, target: str) -> DataFrame:
    """One row per file ingested so far, with its outcome."""
    manifest = read_or_empty(spark, f"{target}/_manifest", ingest.MANIFEST_SCHEMA)
    return manifest.select(*ingest.REPORT_COLUMNS)
