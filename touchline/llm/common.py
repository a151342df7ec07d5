"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import shared_folder

# White space between words: the space and the control characters 9 to 13.
SPACE = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Stands for a NULL id inside the operators, so that ids stay comparable
# and sortable; it sorts after every real id, so it never stands for a group that has one.
NO_ID = 2**63 - 1


def id_key(column: str) -> Column:
    """An id column as a long that is never NULL (``NO_ID`` stands for NULL)."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def id_value(key: str | Column) -> Column:
    """The id a key made by ``id_key`` stands for."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key != NO_ID, key)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage: later stages read files that every executor reaches,
    so losing an executor never recomputes what came before.
    """
    return save_at(df, name)[0]


def save_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As ``save``, also returning the folder, for ``remove``."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that ``save_at`` wrote in this run and nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into runs of few rows, so that few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def slices_by_size(batches: Iterable[pa.RecordBatch], column: str, size: int, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``size`` bytes of text, or one longer text, and at most ``rows`` rows."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), side="right"))
            end = min(max(end, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; empty for NULL."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
