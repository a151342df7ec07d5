"""Reading embedding tables: ids, and vectors as packed 32-bit floats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import id_key


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components that are not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """``(vec, label, vector)``, one row per id.

    Rows that repeat an id count once, with the smallest label and vector.
    """
    label = F.col(label_col) if label_col else F.lit(0)
    row = F.struct(label.cast("string").alias("label"), F.col(vector_col).cast("array<float>").alias("vector"))
    return (vectors.select(id_key(id_col).alias("vec"), row.alias("row"))
            .groupBy("vec").agg(F.min("row").alias("row")).select("vec", "row.*"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long float lists as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
