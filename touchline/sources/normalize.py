"""Turning nested JSON documents into linked parent and child tables.

These are the general steps a load goes through, for any feed:

* ``read_json_lines`` / ``read_json_array`` read landed files (one document
  per line, or one top-level array), failing on malformed JSON;
* ``stamp_load`` adds the load id and fetch time;
* ``infer_types`` turns text columns that are all ISO timestamps into
  timestamps (numbers sent as text stay text);
* ``normalize_names`` gives every column a lower snake case name;
* ``flatten_structs`` turns nested objects into ``parent__child`` columns;
* ``split_children`` turns every array into its own child table,
  recursively, with ``_row_id``, ``_parent_id`` and ``_list_idx`` linking
  each item to its parent row (scalar items go in ``value``);
* ``add_lineage`` gives root rows a stable ``_row_id``;
* ``append_raw`` appends a load to a raw table whose columns may grow.

Row ids hash the load and key values (roots) or the parent id, array path
and position (children), so parents and children written by separate
actions always link up, and a replayed load gets the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per JSON document line; blank lines are skipped, bad JSON fails the read."""
    reader = spark.read.option("mode", "FAILFAST").option("inferTimestamp", "false")
    return (reader.schema(schema) if schema is not None else reader).json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per item of a file's top-level JSON array; bad JSON fails the read."""
    reader = spark.read.option("mode", "FAILFAST").option("multiLine", "true")
    return (reader.schema(schema) if schema is not None else reader).json(path)


def stamp_load(df: DataFrame, load_id: int, loaded_at, stamp_column: str = "load_date") -> DataFrame:
    """Add the batch's load id and fetch time to every row."""
    return df.withColumns({
        "_load_id": F.lit(load_id).cast("bigint"),
        stamp_column: F.lit(loaded_at).cast("timestamp"),
    })


# ISO-8601 date-time text, as the feeds send timestamps.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns whose every non-NULL value is ISO date-time text to timestamps.

    One aggregate counts, for every text column, its non-NULL values and
    those that are not ISO date-times; only that single row comes back.
    Numbers sent as text stay text.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df
    checks = []
    for c in text:
        col = F.col(f"`{c}`")
        checks += [F.count(col).alias(f"n_{len(checks)}"),
                   F.count_if(col.isNotNull() & ~(col.rlike(ISO_TIMESTAMP) & F.try_to_timestamp(col).isNotNull())).alias(f"b_{len(checks)}")]
    row = df.agg(*checks).first()
    to_cast = [c for i, c in enumerate(text) if row[2 * i] > 0 and row[2 * i + 1] == 0]
    return df.withColumns({c: F.to_timestamp(F.col(f"`{c}`")) for c in to_cast}) if to_cast else df


def snake_case(name: str) -> str:
    """``Matches`` -> ``matches``, ``teamH Score`` -> ``team_h_score``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"[^0-9a-zA-Z]+", "_", spaced).strip("_").lower()


def _rename_type(data_type: T.DataType) -> T.DataType:
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(snake_case(f.name), _rename_type(f.dataType), f.nullable)
                             for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_rename_type(data_type.elementType), data_type.containsNull)
    return data_type


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower snake case names for every column and nested field."""
    return df.select(*[F.col(f"`{f.name}`").cast(_rename_type(f.dataType)).alias(snake_case(f.name))
                       for f in df.schema.fields])


def _flat_columns(schema: T.StructType, prefix: str, path: str, sep: str) -> list[Column]:
    out = []
    for f in schema.fields:
        ref = f"{path}.`{f.name}`" if path else f"`{f.name}`"
        name = f"{prefix}{sep}{f.name}" if prefix else f.name
        if isinstance(f.dataType, T.StructType):
            out += _flat_columns(f.dataType, name, ref, sep)
        else:
            out.append(F.col(ref).alias(name))
    return out


def flatten_structs(df: DataFrame, sep: str = "__") -> DataFrame:
    """Nested objects become ``parent__child`` columns (arrays are left as they are)."""
    return df.select(*_flat_columns(df.schema, "", "", sep))


def add_lineage(df: DataFrame, keys: Sequence[str], load_col: str = "_load_id") -> DataFrame:
    """Give root rows a ``_row_id`` hashed from the load and the key values."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in (load_col, *keys)]
    return df.withColumn("_row_id", F.sha2(F.concat_ws("|", *parts), 256))


def split_children(df: DataFrame, name: str, sep: str = "__",
                   carry: Sequence[str] = ("_load_id",)) -> dict[str, DataFrame]:
    """Split a root table with ``_row_id`` into itself plus one table per array.

    Every array column (after flattening nested objects) becomes a child
    table named ``<name>__<column>``: one row per item with ``_parent_id``
    (the parent's ``_row_id``), ``_list_idx`` (zero-based position), its own
    ``_row_id`` and the ``carry`` columns copied from the root.  Object items
    are flattened into columns; scalar items go in ``value``.  Arrays inside
    items become grandchildren, recursively.  The root keeps its other
    columns.
    """
    flat = flatten_structs(df, sep)
    arrays = [f for f in flat.schema.fields if isinstance(f.dataType, T.ArrayType)]
    keep = [c for c in carry if c in flat.columns]
    tables = {name: flat.drop(*[f.name for f in arrays])}
    for f in arrays:
        child_name = f"{name}{sep}{f.name}"
        items = flat.select(F.col("_row_id").alias("_parent_id"), *keep,
                            F.posexplode(F.col(f"`{f.name}`")).alias("_list_idx", "_item"))
        items = items.withColumn("_list_idx", F.col("_list_idx").cast("int")).withColumn(
            "_row_id", F.sha2(F.concat_ws("|", F.col("_parent_id"), F.lit(f.name),
                                          F.col("_list_idx").cast("string")), 256))
        if isinstance(f.dataType.elementType, T.StructType):
            fields = [F.col(f"_item.`{x.name}`").alias(x.name) for x in f.dataType.elementType.fields]
        else:
            fields = [F.col("_item").alias("value")]
        child = items.select("_row_id", *fields, "_parent_id", "_list_idx", *keep)
        tables.update(split_children(child, child_name, sep, carry))
    return tables


def append_raw(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Append a load to a raw table; columns new in this load are accepted.

    The table is read back with schema merging, so older files show NULL in
    the new columns.
    """
    df.write.mode("append").parquet(target)
    return spark.read.option("mergeSchema", "true").parquet(target)
