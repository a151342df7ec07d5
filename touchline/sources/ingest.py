"""Ingest landed payloads into raw per-load tables, at most once per file.

``ingest_landed_files`` is one idempotent batch step:

1. Files already named in the target's manifest are skipped.
2. The rest are inspected (validity, type mismatches, counts); the narrow
   outcome is checkpointed so the per-file parse runs once.
3. Loadable files get load ids above every existing one, increasing with
   ``landed_at`` then ``path``.
4. Bootstrap lines become one root row each plus child rows for every
   array (``_row_id``, ``_parent_id``, ``_list_idx``); fixtures become
   fixture rows stamped with ``load_date``.  Tables are written partitioned
   by ``_load_id`` with dynamic partition overwrite, so replaying a step
   replaces its own partitions instead of appending twice.
5. Rejected files are quarantined, and last the outcomes are added to the
   manifest, which is what makes a file count as done.

Load ids are written down (``_load_ids``) before any table is.  A step that
dies before its manifest write is simply run again: its files keep their load
ids, whatever has landed since, and overwrite the same partitions.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import number_rows_spread
from touchline.sources import schemas as S
from touchline.sources.landing import (
    ENTITY_OF_ARRAY,
    bootstrap_lines,
    fetched_at,
    fixture_items,
    inspect_payloads,
    new_values,
)
from touchline.sources.sinks import read_or_empty
from touchline.session import checkpoint_dir

REPORT_COLUMNS = ("path", "feed", "league_id", "status", "load_id", "n_teams", "n_elements",
                  "n_positions", "n_events", "n_chip_plays", "n_fixtures")
COUNT_COLUMNS = REPORT_COLUMNS[5:]

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("load_id", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS],
    T.StructField("reason", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("run", T.LongType()),
])

# Child tables of the bootstrap document: array name -> (raw table, fields).
CHILD_ARRAYS = S.BOOTSTRAP_ARRAYS


def _row_id(*parts) -> F.Column:
    return F.sha2(F.concat_ws("|", *[F.col(p).cast("string") if isinstance(p, str) else p
                                     for p in parts]), 256)


def _write_by_load(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_load_id").parquet(path))


def split_bootstrap(lines: DataFrame, new_fields: Mapping[str, Sequence[str]] = MappingProxyType({})) -> dict[str, DataFrame]:
    """Root rows and child rows of parsed bootstrap lines.

    ``lines`` has path, league_id, edition, landed_at, _load_id, line_no and
    the parsed ``doc``.  Row ids hash the load, file and line for roots and
    the parent id, array name and position for children, so they are stable
    when a step is replayed.
    """
    roots = lines.withColumn("_root", _row_id("_load_id", "path", "line_no"))
    gs = "doc.game_settings"
    tables = {
        "feed_loads": roots.select(
            "_load_id", F.col("_root").alias("_row_id"), "league_id", "edition",
            fetched_at("path", F.col("landed_at")).alias("loaded_at"),
            F.col(f"{gs}.squad_squadsize").alias("game_settings__squad_squadsize"),
            F.col(f"{gs}.squad_team_limit").alias("game_settings__squad_team_limit"),
            F.col(f"{gs}.timezone").alias("game_settings__timezone"),
            F.col(f"{gs}.percentile_ranks").alias("game_settings__percentile_ranks"),
            F.col(f"{gs}.league_h2h_tiebreak_stats").alias("game_settings__league_h2h_tiebreak_stats"),
            F.col("doc.total_players").alias("total_players"),
            F.col("doc.element_stats").alias("element_stats"),
            F.col("doc.phases").alias("phases"),
            *new_values("doc", new_fields.get("root", ()), S.BOOTSTRAP_SCHEMA.names),
        )
    }
    for array, (table, fields) in CHILD_ARRAYS.items():
        names = [n for n, _ in fields]
        items = roots.select("_root", "_load_id", "league_id", "edition",
                             F.posexplode(f"doc.{array}").alias("_list_idx", "item"))
        tables[table] = items.select(
            _row_id("_root", F.lit(array), "_list_idx").alias("_row_id"),
            *[F.col(f"item.`{n}`").alias(n) for n in names],
            *new_values("item", new_fields.get(ENTITY_OF_ARRAY[array], ()), names),
            F.col("_root").alias("_parent_id"), F.col("_list_idx").cast("int").alias("_list_idx"),
            "_load_id", "league_id", "edition",
        )
    return tables


def fixture_rows(items: DataFrame, new_fields: Sequence[str] = ()) -> DataFrame:
    """Fixture rows of parsed fixtures arrays, stamped with the file's landing time."""
    names = [n for n, _ in S.FIXTURE_FIELDS]
    return items.select(*[F.col(f"f.`{n}`").alias(n) for n in names], *new_values("f", new_fields, names),
                        F.col("landed_at").alias("load_date"), "_load_id", "league_id", "edition")


def existing_max_load_id(raw_tables: list[DataFrame]) -> int:
    """The greatest ``_load_id`` already present in the given raw tables (0 if none)."""
    best = 0
    for df in raw_tables:
        row = df.agg(F.max("_load_id").alias("m")).first()
        if row and row["m"] is not None:
            best = max(best, int(row["m"]))
    return best


LOAD_ID_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("load_id", T.LongType()),
                               T.StructField("step", T.LongType())])


def _load_ids(spark: SparkSession, files: DataFrame, table: str, base: int) -> DataFrame:
    """``(path, load_id)`` of all files numbered so far; files not in ``table`` yet are numbered and added.

    New ids lie above ``base`` and all earlier ones, in landing order.
    """
    known = read_or_empty(spark, table, LOAD_ID_SCHEMA)
    row = known.agg(F.max("load_id").alias("m"), F.count(F.lit(1)).alias("n")).first()
    first = max(base, row["m"] or 0)
    added = number_rows_spread(files.join(known.select("path"), "path", "left_anti"), [], ["landed_at", "path"], "_n")
    (added.select("path", (F.col("_n").cast("bigint") + F.lit(first)).alias("load_id"),
                  F.lit(row["n"]).cast("bigint").alias("step"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("step").parquet(table))
    return read_or_empty(spark, table, LOAD_ID_SCHEMA).select("path", "load_id")


def ingest_landed_files(spark: SparkSession, landed: DataFrame, target: str,
                        base_load_id: int = 0) -> DataFrame:
    """Load new landed files into raw tables under ``target`` and report every file.

    ``base_load_id`` is the greatest load id already used by the existing raw
    tables; new loads are numbered above it and above earlier runs.
    Returns one row per landed file: path, feed, league_id, status, load_id
    and item counts (NULL for counts a feed does not carry and for rejected
    files).
    """
    manifest_path = f"{target}/_manifest"
    done = read_or_empty(spark, manifest_path, MANIFEST_SCHEMA)
    row = done.agg(F.max("load_id").alias("m"), F.count(F.lit(1)).alias("n")).first()
    base = max(base_load_id, int(row["m"]) if row["m"] is not None else 0)
    # The step's partition in the manifest and quarantine: new for every
    # step that adds files, the same when a step is replayed.
    run = int(row["n"])

    new = landed.join(done.select("path"), "path", "left_anti")
    if new.isEmpty():
        return done.join(landed.select("path"), "path", "left_semi").select(*REPORT_COLUMNS)
    checkpoint_dir(spark, fallback=os.path.join(target, "_checkpoints"))
    outcome = inspect_payloads(new).select(
        "path", "feed", "league_id", "landed_at", "status", "reason",
        *[F.col(f"inspection.{c}").alias(c) for c in COUNT_COLUMNS],
        F.col("inspection.drift").alias("drift"),
    ).checkpoint(eager=True)

    numbered = _load_ids(spark, outcome.filter(F.col("status") == "loaded").select("path", "landed_at"),
                         f"{target}/_load_ids", base)
    report = outcome.join(numbered.select("path", "load_id"), "path", "left")
    loaded = F.col("status") == "loaded"
    report = report.select(
        "path", "feed", "league_id", "status", "load_id",
        *[F.when(loaded, F.col(c)).alias(c) for c in COUNT_COLUMNS],
        "reason", "landed_at", F.lit(run).cast("bigint").alias("run"),
    )

    bodies = landed.select("path", "body").join(
        numbered.select("path", F.col("load_id").alias("_load_id")), "path")
    meta = outcome.select("path", "feed", "league_id", "landed_at")
    files = bodies.join(meta, "path")

    new_fields: dict[str, list[str]] = {}
    for r in (outcome.filter(F.col("status") == "loaded").select(F.inline("drift")).filter(F.col("kind") == "new_field")
              .select("entity", "field").distinct().orderBy("entity", "field").collect()):
        new_fields.setdefault(r["entity"], []).append(r["field"])
    # Documents are parsed once, into a table that all raw tables are split from.
    parsed = bootstrap_lines(files.filter(F.col("feed") == "bootstrap"), new_fields)
    parsed.write.mode("overwrite").parquet(f"{target}/_documents")
    boot = spark.read.schema(parsed.schema).parquet(f"{target}/_documents")
    for table, df in split_bootstrap(boot, new_fields).items():
        _write_by_load(df, f"{target}/{table}")
    new_of_fixtures = new_fields.get("fixture", ())
    items = fixture_items(files.filter(F.col("feed") == "fixtures"), new_of_fixtures)
    _write_by_load(fixture_rows(items, new_of_fixtures), f"{target}/fixture_loads")

    rejected = (landed.join(outcome.filter(~loaded).select("path", "reason"), "path")
                .withColumn("run", F.lit(run).cast("bigint")))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(f"{target}/_quarantine"))
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(manifest_path))

    final = read_or_empty(spark, manifest_path, MANIFEST_SCHEMA)
    return final.join(landed.select("path"), "path", "left_semi").select(*REPORT_COLUMNS)
