"""Landed payloads: validation, drift detection, parsing and splitting.

A landing folder holds one file per fetch, at
``landing/league=L/edition=E/<feed>/<utc stamp>.json[l]``.  A bootstrap body
is one JSON document per line; a fixtures body is one JSON array.

Work is split between Spark and a small per-file helper:

* ``inspect_payloads`` runs strict JSON parsing in an Arrow-batched pandas
  UDF, one call per batch of files.  It decides validity (Spark's JSON
  reader is lenient: it accepts single quotes and NaN, and cannot tell a
  number sent as text from a number), flags values whose JSON type differs
  from the raw table's column type, counts items and lists new fields.
* Everything else - splitting lines, parsing with the known schema,
  exploding every array into child rows with lineage, numbering loads and
  writing - is plain DataFrame code, distributed by file and by row.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Mapping, Sequence
from types import MappingProxyType

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources import schemas as S

# Executors need not have this package installed: the per-file helper's code
# and the schemas it checks against travel with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(S)

# JSON kind expected for each Spark type of a raw-table column.
_KIND_OF_TYPE = {
    T.LongType: "number",
    T.IntegerType: "number",
    T.DoubleType: "number",
    T.StringType: "string",
    T.TimestampType: "string",
    T.BooleanType: "boolean",
    T.ArrayType: "array",
    T.StructType: "object",
}

INSPECTION = T.StructType([
    T.StructField("valid_json", T.BooleanType()),
    T.StructField("type_mismatch", T.BooleanType()),
    T.StructField("n_teams", T.LongType()),
    T.StructField("n_elements", T.LongType()),
    T.StructField("n_positions", T.LongType()),
    T.StructField("n_events", T.LongType()),
    T.StructField("n_chip_plays", T.LongType()),
    T.StructField("n_fixtures", T.LongType()),
    T.StructField("drift", T.ArrayType(T.StructType([
        T.StructField("entity", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n_objects", T.LongType()),
    ]))),
])


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _expected(data_type: T.DataType) -> str:
    return _KIND_OF_TYPE[type(data_type)]


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _strict_loads(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def _mismatch(value, data_type: T.DataType) -> bool:
    """True when a non-null value (or anything nested in it) has another JSON kind."""
    kind = _kind(value)
    if kind == "null":
        return False
    if kind != _expected(data_type):
        return True
    if isinstance(data_type, T.StructType):
        return any(_mismatch(value.get(f.name), f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return any(_mismatch(v, data_type.elementType) for v in value)
    return False


def _drift(objects, known: dict[str, T.DataType], entity: str, counts: dict) -> None:
    for obj in objects:
        if not isinstance(obj, dict):
            continue
        seen = set()
        for field, value in obj.items():
            if field not in known:
                seen.add((entity, field, "new_field"))
            elif isinstance(known[field], T.LongType) and isinstance(value, str):
                seen.add((entity, field, "type_mismatch"))
        for key in seen:
            counts[key] = counts.get(key, 0) + 1


_ROOT_KNOWN = {f.name: f.dataType for f in S.BOOTSTRAP_SCHEMA.fields}
# What the objects of each array of a bootstrap document are called in the list of unknown fields.
ENTITY_OF_ARRAY = {"teams": "team", "elements": "element", "element_types": "position", "events": "gameweek"}
_FIXTURE_KNOWN = dict(S.FIXTURE_FIELDS)


def _inspect_bootstrap(body: str) -> dict:
    docs = []
    for line in body.split("\n"):
        if line.strip():
            doc = _strict_loads(line)
            if not isinstance(doc, dict):
                raise ValueError("bootstrap line is not a JSON object")
            docs.append(doc)
    mismatch = any(_mismatch(doc, S.BOOTSTRAP_SCHEMA) for doc in docs)
    counts = {"n_teams": 0, "n_elements": 0, "n_positions": 0, "n_events": 0, "n_chip_plays": 0}
    drift: dict = {}
    for doc in docs:
        def items(name):
            value = doc.get(name)
            return value if isinstance(value, list) else []
        counts["n_teams"] += len(items("teams"))
        counts["n_elements"] += len(items("elements"))
        counts["n_positions"] += len(items("element_types"))
        counts["n_events"] += len(items("events"))
        counts["n_chip_plays"] += sum(
            len(e["chip_plays"]) for e in items("events")
            if isinstance(e, dict) and isinstance(e.get("chip_plays"), list))
        _drift([doc], _ROOT_KNOWN, "root", drift)
        for array, (_, fields) in S.BOOTSTRAP_ARRAYS.items():
            _drift(items(array), dict(fields), ENTITY_OF_ARRAY[array], drift)
    return {"valid_json": True, "type_mismatch": mismatch, **counts, "n_fixtures": None,
            "drift": drift}


def _inspect_fixtures(body: str) -> dict:
    doc = _strict_loads(body)
    if not isinstance(doc, list):
        raise ValueError("fixtures body is not a JSON array")
    mismatch = any(_mismatch(item, S.FIXTURE_SCHEMA) for item in doc)
    drift: dict = {}
    _drift(doc, _FIXTURE_KNOWN, "fixture", drift)
    return {"valid_json": True, "type_mismatch": mismatch, "n_teams": None, "n_elements": None,
            "n_positions": None, "n_events": None, "n_chip_plays": None, "n_fixtures": len(doc),
            "drift": drift}


def inspect_payload(feed: str, body: str) -> dict:
    """Validity, type mismatch, item counts and drift of one landed body."""
    try:
        result = _inspect_bootstrap(body) if feed == "bootstrap" else _inspect_fixtures(body)
    except (ValueError, RecursionError):
        return {"valid_json": False, "type_mismatch": False, "n_teams": None, "n_elements": None,
                "n_positions": None, "n_events": None, "n_chip_plays": None, "n_fixtures": None,
                "drift": []}
    result["drift"] = [{"entity": e, "field": f, "kind": k, "n_objects": n}
                       for (e, f, k), n in sorted(result["drift"].items())]
    return result


@F.pandas_udf(INSPECTION)
def _inspect_udf(feed: pd.Series, body: pd.Series) -> pd.DataFrame:
    rows = [inspect_payload(f, b) for f, b in zip(feed, body)]
    frame = pd.DataFrame(rows, columns=[f.name for f in INSPECTION.fields])
    for c in ("n_teams", "n_elements", "n_positions", "n_events", "n_chip_plays", "n_fixtures"):
        frame[c] = frame[c].astype("Int64")
    return frame


def inspect_payloads(landed: DataFrame) -> DataFrame:
    """Landed files with an ``inspection`` struct and the derived ``status``/``reason``.

    status is 'loaded' for a valid body without type mismatches, else
    'rejected'; reason is 'invalid_json' or 'type_mismatch'.
    """
    checked = landed.withColumn("inspection", _inspect_udf("feed", "body"))
    valid = F.col("inspection.valid_json")
    mismatch = F.col("inspection.type_mismatch")
    return checked.withColumns({
        "status": F.when(valid & ~mismatch, F.lit("loaded")).otherwise(F.lit("rejected")),
        "reason": F.when(~valid, F.lit("invalid_json")).when(mismatch, F.lit("type_mismatch")),
    })


def edition_of(path: Column | str) -> Column:
    """The edition in a landing path (``.../edition=2024/...``)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"edition=(\d+)", 1).cast("bigint")


def fetched_at(path: Column | str, fallback: Column) -> Column:
    """Fetch time from the file name's UTC stamp (``20240317T191400Z``), else ``fallback``."""
    p = F.col(path) if isinstance(path, str) else path
    stamp = F.regexp_extract(p, r"(\d{8}T\d{6}Z)", 1)
    parsed = F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmmssX"))
    return F.when(stamp != "", parsed).otherwise(fallback)


JSON_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}


def reject_invalid_payloads(landed: DataFrame) -> DataFrame:
    """Landed files that must be quarantined, with the reason."""
    return (inspect_payloads(landed).filter(F.col("status") == "rejected")
            .select("path", "feed", "league_id", "landed_at", "size_bytes", "reason"))


def detect_schema_drift(landed: DataFrame) -> DataFrame:
    """New fields and text-in-number values of player and fixture objects, per file."""
    checked = inspect_payloads(landed).filter(F.col("inspection.valid_json"))
    return (checked.select("path", F.inline("inspection.drift"))
            .filter(F.col("entity").isin("element", "fixture")))


# Names that a raw table gives its own columns besides the objects' fields.
_OWN_COLUMNS = {*S.FEED_LOADS.names, *S.FIXTURE_LOADS.names, *(name for name, _ in S.LINEAGE)}


def new_columns(fields: Sequence[str], known: Sequence[str]) -> dict[str, list[str]]:
    """Column names for fields that the schema lacks, and the spellings of each.

    Column names don't tell upper from lower case, so spellings that differ
    only in it share a column; one that is taken gets an underscore at its end.
    """
    taken = {name.lower() for name in known} | _OWN_COLUMNS
    columns: dict[str, list[str]] = {}
    for field in sorted(fields):
        name = field.lower()
        while name in taken:
            name += "_"
        columns.setdefault(name, []).append(field)
    return columns


def _object(known: Sequence[tuple[str, T.DataType]], fields: Sequence[str]) -> tuple[T.StructType, T.StructType]:
    """The type to parse an object with, and the same type with names that columns can have.

    Further spellings of a column's name are numbered: ``name#1``.
    """
    columns = new_columns(fields, [name for name, _ in known])
    spelled = [(f"{name}#{i}" if i else name, field) for name, found in columns.items() for i, field in enumerate(found)]
    return (S.struct(*known, *[(field, T.StringType()) for _, field in spelled]),
            S.struct(*known, *[(name, T.StringType()) for name, _ in spelled]))


def new_values(path: str, fields: Sequence[str], known: Sequence[str]) -> list[Column]:
    """The columns of new fields in a parsed object; of several spellings, the first with a value counts."""
    return [F.coalesce(*[F.col(f"{path}.`{name.replace('`', '``')}{f'#{i}' if i else ''}`") for i in range(len(found))]).alias(name)
            for name, found in new_columns(fields, known).items()]


def bootstrap_lines(files: DataFrame, new_fields: Mapping[str, Sequence[str]] = MappingProxyType({})) -> DataFrame:
    """Non-blank lines of bootstrap bodies, numbered from 1, parsed with the known schema.

    ``new_fields`` names fields that the schema lacks, by entity ('root',
    'team', 'element', 'position', 'gameweek'); they are read as text, so that
    they become nullable columns (see ``new_values``).
    """
    arrays = {array: [T.ArrayType(kind) for kind in _object(fields, new_fields.get(ENTITY_OF_ARRAY[array], ()))]
              for array, (_, fields) in S.BOOTSTRAP_ARRAYS.items()}
    parsed, named = (_object([(f.name, arrays[f.name][i] if f.name in arrays else f.dataType) for f in S.BOOTSTRAP_SCHEMA.fields],
                             new_fields.get("root", ()))[i] for i in (0, 1))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"\S"))
    exploded = files.select(
        "path", "league_id", edition_of("path").alias("edition"), "landed_at",
        *[c for c in ("_load_id",) if c in files.columns],
        F.posexplode(lines).alias("_line", "line"))
    return exploded.select(
        "*", (F.col("_line") + 1).cast("int").alias("line_no"),
        F.from_json("line", parsed, JSON_OPTIONS).cast(named).alias("doc")).drop("_line", "line")


FLAT_PLAYER_COLUMNS = (
    ("id", "bigint"), ("team", "bigint"), ("team_code", "bigint"), ("element_type", "bigint"),
    ("web_name", "string"), ("second_name", "string"), ("news", "string"),
    ("news_added", "timestamp"), ("now_cost", "bigint"), ("total_points", "bigint"),
    ("event_points", "bigint"), ("minutes", "bigint"), ("expected_goals", "string"),
    ("transfers_in_event", "bigint"), ("team_join_date", "string"),
)


def flatten_landed_players(landed: DataFrame) -> DataFrame:
    """Flat, typed player rows from every loadable landed bootstrap document."""
    loadable = inspect_payloads(landed.filter(F.col("feed") == "bootstrap")).filter(
        F.col("status") == "loaded").select("path", "feed", "league_id", "landed_at", "body")
    docs = bootstrap_lines(loadable, new_fields={"element": ("team_join_date",)})
    players = docs.select("path", "line_no", "league_id", "edition",
                          F.posexplode("doc.elements").alias("list_idx", "p"))
    return players.select(
        "path", "line_no", F.col("list_idx").cast("int").alias("list_idx"), "league_id", "edition",
        *[F.col(f"p.{name}").cast(kind).alias(name) for name, kind in FLAT_PLAYER_COLUMNS],
    )


def fixture_items(files: DataFrame, new_fields: Sequence[str] = ()) -> DataFrame:
    """One row per item of each fixtures body, parsed with the known schema and ``new_fields`` as text."""
    parsed_as, named = _object(S.FIXTURE_FIELDS, new_fields)
    parsed = files.select(
        "path", "league_id", edition_of("path").alias("edition"), "landed_at",
        *[c for c in ("_load_id",) if c in files.columns],
        F.from_json("body", T.ArrayType(parsed_as), JSON_OPTIONS).cast(T.ArrayType(named)).alias("items"))
    return parsed.select("*", F.posexplode("items").alias("list_idx", "f")).drop("items")


def parse_landed_fixtures(landed: DataFrame) -> DataFrame:
    """Typed fixture rows of every loadable landed fixtures array, stamped with landed_at."""
    loadable = inspect_payloads(landed.filter(F.col("feed") == "fixtures")).filter(
        F.col("status") == "loaded").select("path", "feed", "league_id", "landed_at", "body")
    items = fixture_items(loadable)
    cols = ("code", "id", "event", "kickoff_time", "finished", "started", "team_h", "team_a",
            "team_h_score", "team_a_score")
    return items.select(
        "path", F.col("list_idx").cast("int").alias("list_idx"), "league_id", "edition",
        *[F.col(f"f.{c}").alias(c) for c in cols], F.col("landed_at").alias("load_date"))
