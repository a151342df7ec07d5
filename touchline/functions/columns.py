"""Scalar column expressions shared by the staging tables and marts.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL value inside a surrogate key.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"

# Chip names the game accepts.
ACCEPTED_CHIPS = ("bboost", "freehit", "wildcard", "3xc")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """The timestamp shifted so that its session-zone rendering shows UTC.

    Date parts of the result are UTC date parts whatever the session time
    zone is, which keeps season labels and key texts zone-independent.
    """
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def season_label(ts: Column | str, start_month: int = 8) -> Column:
    """Season of a UTC timestamp, such as ``'2025-2026'``.

    Months from ``start_month`` to December of year Y label ``Y-(Y+1)``,
    January to May label ``(Y-1)-Y``; the months in between and NULL give
    NULL.  Matches and gameweeks use ``start_month=8``; news uses 7.
    """
    utc = utc_wall_clock(ts)
    month = F.month(utc)
    year = F.year(utc)
    late = F.concat(year.cast("string"), F.lit("-"), (year + 1).cast("string"))
    early = F.concat((year - 1).cast("string"), F.lit("-"), year.cast("string"))
    return (
        F.when(month.between(start_month, 12), late)
        .when(month.between(1, 5), early)
    )


def key_text(c: Column | str, data_type: str | None = None) -> Column:
    """A value as surrogate-key text; timestamps as ``YYYY-MM-DD HH:MM:SS`` UTC."""
    col = _col(c)
    if data_type == "timestamp":
        return F.date_format(utc_wall_clock(col), "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def surrogate_key(*cols: Column | str, types: dict | None = None) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``.

    A NULL value is written as ``NULL_KEY_MARKER`` first, because
    ``concat_ws`` would otherwise skip it and shift the remaining values.
    ``types`` maps a column name to ``"timestamp"`` where the value needs
    the fixed timestamp text.
    """
    types = types or {}
    parts = []
    for c in cols:
        kind = types.get(c) if isinstance(c, str) else None
        parts.append(F.coalesce(key_text(c, kind), F.lit(NULL_KEY_MARKER)))
    return F.md5(F.concat_ws("-", *parts))


def outcome(goals_for: Column | str, goals_against: Column | str) -> Column:
    """'W', 'D' or 'L' from one side's view; NULL when a score is NULL."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, "W").when(gf == ga, "D").when(gf < ga, "L")


def outcome_points(goals_for: Column | str, goals_against: Column | str) -> Column:
    """3, 1 or 0 league points from one side's view; NULL when a score is NULL."""
    gf, ga = _col(goals_for), _col(goals_against)
    return (
        F.when(gf > ga, F.lit(3).cast("bigint"))
        .when(gf == ga, F.lit(1).cast("bigint"))
        .when(gf < ga, F.lit(0).cast("bigint"))
    )


# Decimal number text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def numeric_text(c: Column | str) -> Column:
    """Decimal text as double; NULL, '' or text that is no number give NULL.

    The pattern guard keeps Java-only spellings such as ``1d`` or hex floats
    out, and avoids the error an ANSI cast raises on bad text.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.cast("double"))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    Every other letter is lower-cased and non-letters are kept as they are,
    with Unicode letters counted as letters, so ``o'neil AFC north-end``
    becomes ``O'Neil Afc North-End``.  ``initcap`` only capitalises after
    spaces, so the text is split after each non-letter, each piece
    capitalised, and the pieces joined back.
    """
    col = _col(c)
    pieces = F.split(col, r"(?<=\P{L})")
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))),
                           F.lower(p.substr(F.lit(2), F.length(p)))),
    )
    return F.array_join(capitalised, "")


def score_line(home: Column | str, home_goals: Column | str,
               away_goals: Column | str, away: Column | str) -> Column:
    """``'Alder 2 - 0 Birch'``; NULL when any part is NULL."""
    return F.concat(_col(home), F.lit(" "), _col(home_goals).cast("string"), F.lit(" - "),
                    _col(away_goals).cast("string"), F.lit(" "), _col(away))
