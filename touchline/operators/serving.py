"""Dashboard helpers applied to any mart: filters and club-name clean-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import SCOPE
from touchline.functions import title_case

ALL_CLUBS = "All"


def filter_view(df: DataFrame, season: str | None = None, club: str = ALL_CLUBS,
                club_col: str = "club") -> DataFrame:
    """Keep one season and one club, as the dashboards' filters do.

    The season filter is skipped when the table has no ``season`` column or
    no season is chosen; the club filter is skipped for ``"All"``.
    """
    out = df
    if season is not None and "season" in df.columns:
        out = out.filter(F.col("season") == season)
    if club != ALL_CLUBS and club_col in df.columns:
        out = out.filter(F.col(club_col) == club)
    return out


def normalize_clubs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Title-case club names in the given columns, so spellings agree across tables."""
    return df.withColumns({c: title_case(c) for c in columns if c in df.columns})


def filter_choices(df: DataFrame, club_cols: Sequence[str]) -> DataFrame:
    """``n_rows`` that each season and club choice shows, per league edition.

    A row counts once for each different club it names and once for ``"All"``.
    Rows are counted per combination of clubs first, so only those counts
    are multiplied.  Rows without a season are never shown.
    """
    counts = (df.filter(F.col("season").isNotNull())
              .groupBy(*SCOPE, "season", *club_cols).agg(F.count(F.lit(1)).alias("n")))
    choices = F.array_distinct(F.array_compact(F.array(F.lit(ALL_CLUBS), *club_cols)))
    return (counts.select(*SCOPE, "season", F.explode(choices).alias("club"), "n")
            .groupBy(*SCOPE, "season", "club").agg(F.sum("n").alias("n_rows")))
