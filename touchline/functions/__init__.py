"""Column expressions and window helpers."""

from touchline.functions.columns import (
    ACCEPTED_CHIPS,
    NULL_KEY_MARKER,
    numeric_text,
    outcome,
    outcome_points,
    score_line,
    season_label,
    surrogate_key,
    title_case,
    utc_wall_clock,
)
from touchline.functions.windows import (
    keep_first,
    keep_top_ties,
    max_before_spread,
    number_rows,
    number_rows_spread,
    of_newest_loads,
    top_n,
)

__all__ = [
    "ACCEPTED_CHIPS",
    "NULL_KEY_MARKER",
    "keep_first",
    "keep_top_ties",
    "max_before_spread",
    "number_rows",
    "number_rows_spread",
    "numeric_text",
    "of_newest_loads",
    "outcome",
    "outcome_points",
    "score_line",
    "season_label",
    "surrogate_key",
    "title_case",
    "top_n",
    "utc_wall_clock",
]
