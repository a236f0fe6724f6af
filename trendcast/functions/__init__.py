"""Column expressions: text parsing of locale-formatted exports and report formatting."""

from trendcast.functions.formatting import (
    DOWN,
    UP,
    direction_arrow,
    format_day_month_year,
    hit_mark,
    percent_text,
)
from trendcast.functions.parsing import (
    parse_day_month_year,
    parse_price,
    parse_volume,
    strip_blanks,
    volume_suffix,
)

__all__ = [
    "DOWN",
    "UP",
    "direction_arrow",
    "format_day_month_year",
    "hit_mark",
    "percent_text",
    "parse_day_month_year",
    "parse_price",
    "parse_volume",
    "strip_blanks",
    "volume_suffix",
]
