"""Report formatting: direction arrows, day/month/year dates, exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction names shown on the trend report: up (ALTA) and down (BAIXA).
UP = "↑ ALTA"
DOWN = "↓ BAIXA"

# Marks for a called (hit) and a missed direction on the scorecard.
HIT = "✅"
MISS = "❌"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def direction_arrow(c: Column | str, up: str = UP, down: str = DOWN) -> Column:
    """1 becomes the up arrow, 0 the down arrow, anything else NULL."""
    c = _col(c)
    return F.when(c == 1, F.lit(up)).when(c == 0, F.lit(down))


def format_day_month_year(c: Column | str) -> Column:
    """A date as zero-padded ``dd/MM/yyyy``."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def hit_mark(prediction: Column | str, label: Column | str) -> Column:
    """A check mark for a called direction, a cross for a miss, NULL when unscored."""
    p, y = _col(prediction), _col(label)
    return F.when(p.isNull(), F.lit(None).cast("string")).when(p == y, F.lit(HIT)).otherwise(F.lit(MISS))


def percent_text(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` as text with two decimals and a ``%``.

    Rounds half to even on the exact fraction, in integer arithmetic, so
    ``23/30`` is ``76.67%`` and no binary floating-point tie can flip a digit.
    NULL when the denominator is 0 or NULL.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    scaled = num * F.lit(10000)
    whole = F.floor(scaled / den).cast("long")
    rest = scaled - whole * den
    up = (rest * 2 > den) | ((rest * 2 == den) & (F.pmod(whole, F.lit(2)) == 1))
    hundredths = whole + F.when(up, 1).otherwise(0)
    text = F.format_string(
        "%d.%02d%%", F.floor(hundredths / 100).cast("long"), F.pmod(hundredths, F.lit(100))
    )
    return F.when(den > 0, text)
