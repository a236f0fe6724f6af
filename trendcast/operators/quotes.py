"""Landed export lines: splitting, validation, cleaning, quarantine and merging.

An export file is a header line (often behind a byte-order mark) followed by
quoted, comma-separated fields: date ``dd.MM.yyyy``, close, open, high, low,
volume, change.  Decimal commas live inside the quotes, so a line is split on
the three characters ``","``.  Landing keeps one row per line with its file
path, position and delivery times, so every operator here is either a per-line
projection (no shuffle) or an aggregate keyed by symbol and date or by file
with map-side partial aggregation.  Files are never reassembled in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.functions.parsing import (
    parse_day_month_year,
    parse_price,
    parse_volume,
    strip_blanks,
    volume_suffix,
)

FIELD_SEPARATOR = '","'
MIN_FIELDS = 6


def _fields() -> Column:
    return F.split(strip_blanks("text"), FIELD_SEPARATOR, -1)


def _first_field(fields: Column) -> Column:
    return F.translate(F.get(fields, 0), '"\ufeff', "")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (the split line), ``_date_text`` (field 0 unquoted) and ``_date``."""
    staged = lines.withColumn("_fields", _fields())
    staged = staged.withColumn("_date_text", _first_field(F.col("_fields")))
    return staged.withColumn("_date", parse_day_month_year("_date_text"))


def is_data_line() -> Column:
    """At least six fields and a real ``d.M.yyyy`` date in field 0 (needs ``with_fields``)."""
    return (F.size("_fields") >= MIN_FIELDS) & F.col("_date").isNotNull()


def clean_symbol(c: Column | str = "symbol") -> Column:
    """A ticker trimmed of blanks and upper-cased."""
    return F.upper(strip_blanks(c))


def clean_quote_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed daily price rows, one per data line: ``symbol, date, close, volume``.

    Header, short and bad-date lines are dropped; repeats are kept.  Unparseable
    closes and volumes become 0.0.  ``line_id`` leads if the lines have one, and
    ``keep`` names extra landing columns to carry.
    """
    staged = with_fields(lines).where(is_data_line())
    return staged.select(
        *[c for c in ("line_id",) if c in lines.columns],
        clean_symbol("symbol").alias("symbol"),
        F.col("_date").alias("date"),
        parse_price(F.get(F.col("_fields"), 1)).alias("close"),
        parse_volume(F.get(F.col("_fields"), 5)).alias("volume"),
        *keep,
    )


def rejected_quote_lines(lines: DataFrame) -> DataFrame:
    """Every line the cleaning drops, with the first reason that applies.

    ``empty`` (blank line), ``short`` (fewer than six fields: unquoted lines,
    footers), ``header`` (no digit in field 0), else ``bad_date``.
    """
    staged = with_fields(lines).where(~is_data_line())
    reason = (
        F.when(strip_blanks("text") == "", "empty")
        .when(F.size("_fields") < MIN_FIELDS, "short")
        .when(~F.col("_date_text").rlike("[0-9]"), "header")
        .otherwise("bad_date")
    )
    return staged.select("line_id", "file_path", "line_no", "text", reason.alias("reason"))


def volume_suffixes(lines: DataFrame) -> DataFrame:
    """Distinct unit suffixes of the volume field with the number of lines giving each.

    Considers lines with at least six fields whose field 0 holds a digit (dates
    are not checked).  Upper-cased, so ``m`` and ``M`` are one suffix.
    """
    fields = _fields()
    staged = lines.select(fields.alias("_f"))
    considered = staged.where((F.size("_f") >= MIN_FIELDS) & F.get(F.col("_f"), 0).rlike("[0-9]"))
    return (
        considered.select(volume_suffix(F.get(F.col("_f"), 5)).alias("suffix"))
        .where(F.col("suffix").isNotNull())
        .groupBy("suffix")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


# Which line wins for a symbol and date: the newest export, then the latest
# delivery, then the largest landing id.
WINNER_ORDER = ("exported_at", "landed_at", "line_id")


def merge_clean_lines(clean: DataFrame) -> DataFrame:
    """One row per ``(symbol, date)`` from the winning line (see ``WINNER_ORDER``).

    ``clean`` carries ``symbol, date, close, volume, exported_at, landed_at,
    line_id``.  The reduction is a max over a struct, which is associative,
    commutative and idempotent: merging in any order, or merging the same lines
    twice, gives the same table, and partial aggregation collapses re-exported
    history map-side.
    """
    winner = F.max(F.struct(*WINNER_ORDER, "close", "volume")).alias("_w")
    return clean.groupBy("symbol", "date").agg(winner).select(
        "symbol",
        "date",
        F.col("_w.close").alias("close"),
        F.col("_w.volume").alias("volume"),
        F.col("_w.exported_at").alias("exported_at"),
        F.col("_w.landed_at").alias("landed_at"),
        F.col("_w.line_id").alias("line_id"),
    )


def export_revisions(clean: DataFrame) -> DataFrame:
    """Dates whose close differs between data lines of the same symbol.

    ``n_files``, ``n_values``, ``min_close``, ``max_close`` and ``final_close``
    (the close the merge keeps).  Pairs whose lines all agree are absent.
    """
    winner = F.max(F.struct(*WINNER_ORDER, "close"))
    return (
        clean.groupBy("symbol", "date")
        .agg(
            F.count_distinct("file_path").alias("n_files"),
            F.count_distinct("close").alias("n_values"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            winner["close"].alias("final_close"),
        )
        .where(F.col("n_values") > 1)
    )


def landing_file_profile(lines: DataFrame, n: int = 5) -> DataFrame:
    """Per delivered copy of a file: line count, the first ``n`` trimmed lines, the ticker.

    A copy is a ``(file_path, landed_at)``; only the first ``n`` lines of each
    copy are collected, so the preview is bounded whatever the file size.
    """
    first = F.when(F.col("line_no") < n, F.struct("line_no", strip_blanks("text").alias("t")))
    return (
        lines.groupBy("file_path", "landed_at")
        .agg(
            F.mode(clean_symbol("symbol"), True).alias("symbol"),
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_list(first)).alias("_first"),
        )
        .select(
            "file_path",
            "landed_at",
            "symbol",
            "n_lines",
            F.transform("_first", lambda s: s["t"]).alias("first_lines"),
        )
    )


def export_file_coverage(lines: DataFrame) -> DataFrame:
    """Per file path: ticker, export time, date range and kept/dropped line counts.

    Repeated deliveries count once (the earliest copy); ``n_deliveries`` counts
    the distinct delivery times.  Profiled per copy first, then the earliest copy
    is picked per path from the small per-copy table.
    """
    staged = with_fields(lines).withColumn("_data", is_data_line())
    copies = staged.groupBy("file_path", "landed_at").agg(
        F.max(clean_symbol("symbol")).alias("symbol"),
        F.max("exported_at").alias("exported_at"),
        F.min(F.when(F.col("_data"), F.col("_date"))).alias("first_date"),
        F.max(F.when(F.col("_data"), F.col("_date"))).alias("last_date"),
        F.count_if(F.col("_data")).alias("n_data"),
        F.count_if(~F.col("_data")).alias("n_dropped"),
    )
    earliest = F.min(
        F.struct("landed_at", "symbol", "exported_at", "first_date", "last_date", "n_data", "n_dropped")
    ).alias("_c")
    return copies.groupBy("file_path").agg(earliest, F.count(F.lit(1)).alias("n_deliveries")).select(
        "file_path",
        "_c.symbol",
        "_c.exported_at",
        "_c.first_date",
        "_c.last_date",
        "_c.n_data",
        "_c.n_dropped",
        "n_deliveries",
    )


def price_versions(clean: DataFrame) -> DataFrame:
    """Every close and volume that the merged table has held for a symbol and date, and from when to when.

    ``clean`` is as for ``merge_clean_lines``.  ``valid_from`` is the landing that brought the values and
    ``valid_to`` the one that replaced them, NULL while they hold.  Lines of one landing count together; a
    landing that changes neither value starts no version.
    """
    landed = clean.groupBy("symbol", "date", "landed_at").agg(F.max(F.struct(*WINNER_ORDER, "close", "volume")).alias("line"))
    # A window holds one row per landing of a trading day, however large the table is.
    day = Window.partitionBy("symbol", "date").orderBy("landed_at")
    held = F.max("line").over(day.rowsBetween(Window.unboundedPreceding, 0))
    values = landed.select("symbol", "date", "landed_at", held.alias("held")).select(
        "symbol", "date", "landed_at", F.struct("held.close", "held.volume").alias("values")
    )
    changed = values.withColumn("before", F.lag("values").over(day)).where(~F.col("values").eqNullSafe(F.col("before")))
    return changed.select(
        "symbol", "date", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(day).alias("valid_to"),
        "values.close", "values.volume",
    )


def prices_at(versions: DataFrame, when: dt.datetime) -> DataFrame:
    """The price table as it stood at ``when``: ``symbol, date, close, volume``."""
    holds = (F.col("valid_from") <= F.lit(when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(when)))
    return versions.where(holds).select("symbol", "date", "close", "volume")
