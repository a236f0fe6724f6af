"""Price data as it lies on disk: downloaded export files and ordinary price CSV files, one per series.

Both readers take a folder (or one file), look into its subfolders, and work on lines, so files may be of
any size and are split between tasks.  A series is named by its files: a folder ``symbol=<name>`` anywhere
in the path, else the file's own name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.parsing import strip_blanks

#: Exports are called ``<ticker>_<anything>``.
EXPORT_NAME = r"^([^_.]+)"
#: A price file is called like its series, apart from the extensions.
PRICE_FILE_NAME = r"^(.*?)(?:\.(?:csv|txt|gz|bz2|zst))*$"

#: Header names of each column, in lower case.
PRICE_HEADERS = {
    "symbol": ("symbol",),
    "date": ("date", "data"),
    "close": ("close", "fechamento"),
    "volume": ("volume",),
}


def _unescaped(c: Column) -> Column:
    """``%20`` and the like as characters; ``+`` is an ordinary character in a path."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def series_name(path: Column, file_name: str) -> Column:
    """The series a file belongs to; ``file_name`` is the pattern whose first group names it in a file name."""
    folder = F.regexp_extract(path, r"/symbol=([^/]*)/", 1)
    name = F.regexp_extract(_unescaped(F.element_at(F.split(path, "/"), -1)), file_name, 1)
    # The path is escaped once as an address, and the value once more when it became a folder's name.
    return F.when(folder != "", _unescaped(_unescaped(folder))).otherwise(name)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("recursiveFileLookup", True).schema("value string").text(path)
    return lines.select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file_path"))


def scan_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the export files below ``path``: (symbol, file_path, text).

    Lines end at a line feed, a carriage return or both.  They come in no particular order, headers and
    empty lines included; ``clean_quote_lines`` tells data lines by their fields, not by their place.
    """
    return _lines(spark, path).select(series_name(F.col("file_path"), EXPORT_NAME).alias("symbol"), "file_path", "text")


def _position(names: Column, wanted: Sequence[str]) -> Column:
    """0-based place of the first of ``wanted`` among a header's names, null if there is none."""
    places = [F.array_position(names, name) for name in wanted]
    return F.coalesce(*[F.when(place > 0, (place - 1).cast("int")) for place in places])


def _header_places(text: Column, headers: Mapping[str, Sequence[str]]) -> Column:
    """Where a header line has each column; null for a line that doesn't name a date and a close."""
    plain = F.lower(F.translate(text, '"﻿', ""))
    names = F.transform(F.split(plain, ","), lambda name: strip_blanks(name))
    places = F.struct(*[_position(names, wanted).alias(column) for column, wanted in headers.items()])
    return F.when(places["date"].isNotNull() & places["close"].isNotNull(), places)


def _field(fields: Column, place: Column) -> Column:
    text = strip_blanks(F.translate(F.get(fields, place), '"', ""))
    return F.when(text != "", text)


def scan_price_files(
    spark: SparkSession, path: str, headers: Mapping[str, Sequence[str]] = PRICE_HEADERS
) -> DataFrame:
    """The price table in the CSV files below ``path``: (symbol, date, close, volume), one row per data line.

    Each file has a header that names its columns, in any order; others are ignored, and a missing volume is
    null.  Without a symbol column the series is named by the file.  Fields are ISO dates and numbers with a
    decimal point; an empty one is null.  Repeated lines are kept.

    The job stops with the file and the text if a date isn't a real calendar date, if a file has no header,
    or if two headers in it disagree; a text that is no number stops it too.
    """
    lines = _lines(spark, path).where(strip_blanks("text") != "").withColumn("header", _header_places(F.col("text"), headers))
    # A file may be split between tasks, so its header travels by a join, one small row per file.
    layouts = (
        lines.where("header is not null")
        .groupBy(F.col("file_path").alias("file"))
        .agg(F.min("header").alias("at"), (F.min("header") != F.max("header")).alias("mixed"))
    )
    rows = lines.where("header is null").join(layouts, F.col("file_path") == F.col("file"), "left")
    fields = F.split("text", ",", -1)
    text = _field(fields, F.col("at.date"))
    date = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    stop = lambda *parts: F.raise_error(F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])).cast("boolean")
    # A filter is never pruned, so bad input stops jobs that don't read the date as well.
    sound = (
        F.when(F.col("at").isNull(), stop("no header names a date and a close in ", F.col("file_path")))
        .when(F.col("mixed"), stop("headers with different columns in ", F.col("file_path")))
        .when(text.isNotNull() & date.isNull(), stop("invalid date '", text, "' in ", F.col("file_path")))
        .otherwise(True)
    )
    named = series_name(F.col("file_path"), PRICE_FILE_NAME)
    own = F.translate(F.get(fields, F.col("at.symbol")), '"', "") if "symbol" in headers else F.lit(None)
    return rows.where(sound).select(
        F.coalesce(own, named).alias("symbol"),
        date.alias("date"),
        _field(fields, F.col("at.close")).cast("double").alias("close"),
        _field(fields, F.col("at.volume")).cast("double").alias("volume"),
    )
