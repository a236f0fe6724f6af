"""Jobs over landed export lines: cleaning, quarantine, merging and landing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from trendcast.operators import quotes
from trendcast.sources.prices import PriceTable, write_prices
from trendcast.sources.tables import read_table
from trendcast.workspace import new_workspace


def load_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed lines read with their declared schema."""
    return read_table(spark, table_dir, "quote_lines")


def clean_quote_exports(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Clean landed lines into typed daily prices and write them as CSV.

    The clean table is written with header ``symbol,date,close,volume`` to
    ``output`` or a fresh folder under the session's checkpoint root.  The
    returned rows are the written ones, each with the ``line_id`` it came from.
    """
    clean = quotes.clean_quote_lines(load_lines(spark, table_dir))
    path = output or new_workspace(spark, "clean_prices")
    write_prices(clean.select("symbol", "date", "close", "volume"), path)
    return clean.select("line_id", "symbol", "date", "close", "volume")


def _clean_sql(select: str, where: str = "TRUE") -> str:
    return f"""
WITH parts AS (
    SELECT *, string_split(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '","') AS fields
    FROM quote_lines
),
fields AS (
    SELECT *,
           replace(replace(fields[1], '"', ''), chr(65279), '') AS f0,
           len(fields) AS n_fields
    FROM parts
),
dated AS (
    SELECT *,
           CASE WHEN regexp_matches(f0, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$')
                THEN TRY_CAST(regexp_extract(f0, '\\.([0-9]{{4}})$', 1) || '-' ||
                              lpad(regexp_extract(f0, '^[0-9]+\\.([0-9]+)\\.', 1), 2, '0') || '-' ||
                              lpad(regexp_extract(f0, '^([0-9]+)\\.', 1), 2, '0') AS DATE) END AS d
    FROM fields
),
data AS (
    SELECT line_id, file_path, exported_at, landed_at,
           upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
           d AS date,
           replace(replace(replace(fields[2], '"', ''), '.', ''), ',', '.') AS close_text,
           regexp_replace(upper(replace(replace(fields[6], '"', ''), ',', '.')), '^\\s+|\\s+$', '', 'g') AS v
    FROM dated
    WHERE n_fields >= 6 AND d IS NOT NULL
),
parsed AS (
    SELECT *,
           CASE WHEN contains(v, 'B') THEN replace(v, 'B', '') WHEN contains(v, 'M') THEN replace(v, 'M', '')
                WHEN contains(v, 'K') THEN replace(v, 'K', '') ELSE v END AS digits,
           CASE WHEN contains(v, 'B') THEN 1000000000.0::DOUBLE WHEN contains(v, 'M') THEN 1000000.0::DOUBLE
                WHEN contains(v, 'K') THEN 1000.0::DOUBLE ELSE 1.0::DOUBLE END AS factor
    FROM data
),
clean AS (
    SELECT line_id, file_path, exported_at, landed_at, symbol, date,
           CASE WHEN regexp_matches(close_text, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(close_text AS DOUBLE) ELSE 0.0 END AS close,
           CASE WHEN v = '' OR v = 'NAN' THEN 0.0
                WHEN regexp_matches(digits, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(digits AS DOUBLE) * factor ELSE 0.0 END AS volume
    FROM parsed
)
SELECT {select} FROM clean WHERE {where}
"""


CLEAN_QUOTE_EXPORTS_SQL = _clean_sql("line_id, symbol, date, close, volume")


def rejected_quote_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every landed line the cleaning drops, with the reason (empty, short, header, bad_date)."""
    return quotes.rejected_quote_lines(load_lines(spark, table_dir))


REJECTED_QUOTE_LINES_SQL = """
WITH parts AS (
    SELECT *, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS t FROM quote_lines
),
fields AS (
    SELECT *, string_split(t, '","') AS fields FROM parts
),
dated AS (
    SELECT *, replace(replace(fields[1], '"', ''), chr(65279), '') AS f0, len(fields) AS n_fields FROM fields
),
checked AS (
    SELECT *,
           CASE WHEN regexp_matches(f0, '^[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}$')
                THEN TRY_CAST(regexp_extract(f0, '\\.([0-9]{4})$', 1) || '-' ||
                              lpad(regexp_extract(f0, '^[0-9]+\\.([0-9]+)\\.', 1), 2, '0') || '-' ||
                              lpad(regexp_extract(f0, '^([0-9]+)\\.', 1), 2, '0') AS DATE) END AS d
    FROM dated
)
SELECT line_id, file_path, line_no, text,
       CASE WHEN t = '' THEN 'empty'
            WHEN n_fields < 6 THEN 'short'
            WHEN NOT regexp_matches(f0, '[0-9]') THEN 'header'
            ELSE 'bad_date' END AS reason
FROM checked
WHERE NOT (n_fields >= 6 AND d IS NOT NULL)
"""


def merged_prices(spark: SparkSession, table_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert every landed data line into the price table at ``table_path`` and return it."""
    lines = load_lines(spark, table_dir)
    clean = quotes.clean_quote_lines(lines, keep=("exported_at", "landed_at"))
    table = PriceTable(spark, table_path or new_workspace(spark, "price_table"))
    return table.upsert(clean)


def merge_quote_exports(spark: SparkSession, table_dir: str, table_path: str | None = None) -> DataFrame:
    """One price row per symbol and date, the most recent export winning.

    ``table_path`` is the price table to merge into, a new one if it is not given; merging the same
    lines again leaves it unchanged.
    """
    return merged_prices(spark, table_dir, table_path).select("symbol", "date", "close", "volume", "exported_at")


MERGE_QUOTE_EXPORTS_SQL = _clean_sql(
    "symbol, date, arg_max(close, (exported_at, landed_at, line_id)) AS close, "
    "arg_max(volume, (exported_at, landed_at, line_id)) AS volume, max(exported_at) AS exported_at",
    "TRUE GROUP BY symbol, date",
)


def export_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dates whose close differs between exports, with the range and the winning value."""
    clean = quotes.clean_quote_lines(
        load_lines(spark, table_dir), keep=("file_path", "exported_at", "landed_at")
    )
    return quotes.export_revisions(clean)


EXPORT_REVISIONS_SQL = _clean_sql(
    "symbol, date, count(DISTINCT file_path) AS n_files, count(DISTINCT close) AS n_values, "
    "min(close) AS min_close, max(close) AS max_close, "
    "arg_max(close, (exported_at, landed_at, line_id)) AS final_close",
    "TRUE GROUP BY symbol, date HAVING count(DISTINCT close) > 1",
)


def volume_suffixes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct unit suffixes of the volume field, with the number of lines giving each."""
    return quotes.volume_suffixes(load_lines(spark, table_dir))


VOLUME_SUFFIXES_SQL = """
WITH fields AS (
    SELECT string_split(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '","') AS f FROM quote_lines
),
considered AS (
    SELECT regexp_replace(upper(replace(f[6], '"', '')), '^\\s+|\\s+$', '', 'g') AS v
    FROM fields WHERE len(f) >= 6 AND regexp_matches(f[1], '[0-9]')
),
suffixes AS (
    SELECT CASE WHEN v = '-' THEN 'NO_VOLUME'
                WHEN regexp_matches(v, '\\p{L}$') THEN right(v, 1) END AS suffix
    FROM considered
)
SELECT suffix, count(*) AS n_lines FROM suffixes WHERE suffix IS NOT NULL GROUP BY suffix
"""


def landing_file_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivered copy of a file: its line count, ticker and first five lines."""
    return quotes.landing_file_profile(load_lines(spark, table_dir))


LANDING_FILE_PROFILE_SQL = """
SELECT file_path, landed_at,
       mode(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))) AS symbol,
       count(*) AS n_lines,
       list(regexp_replace(text, '^\\s+|\\s+$', '', 'g') ORDER BY line_no) FILTER (WHERE line_no < 5) AS first_lines
FROM quote_lines
GROUP BY file_path, landed_at
"""


def export_file_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per export file: ticker, export time, date range, kept and dropped lines, deliveries."""
    return quotes.export_file_coverage(load_lines(spark, table_dir))


EXPORT_FILE_COVERAGE_SQL = _clean_sql(
    "line_id, date", "TRUE"
).replace("SELECT line_id, date FROM clean WHERE TRUE", "").rstrip() + """,
first_copy AS (
    SELECT file_path, min(landed_at) AS landed_at, count(DISTINCT landed_at) AS n_deliveries
    FROM quote_lines GROUP BY file_path
)
SELECT q.file_path,
       max(upper(regexp_replace(q.symbol, '^\\s+|\\s+$', '', 'g'))) AS symbol,
       max(q.exported_at) AS exported_at,
       min(c.date) AS first_date,
       max(c.date) AS last_date,
       count(c.line_id) AS n_data,
       count(*) - count(c.line_id) AS n_dropped,
       any_value(f.n_deliveries) AS n_deliveries
FROM quote_lines q
JOIN first_copy f ON q.file_path = f.file_path AND q.landed_at = f.landed_at
LEFT JOIN clean c ON q.line_id = c.line_id
GROUP BY q.file_path
"""


def price_versions(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """All values that the merged price table has held and when, so that a backtest sees no later revision.

    The table is written to ``output``, or to a fresh folder under the session's checkpoint root;
    ``operators.quotes.prices_at`` gives the price table of any moment from it.
    """
    clean = quotes.clean_quote_lines(load_lines(spark, table_dir), keep=("exported_at", "landed_at"))
    path = output or new_workspace(spark, "price_versions")
    quotes.price_versions(clean).write.parquet(path)
    return spark.read.parquet(path)


_HELD = "OVER (PARTITION BY symbol, date ORDER BY landed_at RANGE UNBOUNDED PRECEDING)"

PRICE_VERSIONS_SQL = f"""
WITH lines AS ({_clean_sql("symbol, date, landed_at, exported_at, line_id, close, volume")}),
held AS (
    SELECT DISTINCT symbol, date, landed_at,
           arg_max(close, (exported_at, landed_at, line_id)) {_HELD} AS close,
           arg_max(volume, (exported_at, landed_at, line_id)) {_HELD} AS volume
    FROM lines
),
compared AS (
    SELECT *, row_number() OVER w AS n, lag(close) OVER w AS close_before, lag(volume) OVER w AS volume_before
    FROM held WINDOW w AS (PARTITION BY symbol, date ORDER BY landed_at)
)
SELECT symbol, date, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY symbol, date ORDER BY landed_at) AS valid_to, close, volume
FROM compared
WHERE n = 1 OR close IS DISTINCT FROM close_before OR volume IS DISTINCT FROM volume_before
"""
