"""Jobs over the raw lines of the monthly CSV extracts: typed reads under the three
reading rules, the bad-line report, previews, landing plain copies and the yellow
CSV ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import run_folder
from meterline.sources import csv_lines
from meterline.sources.tables import read_table
from meterline.sources.trips import YELLOW_COLUMNS, file_name, without_gz

LINES_TABLE = "trip_csv_lines"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LINES_TABLE)


def csv_typed_scan(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Good lines of every extract typed by header name; bad lines go to the quarantine
    table ``<warehouse>/csv_quarantine`` (file, line number, column and reason)."""
    return typed_or_quarantined(_lines(spark, base_dir), warehouse or run_folder(spark, "csv-typed"))


def typed_or_quarantined(lines: DataFrame, warehouse: str, closed_quotes: bool = False) -> DataFrame:
    """Good ``lines`` typed by header name. All are parsed once into ``<warehouse>/csv_checked``;
    from there the bad ones replace the table ``<warehouse>/csv_quarantine``."""
    spark = lines.sparkSession
    checked = csv_lines.checked_by_header(lines, closed_quotes)
    path = f"{warehouse}/csv_checked"
    checked.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path)
    (stored.where(F.col("_bad_reason").isNotNull())
     .select("source_file", "line_no", F.col("_bad_column").alias("column_name"),
             F.col("_bad_reason").alias("reason"))
     .write.mode("overwrite").parquet(f"{warehouse}/csv_quarantine"))
    return (stored.where(F.col("_bad_reason").isNull())
            .select("source_file", "line_no", "service", *csv_lines.TYPED_COLUMNS))


def csv_bad_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bad data line with the first reason it fails the header-based reading."""
    return csv_lines.bad_lines(_lines(spark, base_dir))


def csv_strict_scan(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows of the extracts that pass the strict positional reading, whole files only.
    Each rejected file is reported with its first bad line in
    ``<warehouse>/csv_strict_rejected``."""
    warehouse = warehouse or run_folder(spark, "csv-strict")
    accepted, rejected = csv_lines.strict_scan(_lines(spark, base_dir), f"{warehouse}/csv_strict_lines")
    rejected.write.mode("overwrite").parquet(f"{warehouse}/csv_strict_rejected")
    return accepted


def csv_external_table(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                       view_name: str = "trip_csv_external") -> DataFrame:
    """Declare (replacing any earlier declaration) a view over the extracts read by
    position with extra trailing values ignored; files with short rows or bad values
    are left out and reported in ``<warehouse>/csv_external_rejected``."""
    warehouse = warehouse or run_folder(spark, "csv-external")
    accepted, rejected = csv_lines.external_scan(_lines(spark, base_dir), f"{warehouse}/csv_external_lines")
    rejected.write.mode("overwrite").parquet(f"{warehouse}/csv_external_rejected")
    accepted.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def file_preview(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` data lines of each extract (line 0, the header, excluded),
    unparsed. The line-number range is pushed to the Parquet scan."""
    lines = _lines(spark, base_dir)
    return (lines.where((F.col("line_no") >= 1) & (F.col("line_no") <= n))
            .select("source_file", "line_no", "line"))


FILE_PREVIEW_SQL = """
SELECT source_file, line_no, line FROM trip_csv_lines WHERE line_no BETWEEN 1 AND 100
"""


def raw_landing(spark: SparkSession, base_dir: str, landing: str | None = None) -> DataFrame:
    """Keep every extract as an uncompressed plain copy under ``landing``: one text file
    per source file (named by the source path without '.gz'), lines in file order,
    byte for byte. Landing a file again replaces its copy and leaves other files'
    copies alone (dynamic partition overwrite). Returns the landed lines."""
    landing = landing or run_folder(spark, "landing")
    lines = _lines(spark, base_dir).select(
        without_gz(F.col("source_file")).alias("landed_file"), "line_no", "line")
    (lines.repartition("landed_file").sortWithinPartitions("landed_file", "line_no")
     .select("landed_file", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landed_file").text(landing))
    return lines


RAW_LANDING_SQL = """
SELECT regexp_replace(source_file, '\\.gz$', '') AS landed_file, line_no, line
FROM trip_csv_lines
"""


def ingest_yellow_csv(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                      batch_size: int = 100_000) -> DataFrame:
    """Load the yellow extracts into a replaced table of typed trips.

    Lines are parsed once into ``<warehouse>/yellow_csv_checked``; bad lines go to
    ``<warehouse>/yellow_csv_rejects``
    with file, line number and reason; good lines are written to
    ``<warehouse>/yellow_taxi_data`` (replaced on every run) with ``index`` = position
    in the file minus the header, at most ``batch_size`` rows per file written. Rows
    loaded per file and in total go to ``<warehouse>/yellow_csv_load_report``.
    """
    warehouse = warehouse or run_folder(spark, "yellow-csv")
    lines = _lines(spark, base_dir)
    yellow = lines.where(file_name(F.col("source_file")).startswith("yellow_"))
    parsed = csv_lines.checked_by_header(yellow)
    staging = f"{warehouse}/yellow_csv_checked"
    parsed.write.mode("overwrite").parquet(staging)
    checked = spark.read.schema(parsed.schema).parquet(staging)
    (checked.where(F.col("_bad_reason").isNotNull())
     .select("source_file", "line_no", F.col("_bad_column").alias("column_name"),
             F.col("_bad_reason").alias("reason"))
     .write.mode("overwrite").parquet(f"{warehouse}/yellow_csv_rejects"))
    typed_name = {c: c.replace("tpep_", "") for c in YELLOW_COLUMNS}
    good = checked.where(F.col("_bad_reason").isNull()).select(
        *[F.col(typed_name[c]).alias(c) for c in YELLOW_COLUMNS],
        "source_file", (F.col("line_no") - 1).alias("index"))
    path = f"{warehouse}/yellow_taxi_data"
    good.write.mode("overwrite").option("maxRecordsPerFile", batch_size).parquet(path)
    table = spark.read.schema(good.schema).parquet(path)
    per_file = table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    total = table.agg(F.lit(None).cast("string").alias("source_file"), F.count(F.lit(1)).alias("rows"))
    per_file.unionByName(total).write.mode("overwrite").parquet(f"{warehouse}/yellow_csv_load_report")
    return table


# ---------------------------------------------------------------- reference SQL (DuckDB)

# CTEs ending in ``fields``: every line's raw fields (quotes still on) with their
# 0-based position; a comma splits when an even number of quotes precedes it.
_FIELDS_SQL = """
lines AS (SELECT DISTINCT source_file, line_no, line FROM trip_csv_lines),
pieces AS (SELECT source_file, line_no, unnest(string_split(line, ',')) AS piece,
                  unnest(generate_series(1, len(string_split(line, ',')))) AS i FROM lines),
quoted AS (SELECT *, SUM(length(piece) - length(replace(piece, '"', '')))
                      OVER (PARTITION BY source_file, line_no ORDER BY i ROWS UNBOUNDED PRECEDING) AS cq
           FROM pieces),
grouped AS (SELECT *, COALESCE(SUM(CASE WHEN cq % 2 = 0 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY source_file, line_no ORDER BY i
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fid
            FROM quoted),
fields AS (SELECT source_file, line_no, fid, string_agg(piece, ',' ORDER BY i) AS raw
           FROM grouped GROUP BY 1, 2, 3)"""


def _typed_lines_sql() -> str:
    """CTEs ending in ``typed_fields`` (one row per data field with a known column:
    source_file, line_no, fid, name, int_value, dbl_value, ts_value, text_value, reason)
    and ``line_status`` (one row per data line: source_file, line_no, service,
    count_bad). Fields split at commas with an even number of quotes before them."""
    ints = ", ".join(f"'{c}'" for c in csv_lines.INTEGER_COLUMNS)
    dbls = ", ".join(f"'{c}'" for c in csv_lines.DOUBLE_COLUMNS)
    number = r"[+-]?(\d+\.?\d*|\.\d+)"
    stamp = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
    return f"""
{_FIELDS_SQL.strip()},
unquoted AS (SELECT source_file, line_no, fid,
                    CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                         THEN substr(raw, 2, length(raw) - 2) ELSE raw END AS v
             FROM fields),
header AS (SELECT source_file, fid,
                  CASE WHEN v IN ('tpep_pickup_datetime', 'lpep_pickup_datetime') THEN 'pickup_datetime'
                       WHEN v IN ('tpep_dropoff_datetime', 'lpep_dropoff_datetime') THEN 'dropoff_datetime'
                       ELSE v END AS name
           FROM unquoted WHERE line_no = 0),
header_size AS (SELECT source_file, COUNT(*) AS n FROM header GROUP BY 1),
line_size AS (SELECT source_file, line_no, COUNT(*) AS n FROM unquoted WHERE line_no >= 1 GROUP BY 1, 2),
line_status AS (SELECT l.source_file, l.line_no,
                       NULLIF(regexp_extract(regexp_extract(l.source_file, '([^/]*)$', 1), '^(yellow|green)_', 1), '') AS service,
                       h.n IS NULL AS no_header, h.n IS NULL OR l.n <> h.n AS count_bad
                FROM line_size l LEFT JOIN header_size h USING (source_file)),
data AS (SELECT d.source_file, d.line_no, d.fid, h.name, NULLIF(d.v, '') AS v
         FROM unquoted d JOIN header h ON d.source_file = h.source_file AND d.fid = h.fid
         WHERE d.line_no >= 1 AND h.name IN ({ints}, {dbls}, 'pickup_datetime', 'dropoff_datetime', 'store_and_fwd_flag')),
typed_fields AS (
  SELECT source_file, line_no, fid, name,
         CASE WHEN name IN ({ints}) AND regexp_full_match(v, '{number}')
                   AND TRY_CAST(v AS DECIMAL(38,18)) = floor(TRY_CAST(v AS DECIMAL(38,18)))
              THEN TRY_CAST(TRY_CAST(v AS DECIMAL(38,18)) AS BIGINT) END AS int_value,
         CASE WHEN name IN ({dbls}) AND regexp_full_match(v, '{number}') THEN TRY_CAST(v AS DOUBLE) END AS dbl_value,
         CASE WHEN name IN ('pickup_datetime', 'dropoff_datetime') AND regexp_full_match(v, '{stamp}')
              THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') END AS ts_value,
         CASE WHEN name = 'store_and_fwd_flag' THEN v END AS text_value,
         CASE WHEN v IS NULL THEN NULL
              WHEN name IN ({ints}) AND NOT regexp_full_match(v, '{number}') THEN 'not_a_number'
              WHEN name IN ({ints}) AND TRY_CAST(v AS DECIMAL(38,18)) <> floor(TRY_CAST(v AS DECIMAL(38,18))) THEN 'fraction'
              WHEN name IN ({dbls}) AND NOT regexp_full_match(v, '{number}') THEN 'not_a_number'
              WHEN name IN ('pickup_datetime', 'dropoff_datetime')
                   AND (NOT regexp_full_match(v, '{stamp}') OR try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NULL)
                   THEN 'bad_timestamp'
         END AS reason
  FROM data)"""


def _typed_select_sql() -> str:
    cols = []
    for c in csv_lines.TYPED_COLUMNS:
        if c in csv_lines.INTEGER_COLUMNS:
            src = "int_value"
        elif c in csv_lines.DOUBLE_COLUMNS:
            src = "dbl_value"
        elif c in csv_lines.TIMESTAMP_COLUMNS:
            src = "ts_value"
        else:
            src = "text_value"
        cols.append(f"MAX(CASE WHEN f.name = '{c}' THEN f.{src} END) AS {c}")
    return ",\n       ".join(cols)


_GOOD_LINES_SQL = """
first_bad AS (SELECT source_file, line_no, arg_min(name, fid) AS column_name, arg_min(reason, fid) AS reason
              FROM typed_fields WHERE reason IS NOT NULL GROUP BY 1, 2),
good AS (SELECT s.source_file, s.line_no, s.service FROM line_status s
         LEFT JOIN first_bad b USING (source_file, line_no)
         WHERE NOT s.count_bad AND b.reason IS NULL)"""

CSV_TYPED_SCAN_SQL = f"""
WITH {_typed_lines_sql().strip()},
{_GOOD_LINES_SQL.strip()}
SELECT g.source_file, g.line_no, g.service,
       {_typed_select_sql()}
FROM good g LEFT JOIN typed_fields f ON g.source_file = f.source_file AND g.line_no = f.line_no
GROUP BY g.source_file, g.line_no, g.service
"""

CSV_BAD_LINE_REPORT_SQL = f"""
WITH {_typed_lines_sql().strip()},
{_GOOD_LINES_SQL.strip()}
SELECT s.source_file, s.line_no,
       CASE WHEN s.count_bad THEN NULL ELSE b.column_name END AS column_name,
       CASE WHEN s.no_header THEN 'no_header' WHEN s.count_bad THEN 'field_count' ELSE b.reason END AS reason
FROM line_status s LEFT JOIN first_bad b USING (source_file, line_no)
WHERE s.count_bad OR b.reason IS NOT NULL
"""

INGEST_YELLOW_CSV_SQL = f"""
WITH typed AS ({CSV_TYPED_SCAN_SQL.strip()})
SELECT {", ".join(("pickup_datetime AS tpep_pickup_datetime" if c == "tpep_pickup_datetime" else
                   "dropoff_datetime AS tpep_dropoff_datetime" if c == "tpep_dropoff_datetime" else c)
                  for c in YELLOW_COLUMNS)},
       source_file, line_no - 1 AS index
FROM typed WHERE service = 'yellow'
"""


def _positional_sql(strict: bool) -> str:
    """Reference SQL for the positional readings (strict, or ignoring extra values)."""
    from meterline.sources.trips import GREEN_COLUMNS

    types = csv_lines.STRICT_TYPES if strict else csv_lines.EXTERNAL_TYPES
    number_type = "DOUBLE" if strict else "DECIMAL(38,9)"

    def common(c: str) -> str:
        return c[5:] if c[:5] in ("tpep_", "lpep_") else c

    layout = ", ".join([f"('yellow', {i}, '{common(c)}')" for i, c in enumerate(YELLOW_COLUMNS)]
                       + [f"('green', {i}, '{common(c)}')" for i, c in enumerate(GREEN_COLUMNS)])
    kinds = {c: types.get(c, "timestamp" if c in csv_lines.TIMESTAMP_COLUMNS else "number")
             for c in csv_lines.TYPED_COLUMNS}
    sql_type = {"text": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "number": number_type,
                "timestamp": "TIMESTAMP"}
    number = r"[+-]?(\d+\.?\d*|\.\d+)"
    integer = r"[+-]?\d+"
    stamp = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

    def value(kind: str) -> str:
        if kind == "text":
            return "t"
        if kind in ("int", "bigint"):
            return f"CASE WHEN regexp_full_match(t, '{integer}') THEN TRY_CAST(t AS {sql_type[kind]}) END"
        if kind == "timestamp":
            return f"CASE WHEN regexp_full_match(t, '{stamp}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END"
        return f"CASE WHEN regexp_full_match(t, '{number}') THEN TRY_CAST(t AS {number_type}) END"

    text = ("CASE WHEN raw = '\"\"' THEN '' ELSE NULLIF(CASE WHEN length(raw) >= 2 AND starts_with(raw, '\"') "
            "AND ends_with(raw, '\"') THEN substr(raw, 2, length(raw) - 2) ELSE raw END, '') END") if strict else (
            "NULLIF(CASE WHEN length(raw) >= 2 AND starts_with(raw, '\"') AND ends_with(raw, '\"') "
            "THEN substr(raw, 2, length(raw) - 2) ELSE raw END, '')")
    width_bad = "n <> width" if strict else "n < width"
    pivots = ",\n       ".join(
        f"CAST(MAX(CASE WHEN v.name = '{c}' THEN v.value_{kinds[c]} END) AS {sql_type[kinds[c]]}) AS {c}"
        for c in csv_lines.TYPED_COLUMNS)
    value_cols = ", ".join(f"{value(k)} AS value_{k}" for k in sorted(set(kinds.values())))
    failed = " OR ".join(f"(kind = '{k}' AND t IS NOT NULL AND value_{k} IS NULL)"
                         for k in sorted(set(kinds.values())) if k != "text")
    kind_case = " ".join(f"WHEN '{c}' THEN '{k}'" for c, k in kinds.items())
    return f"""
WITH {_FIELDS_SQL.strip()},
layout(service, fid, name) AS (VALUES {layout}),
data_lines AS (SELECT source_file, line_no,
                      NULLIF(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(yellow|green)_', 1), '') AS service,
                      COUNT(*) AS n FROM fields WHERE line_no >= 1 GROUP BY 1, 2),
widths AS (SELECT *, CASE WHEN service = 'yellow' THEN {len(YELLOW_COLUMNS)} ELSE 20 END AS width FROM data_lines),
texts AS (SELECT f.source_file, f.line_no, l.name, CASE l.name {kind_case} END AS kind, {text} AS t
          FROM fields f JOIN widths w USING (source_file, line_no)
          JOIN layout l ON l.service = COALESCE(w.service, 'green') AND l.fid = f.fid
          WHERE f.line_no >= 1),
v AS (SELECT *, {value_cols} FROM texts),
bad_lines AS (SELECT source_file, line_no FROM widths WHERE {width_bad}
              UNION SELECT source_file, line_no FROM v WHERE {failed}),
rejected AS (SELECT DISTINCT source_file FROM bad_lines)
SELECT w.source_file, w.line_no, w.service,
       {pivots}
FROM widths w LEFT JOIN v ON w.source_file = v.source_file AND w.line_no = v.line_no
WHERE w.source_file NOT IN (SELECT source_file FROM rejected)
GROUP BY w.source_file, w.line_no, w.service
"""


CSV_STRICT_SCAN_SQL = _positional_sql(strict=True)
CSV_EXTERNAL_TABLE_SQL = _positional_sql(strict=False)
