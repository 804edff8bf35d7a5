"""Parsing raw lines of the monthly CSV extracts.

The input is one row per line of each extract: ``source_file``, ``line_no`` (0-based)
and ``line``. Fields split on commas outside double quotes, and one pair of enclosing
quotes is removed from a field. Three reading rules exist:

- by header (``typed_scan``): line 0 names the columns, fields are matched by name,
  an integer column accepts ``1.0`` but not ``1.5``; bad lines are set aside;
- by position, strict (``strict_scan``): the service's standard layout, exact field
  count, plain integers only, a quoted empty ``""`` is an empty string; a file with any
  bad line is rejected whole;
- by position, lenient on width (``external_scan``): extra trailing values are ignored,
  short rows and bad values reject the file.

All parsing is column expressions (regular-expression split, array lookups, try-casts)
evaluated inside Spark's generated code; the only join attaches each file's header,
a table with one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.broadcast import broadcast_if_small
from meterline.operators.parallelism import spread
from meterline.session import run_folder
from meterline.sources.trips import GREEN_COLUMNS, YELLOW_COLUMNS, file_name

# A comma outside double quotes has an even number of quotes before it. Java patterns
# cannot look behind without bound, so lines are split reversed, where the same comma
# has an even number of quotes after it.
# The possessive quantifiers keep matching from recursing once for each quoted piece.
FIELD_SPLIT_REVERSED = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
PLAIN_INTEGER = r"^[+-]?\d+$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Headers are one row per file; far more files than this are joined without broadcast.
MAX_BROADCAST_FILES = 200_000

INTEGER_COLUMNS = ("VendorID", "passenger_count", "RatecodeID", "PULocationID",
                   "DOLocationID", "payment_type", "trip_type")
DOUBLE_COLUMNS = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                  "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
                  "congestion_surcharge")
TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
TEXT_COLUMNS = ("store_and_fwd_flag",)

# Output columns of the typed scans, after source_file, line_no and service.
TYPED_COLUMNS = [
    "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge",
]


def split_fields(line: Column) -> Column:
    """Raw fields of a line (quotes still on), empty fields kept: the line splits at
    every comma with an even number of double quotes before it."""
    pieces = F.split(F.reverse(line), FIELD_SPLIT_REVERSED, -1)
    return F.transform(F.reverse(pieces), lambda p: F.reverse(p))


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.regexp_replace(field, r'(?s)^"(.*)"$', "$1")


def service_of(source_file: Column) -> Column:
    """'yellow' or 'green' from the file name after the last '/'."""
    return F.nullif(F.regexp_extract(file_name(source_file), r"^(yellow|green)_", 1), F.lit(""))


def _timestamp(v: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as timestamp_ntz; NULL when the text is not such a
    timestamp or names no real time (month 13, February 30)."""
    ok = v.rlike(TIMESTAMP_TEXT) & (F.substring(v, 18, 2).cast("int") < 60)
    ts = F.try_make_timestamp_ntz(
        F.substring(v, 1, 4).cast("int"), F.substring(v, 6, 2).cast("int"),
        F.substring(v, 9, 2).cast("int"), F.substring(v, 12, 2).cast("int"),
        F.substring(v, 15, 2).cast("int"), F.substring(v, 18, 2).cast("decimal(8,6)"))
    return F.when(ok, ts)


def _empty_to_null(v: Column) -> Column:
    return F.when(v != "", v)


# ---------------------------------------------------------------- by header


def _header_position(header: Column, name: str) -> Column:
    """1-based position of a typed column in the file's header (0 when absent);
    pickup and dropoff match the tpep_ or lpep_ name."""
    if name in TIMESTAMP_COLUMNS:
        return F.greatest(F.array_position(header, "tpep_" + name),
                          F.array_position(header, "lpep_" + name)).cast("int")
    return F.array_position(header, name).cast("int")


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines (line_no >= 1) with their file's unquoted header fields attached (NULL for a
    file without line 0), the unquoted fields of the line, and the service."""
    parsed = spread(lines).select("source_file", "line_no", "line",
                          F.transform(split_fields(F.col("line")), unquote).alias("_fields"))
    headers = (parsed.where(F.col("line_no") == 0)
               .select("source_file", F.col("_fields").alias("_header")))
    data = parsed.where(F.col("line_no") >= 1)
    return (data.join(broadcast_if_small(headers, MAX_BROADCAST_FILES), "source_file", "left")
            .withColumn("service", service_of(F.col("source_file"))))


def checked_by_header(lines: DataFrame, closed_quotes: bool = False) -> DataFrame:
    """Every data line with its typed values and ``_bad_column`` / ``_bad_reason``
    (NULL for a good line): the first failing check. A file without a header comes first
    (``no_header``), then the field count, then columns in the file's header order. With
    ``closed_quotes`` a line whose last quote is never closed is bad (``open_quote``), too.

    The work is laid out as successive projections (header positions, then raw field
    text, then parsed numbers, then values and reasons), each referring to the
    previous one's columns. Every expression is then evaluated once per line and the
    generated code of each step stays small enough to be compiled.
    """
    data = with_headers(lines)
    header, fields = F.col("_header"), F.col("_fields")
    keys = ["source_file", "line_no", "service"]
    names = TYPED_COLUMNS
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    line_reason = (F.when(header.isNull(), "no_header")
                   .when(F.lit(closed_quotes) & (quotes % 2 == 1), "open_quote")
                   .when(F.size(fields) != F.size(header), "field_count"))
    positions = data.select(*keys, line_reason.alias("_line_reason"), "_fields",
                            *[_header_position(header, n).alias(f"_p_{n}") for n in names])
    raws = positions.select(
        *keys, "_line_reason", *[f"_p_{n}" for n in names],
        *[_empty_to_null(F.when(F.col(f"_p_{n}") > 0, F.get(F.col("_fields"), F.col(f"_p_{n}") - 1)))
          .alias(f"_r_{n}") for n in names])
    parsed = []
    for n in names:
        raw = F.col(f"_r_{n}")
        if n in INTEGER_COLUMNS:
            parsed.append(F.when(raw.rlike(DECIMAL_NUMBER), raw.try_cast("decimal(38,18)")).alias(f"_n_{n}"))
        elif n in DOUBLE_COLUMNS:
            parsed.append(F.when(raw.rlike(DECIMAL_NUMBER), raw.try_cast("double")).alias(f"_n_{n}"))
        elif n in TIMESTAMP_COLUMNS:
            parsed.append(_timestamp(raw).alias(f"_n_{n}"))
        else:
            parsed.append(raw.alias(f"_n_{n}"))
    numbers = raws.select(*keys, "_line_reason", *[f"_p_{n}" for n in names],
                          *[f"_r_{n}" for n in names], *parsed)
    values, reasons = [], []
    for n in names:
        raw, num = F.col(f"_r_{n}"), F.col(f"_n_{n}")
        if n in INTEGER_COLUMNS:
            whole = num == F.floor(num)
            values.append(F.when(whole, F.floor(num).try_cast("bigint")).alias(n))
            reasons.append(F.when(raw.isNull(), None).when(num.isNull(), "not_a_number")
                           .when(~whole, "fraction")
                           .when(F.floor(num).try_cast("bigint").isNull(), "not_a_number").alias(f"_why_{n}"))
        elif n in DOUBLE_COLUMNS or n in TIMESTAMP_COLUMNS:
            why = "bad_timestamp" if n in TIMESTAMP_COLUMNS else "not_a_number"
            values.append(num.alias(n))
            reasons.append(F.when(raw.isNotNull() & num.isNull(), why).alias(f"_why_{n}"))
        else:
            values.append(num.alias(n))
            reasons.append(F.lit(None).cast("string").alias(f"_why_{n}"))
    typed = numbers.select(*keys, "_line_reason", *[f"_p_{n}" for n in names], *values, *reasons)
    typed = typed.withColumn("_whole_bad", F.array_min(F.filter(
        F.array(*[F.struct(F.col(f"_p_{n}").alias("pos"), F.lit(n).alias("column_name"),
                           F.col(f"_why_{n}").alias("reason")) for n in names]),
        lambda x: x["reason"].isNotNull() & (x["pos"] > 0))))
    bad_column = F.when(F.col("_line_reason").isNull(), F.col("_whole_bad.column_name"))
    bad_reason = F.coalesce("_line_reason", "_whole_bad.reason")
    return typed.select(*keys, *names, bad_column.alias("_bad_column"), bad_reason.alias("_bad_reason"))


def typed_scan(lines: DataFrame) -> DataFrame:
    """Good data lines of every extract, typed by header name, both services."""
    checked = checked_by_header(lines)
    return (checked.where(F.col("_bad_reason").isNull())
            .select("source_file", "line_no", "service", *TYPED_COLUMNS))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Bad data lines with the first reason they fail the header-based reading."""
    checked = checked_by_header(lines)
    return (checked.where(F.col("_bad_reason").isNotNull())
            .select("source_file", "line_no", F.col("_bad_column").alias("column_name"),
                    F.col("_bad_reason").alias("reason")))


# ---------------------------------------------------------------- by position


STRICT_TYPES = {
    "VendorID": "text", "RatecodeID": "text", "PULocationID": "text", "DOLocationID": "text",
    "store_and_fwd_flag": "text", "passenger_count": "int", "payment_type": "int",
    "trip_type": "int",
}
EXTERNAL_TYPES = {
    "VendorID": "text", "RatecodeID": "text", "PULocationID": "text", "DOLocationID": "text",
    "store_and_fwd_flag": "text", "trip_type": "text", "passenger_count": "bigint",
    "payment_type": "bigint",
}


def _layout_position(service: Column, name: str) -> Column:
    """1-based position of a common-layout column in the service's standard layout."""
    def pos(layout: list[str]) -> int:
        for i, col in enumerate(layout):
            if col == name or col.endswith("_" + name) and col[:5] in ("tpep_", "lpep_"):
                return i + 1
        return 0
    return F.when(service == "yellow", F.lit(pos(YELLOW_COLUMNS))).otherwise(F.lit(pos(GREEN_COLUMNS)))


def _positional(lines: DataFrame, types: dict, number_type: str, strict: bool) -> DataFrame:
    """Data lines (line_no >= 1) typed by position, with ``_bad`` marking bad lines.
    Laid out as successive projections, like :func:`checked_by_header`."""
    raw = spread(lines.where(F.col("line_no") >= 1)).select(
        "source_file", "line_no", service_of(F.col("source_file")).alias("service"),
        split_fields(F.col("line")).alias("_raw"))
    service = F.col("service")
    width = F.when(service == "yellow", F.lit(len(YELLOW_COLUMNS))).otherwise(F.lit(len(GREEN_COLUMNS)))
    n = F.size(F.col("_raw"))
    keys = ["source_file", "line_no", "service"]
    texts = []
    for name in TYPED_COLUMNS:
        pos = _layout_position(service, name)
        field = F.when(pos > 0, F.get(F.col("_raw"), pos - 1))
        if strict:
            text = F.when(field == '""', F.lit("")).otherwise(_empty_to_null(unquote(field)))
        else:
            text = _empty_to_null(unquote(field))
        texts.append(text.alias(f"_t_{name}"))
    width_bad = (n != width) if strict else (n < width)
    fields = raw.select(*keys, width_bad.alias("_width_bad"), *texts)
    values, failures = [], [F.col("_width_bad")]
    for name in TYPED_COLUMNS:
        text = F.col(f"_t_{name}")
        kind = types.get(name, "timestamp" if name in TIMESTAMP_COLUMNS else "number")
        if kind == "text":
            values.append(text.alias(name))
            continue
        if kind in ("int", "bigint"):
            value = F.when(text.rlike(PLAIN_INTEGER), text.try_cast(kind))
        elif kind == "timestamp":
            value = _timestamp(text)
        else:
            value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(number_type))
        values.append(value.alias(name))
    typed = fields.select(*keys, "_width_bad", *[f"_t_{c}" for c in TYPED_COLUMNS], *values)
    for name in TYPED_COLUMNS:
        if types.get(name) != "text":
            failures.append(F.col(f"_t_{name}").isNotNull() & F.col(name).isNull())
    is_bad = failures[0]
    for b in failures[1:]:
        is_bad = is_bad | b
    return typed.select(*keys, *TYPED_COLUMNS, is_bad.alias("_bad"))


def _accept_whole_files(parsed: DataFrame, staging: str | None) -> tuple[DataFrame, DataFrame]:
    """(rows of files without a bad line, one row per rejected file with its first bad
    line). The parsed lines are stored in ``staging`` (by default a folder of their own), since
    both results read them. The per-file verdict is an aggregation with one output row per
    file, so the rejected names are broadcast unless there are very many."""
    spark = parsed.sparkSession
    staging = staging or f"{run_folder(spark, 'csv-lines')}/parsed"
    parsed.write.mode("overwrite").parquet(staging)
    typed = spark.read.schema(parsed.schema).parquet(staging)
    verdict = (typed.groupBy("source_file")
               .agg(F.min(F.when(F.col("_bad"), F.col("line_no"))).alias("first_bad_line")))
    rejected = verdict.where(F.col("first_bad_line").isNotNull())
    names = broadcast_if_small(rejected.select("source_file"), MAX_BROADCAST_FILES)
    accepted = typed.join(names, "source_file", "left_anti").drop("_bad")
    return accepted, rejected


def strict_scan(lines: DataFrame, staging: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected files) under the strict positional rules."""
    return _accept_whole_files(_positional(lines, STRICT_TYPES, "double", strict=True), staging)


def external_scan(lines: DataFrame, staging: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected files) under the positional rules that ignore
    extra trailing values; amounts are decimal(38,9)."""
    return _accept_whole_files(_positional(lines, EXTERNAL_TYPES, "decimal(38,9)", strict=False), staging)
