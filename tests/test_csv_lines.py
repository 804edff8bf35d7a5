"""CSV line parsing against a plain-Python reading of the same lines."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterline.sources import csv_lines
from meterline.sources.trips import GREEN_COLUMNS, YELLOW_COLUMNS

INT_COLS = set(csv_lines.INTEGER_COLUMNS)
DBL_COLS = set(csv_lines.DOUBLE_COLUMNS)
TS_COLS = set(csv_lines.TIMESTAMP_COLUMNS)


def split_line(line):
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f):
    return f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f


def is_number(v):
    return re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v) is not None


def parse_ts(v):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def common_name(h):
    return h[5:] if h[:5] in ("tpep_", "lpep_") and h[5:] in TS_COLS else h


def by_header(lines):
    """{(file, line_no): (values dict or None, bad (column, reason) or None)}"""
    headers = {f: [unquote(x) for x in split_line(l)] for f, n, l in lines if n == 0}
    out = {}
    for f, n, line in lines:
        if n == 0 or f not in headers:
            continue
        header = headers[f]
        fields = [unquote(x) for x in split_line(line)]
        if len(fields) != len(header):
            out[(f, n)] = (None, (None, "field_count"))
            continue
        values, bad = {}, None
        for h, v in zip(header, fields):
            name = common_name(h)
            v = v if v != "" else None
            if name in INT_COLS:
                if v is None:
                    val = None
                elif not is_number(v):
                    bad = bad or (name, "not_a_number")
                    val = None
                elif Decimal(v) != Decimal(v).to_integral_value():
                    bad = bad or (name, "fraction")
                    val = None
                else:
                    val = int(Decimal(v))
            elif name in DBL_COLS:
                val = float(v) if v is not None and is_number(v) else None
                if v is not None and val is None:
                    bad = bad or (name, "not_a_number")
            elif name in TS_COLS:
                val = parse_ts(v) if v is not None else None
                if v is not None and val is None:
                    bad = bad or (name, "bad_timestamp")
            else:
                val = v
            if name in csv_lines.TYPED_COLUMNS and name not in values:
                values[name] = val
        out[(f, n)] = (None if bad else values, bad)
    return out


def lines_of(spark, base):
    return [tuple(r) for r in spark.read.parquet(f"{base}/trip_csv_lines.parquet").collect()]


# Made-up extract lines exercising the dirty cases: quoted flags and commas, an odd
# quote, a quoted empty field, 1.0 and 1.5 in integer columns, month 13, short and
# long rows, and a repeated header.
YH = ",".join(YELLOW_COLUMNS)
GOOD = "2,2024-01-02 10:00:00,2024-01-02 10:10:00,1,1.5,1,N,10,20,1,9.5,0.0,0.5,1.0,0.0,1.0,12.0,2.5"
HAND = [
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 0, YH),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 1, GOOD),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 2, GOOD.replace(",N,", ',"N",')),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 3, GOOD.replace(",1.5,", ',"3,20",')),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 4, GOOD.replace(",N,", ',"",')),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 5, GOOD.replace("2,2024", "2.0,2024")),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 6, GOOD.replace("2,2024", "1.5,2024")),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 7, GOOD.replace("2024-01-02 10:00:00", "2024-13-02 10:00:00")),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 8, GOOD + ",7"),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 9, GOOD.rsplit(",", 1)[0]),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 10, GOOD.replace(",N,", ',"N,')),
    ("landing/x/yellow_tripdata_2024-01.csv.gz", 11, YH),
    ("landing/y/green_tripdata_2024-03.csv.gz", 0, ",".join(GREEN_COLUMNS[:3] + GREEN_COLUMNS[5:7] + GREEN_COLUMNS[3:5] + GREEN_COLUMNS[7:])),
    ("landing/y/green_tripdata_2024-03.csv.gz", 1, "2,2024-03-31 14:15:10,2024-03-31 14:31:23,14,74,N,1,1,4.05,15.76,0.0,0.5,2.93,0.0,,1.0,22.69,1,1,2.5"),
]


def _typed_rows(df):
    return {(r.source_file, r.line_no): {c: r[c] for c in csv_lines.TYPED_COLUMNS} for r in df.collect()}


@pytest.mark.parametrize("sample", ["sf0.01", "odd", "hand"])
def test_typed_scan_and_bad_lines_match_python(spark, data_root, sample):
    if sample == "hand":
        lines = HAND
    else:
        lines = lines_of(spark, f"{data_root}/{sample}")
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    want = by_header(lines)
    good = _typed_rows(csv_lines.typed_scan(df))
    want_good = {k: {c: v[0].get(c) for c in csv_lines.TYPED_COLUMNS} for k, v in want.items() if v[0] is not None}
    assert good == want_good
    bad = {(r.source_file, r.line_no): (r.column_name, r.reason) for r in csv_lines.bad_lines(df).collect()}
    assert bad == {k: v[1] for k, v in want.items() if v[1] is not None}


def test_hand_lines_reasons(spark):
    df = spark.createDataFrame(HAND, "source_file string, line_no bigint, line string")
    bad = {r.line_no: (r.column_name, r.reason) for r in csv_lines.bad_lines(df).collect()
           if r.source_file.endswith("2024-01.csv.gz")}
    assert bad == {3: ("trip_distance", "not_a_number"), 6: ("VendorID", "fraction"),
                   7: ("pickup_datetime", "bad_timestamp"), 8: (None, "field_count"),
                   9: (None, "field_count"), 10: (None, "field_count"),
                   11: ("VendorID", "not_a_number")}
    typed = {r.line_no: r for r in csv_lines.typed_scan(df).collect()}
    assert typed[5].VendorID == 2 and typed[2].store_and_fwd_flag == "N"
    assert typed[4].store_and_fwd_flag is None


def test_lines_of_a_file_without_header_are_reported(spark):
    df = spark.createDataFrame([("a/yellow_tripdata_2024-02.csv.gz", 1, GOOD), (None, 1, GOOD)],
                               "source_file string, line_no bigint, line string")
    bad = csv_lines.bad_lines(df).collect()
    assert [(r.line_no, r.column_name, r.reason) for r in bad] == [(1, None, "no_header")] * 2
    assert csv_lines.typed_scan(df).count() == 0


def test_strict_scan_reads_its_input_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame([("a/yellow_tripdata_2024-02.csv.gz", n, GOOD) for n in range(1, 4)],
                               "source_file string, line_no bigint, line string")
    accepted, rejected = csv_lines.strict_scan(df.mapInArrow(counted, df.schema))
    assert (accepted.count(), rejected.count(), reads.value) == (3, 0, 3)


def test_strict_rejects_whole_files_and_external_ignores_extra_values(spark):
    good_file = [("a/yellow_tripdata_2024-02.csv.gz", 0, "whatever"),
                 ("a/yellow_tripdata_2024-02.csv.gz", 1, GOOD),
                 ("a/yellow_tripdata_2024-02.csv.gz", 2, GOOD.replace(",N,", ',"N",'))]
    extra_file = [("b/yellow_tripdata_2024-03.csv.gz", 0, YH),
                  ("b/yellow_tripdata_2024-03.csv.gz", 1, GOOD + ",7")]
    empty_flag = [("c/yellow_tripdata_2024-04.csv.gz", 0, YH),
                  ("c/yellow_tripdata_2024-04.csv.gz", 1, GOOD.replace("10:10:00,1,", '10:10:00,"",'))]
    float_int = [("d/yellow_tripdata_2024-05.csv.gz", 0, YH),
                 ("d/yellow_tripdata_2024-05.csv.gz", 1, GOOD.replace("10:10:00,1,", "10:10:00,1.0,"))]
    df = spark.createDataFrame(good_file + extra_file + empty_flag + float_int,
                               "source_file string, line_no bigint, line string")
    accepted, rejected = csv_lines.strict_scan(df)
    assert sorted({r.source_file for r in accepted.collect()}) == ["a/yellow_tripdata_2024-02.csv.gz"]
    assert {r.source_file: r.first_bad_line for r in rejected.collect()} == {
        "b/yellow_tripdata_2024-03.csv.gz": 1, "c/yellow_tripdata_2024-04.csv.gz": 1,
        "d/yellow_tripdata_2024-05.csv.gz": 1}
    ext_accepted, _ = csv_lines.external_scan(df)
    files = {r.source_file for r in ext_accepted.collect()}
    assert "b/yellow_tripdata_2024-03.csv.gz" in files
    assert "a/yellow_tripdata_2024-02.csv.gz" in files


def test_yellow_ingest_equals_typed_yellow_lines(spark, data_root, workdir):
    from pyspark.sql import functions as F

    from meterline.plans import csv_reports

    base = f"{data_root}/sf0.01"
    table = csv_reports.ingest_yellow_csv(spark, base, f"{workdir}/wh", batch_size=50)
    typed = (csv_lines.typed_scan(spark.read.parquet(f"{base}/trip_csv_lines.parquet"))
             .where(F.col("service") == "yellow"))
    got = {(r.source_file, r["index"]): (r.VendorID, r.tpep_pickup_datetime, r.total_amount)
           for r in table.collect()}
    want = {(r.source_file, r.line_no - 1): (r.VendorID, r.pickup_datetime, r.total_amount)
            for r in typed.collect()}
    assert got == want
    rejects = spark.read.parquet(f"{workdir}/wh/yellow_csv_rejects")
    assert rejects.where(F.col("reason").isNull()).count() == 0
    report = {r.source_file: r.rows for r in spark.read.parquet(f"{workdir}/wh/yellow_csv_load_report").collect()}
    assert report[None] == len(want)


def test_line_with_many_quoted_pieces_splits(spark):
    line = "1," + '"a"' * 60_000 + ",2"
    fields = spark.createDataFrame([(line,)], "line string").select(
        csv_lines.split_fields(F.col("line")).alias("f")).first().f
    assert [len(f) for f in fields] == [1, 180_000, 1]
