"""Landed extract files: typed by header, loaded once each, compared month by month."""

import csv
import gzip
import re
from collections import Counter
from datetime import datetime

import pytest

from meterline.functions.keys import hex_key_of
from meterline.plans import landed
from meterline.sources.csv_lines import DOUBLE_COLUMNS, INTEGER_COLUMNS, TIMESTAMP_COLUMNS, TYPED_COLUMNS
from tests.helpers import rows_of

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


def plain_value(name, text):
    if text in ("", None) or name == "store_and_fwd_flag":
        return text or None
    if name in TIMESTAMP_COLUMNS:
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text):
            raise ValueError(text)
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if not NUMBER.fullmatch(text):
        raise ValueError(text)
    if name in DOUBLE_COLUMNS:
        return float(text)
    whole, _, fraction = text.partition(".")
    if fraction.strip("0") or not -2**63 <= int(whole) < 2**63:
        raise ValueError(text)
    return int(whole)


def plain_lines(files):
    """(source_file, line_no, service, values...) of every good line, read line by line."""
    for name, content in files:
        lines = content[:-1].split("\n") if content.endswith("\n") else content.split("\n")
        lines = [line.removesuffix("\r") for line in lines]
        service, header = re.search(r"([a-z]+)_[^/]*$", name)[1], None
        for number, line in enumerate(lines):
            fields = next(csv.reader([line]), [""]) if '""' not in line else [f.strip('"') for f in line.split(",")]
            if number == 0:
                header = [h.removeprefix("tpep_").removeprefix("lpep_") for h in fields]
            elif line.count('"') % 2 == 0 and len(fields) == len(header):
                found = dict(zip(header, fields))
                try:
                    yield (name, number, service, *[plain_value(c, found.get(c)) for c in TYPED_COLUMNS])
                except ValueError:
                    pass


def stored_files(spark, base):
    rows = spark.read.parquet(f"{base}/landed_files.parquet").orderBy("landed_at", "source_file").collect()
    return [(r.source_file, r.landed_at, r.content) for r in rows]


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_files_in_a_folder_are_typed(spark, base, tmp_path):
    names = {}
    for i, (name, _, content) in enumerate(stored_files(spark, base)):
        path = tmp_path / str(i) / name.rsplit("/")[-1]
        path.parent.mkdir()
        path.write_bytes(gzip.compress(content.encode()) if name.endswith(".gz") else content.encode())
        names[str(i)] = name
    got = landed.typed_files(spark, f"{tmp_path}/*/*", f"{tmp_path}/warehouse").collect()
    want = list(plain_lines([(name, content) for name, _, content in stored_files(spark, base)]))
    assert rows_of((names[r.source_file.split("/")[-2]], *r[1:]) for r in got) == rows_of(want)
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_path}/warehouse/csv_quarantine").collect()}
    assert {"open_quote", "field_count", "not_a_number"} <= reasons


def test_extracts_are_loaded_in_order_and_once(spark, base, workdir):
    files = stored_files(spark, base)
    typed = list(plain_lines([(name, content) for name, _, content in files]))
    schema = spark.createDataFrame([], landed.TRIPS).select("source_file", "line_no", "service", *TYPED_COLUMNS).schema
    keys = {(r.source_file, r.line_no): r.key for r in spark.createDataFrame(typed, schema).withColumn("key", hex_key_of()).collect()}
    order, first = {name: i for i, (name, *_) in enumerate(files)}, {}
    for name, number, service, *_ in typed:
        key = (service, keys[name, number])
        first[key] = min(first.get(key, len(order)), order[name])
    want = [(keys[row[:2]], *row) for row in typed if first[row[2], keys[row[:2]]] == order[row[0]]]
    got = landed.load_landed_extracts(spark, base, workdir)
    assert got.columns == landed.TRIP_COLUMNS
    assert rows_of(got.collect()) == rows_of(want)
    again = landed.load_landed_extracts(spark, base, workdir)
    assert again.count() == len(want)


def test_later_files_add_new_trips_and_stopped_loads_nothing(spark, workdir, monkeypatch):
    header = "VendorID,tpep_pickup_datetime,fare_amount"
    trips = [f"1,2024-01-0{day} 08:00:00,5.0" for day in range(1, 5)]
    files = [("landing/1/yellow_tripdata_2024-01.csv", datetime(2024, 2, 1), "\n".join([header, *trips[:2], trips[0]])),
             ("landing/2/yellow_tripdata_2024-01.csv", datetime(2024, 2, 2),
              "\r\n".join(['"fare_amount","VendorID","tpep_pickup_datetime"', '"5","1.0","2024-01-01 08:00:00"', '5.00,1,2024-01-03 08:00:00', ""]))]
    schema = "source_file string, landed_at timestamp_ntz, content string"
    landed.load_files(spark.createDataFrame(files[:1], schema), workdir)
    assert landed.loaded_trips(spark, workdir, "yellow").count() == 3

    def stop(*args, **options):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        # The trips of the second service are never written, so the journal doesn't name the batch.
        patch.setattr(landed, "insert_only_new", lambda rows, *rest: rows if rows.head(1) else stop())
        with pytest.raises(RuntimeError):
            landed.load_files(spark.createDataFrame(files, schema), workdir)
    assert landed.loaded_trips(spark, workdir, "yellow").count() == 3
    landed.load_files(spark.createDataFrame(files, schema), workdir)
    found = landed.loaded_trips(spark, workdir, "yellow").where("source_file LIKE '%/2/%'").collect()
    assert [(r.line_no, r.VendorID, r.fare_amount) for r in found] == [(2, 1, 5.0)]
    assert landed.load_files(spark.createDataFrame(files, schema), workdir) is None


def test_changes_of_republished_months(spark, base):
    files = stored_files(spark, base)
    records, editions, want = {name: Counter() for name, *_ in files}, {}, []
    for name, _, *record in plain_lines([(name, content) for name, _, content in files]):
        records[name][tuple(record)] += 1
    for name, *_ in files:
        month = re.search(r"([a-z]+_tripdata_[\d-]+)\.csv", name)[1]
        if before := editions.get(month):
            want += [(name, before, records[before][r], records[name][r], *r) for r in records[name] | records[before]
                     if records[before][r] != records[name][r]]
        editions[month] = name
    assert want
    assert rows_of(landed.republished_month_changes(spark, base).collect()) == rows_of(want)
