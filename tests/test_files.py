"""File readers: extracts written as plain and gzip text files read back exactly."""

import pytest
from pyspark.sql import functions as F

from meterline.sources import csv_lines
from meterline.sources.files import (
    read_csv_lines, read_json_documents, read_packed_documents, read_text_documents, read_zone_lookup_csv,
    write_packed_documents,
)
from tests.helpers import rows_of


def _write_extracts(spark, lines, folder, compression):
    """One text file per extract, lines in file order."""
    names = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    for i, name in enumerate(names):
        (lines.where(F.col("source_file") == name).orderBy("line_no").select("line").coalesce(1)
         .write.option("compression", compression).text(f"{folder}/{i:03d}"))
    return names


def test_csv_lines_round_trip(spark, sf001, workdir):
    lines = spark.read.parquet(f"{sf001}/trip_csv_lines.parquet")
    for compression in ("none", "gzip"):
        folder = f"{workdir}/{compression}"
        names = _write_extracts(spark, lines, folder, compression)
        got = read_csv_lines(spark, f"{folder}/*/part-*")
        files = sorted(r.source_file for r in got.select("source_file").distinct().collect())
        rename = dict(zip(files, names))
        mapped = [(rename[r.source_file], r.line_no, r.line) for r in got.collect()]
        assert rows_of(mapped) == rows_of(lines.collect())


def test_csv_lines_of_a_split_file(spark, workdir):
    text = "\n".join(f"{i},row {i}" for i in range(20000))
    path = f"{workdir}/big.csv"
    with open(path, "w") as fh:
        fh.write(text + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_csv_lines(spark, path)
        rows = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [(i, f"{i},row {i}") for i in range(20000)]


def test_typed_scan_over_files(spark, sf001, workdir):
    lines = spark.read.parquet(f"{sf001}/trip_csv_lines.parquet")
    folder = f"{workdir}/gz"
    _write_extracts(spark, lines, folder, "gzip")
    from_files = csv_lines.typed_scan(read_csv_lines(spark, f"{folder}/*/part-*"))
    assert from_files.count() == csv_lines.typed_scan(lines).count()


def test_zone_lookup_csv(spark, sf001, workdir):
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    zones.coalesce(1).write.option("header", True).option("quoteAll", True).csv(f"{workdir}/zones")
    got = {r.LocationID: r for r in read_zone_lookup_csv(spark, f"{workdir}/zones").collect()}
    assert len(got) == 265
    assert got[264].Zone is None and got[264].service_zone is None and got[265].Borough is None
    assert got[1].Zone == "Harbor Airfield"


def test_json_and_text_documents(spark, workdir):
    # Made-up documents for the test.
    with open(f"{workdir}/feed.json", "w") as fh:
        fh.write('{\n  "products": [\n    {"brand": "Acme", "price": 2}\n  ]\n}\n')
    with open(f"{workdir}/page.md", "w") as fh:
        fh.write("# Notes\n\nBackfill runs.\n")
    (feed,) = read_json_documents(spark, f"{workdir}/feed.json").collect()
    assert feed.source_url.endswith("feed.json") and '"Acme"' in feed.body
    (page,) = read_text_documents(spark, f"{workdir}/page.md").collect()
    assert page.body == "# Notes\n\nBackfill runs.\n"


def test_raw_landing_one_file_per_extract_and_replacement(spark, workdir):
    from meterline.plans import csv_reports
    from tests.helpers import write_table

    schema = "source_file string, line_no bigint, line string"
    base, landing = f"{workdir}/tables", f"{workdir}/landing"
    a, b = "landing/0000/yellow_tripdata_2024-01.csv.gz", "landing/0000/green_tripdata_2024-01.csv.gz"
    rows = [(a, i, f"a{i}") for i in range(50)] + [(b, i, f"b{i}") for i in range(30)]
    write_table(spark, base, "trip_csv_lines", rows, schema)
    csv_reports.raw_landing(spark, base, landing)
    write_table(spark, base, "trip_csv_lines", [(a, i, f"A{i}") for i in range(5)], schema)
    got = csv_reports.raw_landing(spark, base, landing)
    assert got.count() == 5
    import glob
    import os
    folders = sorted(glob.glob(f"{landing}/landed_file=*"))
    assert len(folders) == 2
    for folder in folders:
        parts = [p for p in glob.glob(f"{folder}/part-*") if not p.endswith(".crc")]
        assert len(parts) == 1
        with open(parts[0]) as fh:
            lines = fh.read().splitlines()
        if "yellow" in os.path.basename(folder):
            assert lines == [f"A{i}" for i in range(5)]
        else:
            assert lines == [f"b{i}" for i in range(30)]


def test_many_documents_in_few_files(spark, workdir):
    rows = [("a", "one\r\n\ntwo\n"), ("b/ü", ""), ("c", "\n"), ("d", "x" * 100_000 + "é")] + [(f"n{i}", f"{i}\n") for i in range(500)]
    write_packed_documents(spark.createDataFrame(rows, "name string, body string").repartition(3), f"{workdir}/packed")
    assert len(spark.read.text(f"{workdir}/packed").inputFiles()) <= 3
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert rows_of(read_packed_documents(spark, f"{workdir}/packed").collect()) == rows_of(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_documents_with_a_separator_are_refused(spark, workdir):
    with pytest.raises(Exception, match="cannot be packed"):
        write_packed_documents(spark.createDataFrame([("a", "b\x1ec")], "name string, body string"), f"{workdir}/packed")
