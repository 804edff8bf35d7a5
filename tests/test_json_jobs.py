"""Product feeds and registry replies over small hand-written bodies."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from meterline.functions.json_text import is_json, read_json
from meterline.plans import products, registry
from tests.helpers import write_table

T = dt.datetime(2024, 3, 1, 12, 0, 0)

# Made-up feed bodies: absent, null and empty brands, quoted and missing prices, a
# truncated body, an error object and an empty product list.
FEEDS = [
    (1, T, "u1", '{"products": [{"id": 1, "brand": "Acme", "price": 1.00}, '
                 '{"id": 2, "price": 5}, {"id": 3, "brand": null, "price": "2.50"}]}'),
    (2, T + dt.timedelta(days=1), "u2", '{"products": [{"id": 1, "brand": "Acme", "price": 1.01}, '
                                        '{"id": 4, "brand": "", "price": 59.0}, {"id": 5, "brand": " acme"}]}'),
    (3, T, "u3", '{"products": [{"id": 1, "brand": "Acme"'),
    (4, T, "u4", '{"message": "rate limited"}'),
    (5, T, "u5", '{"products": [], "total": 0}'),
]
FEED_SCHEMA = "feed_id bigint, fetched_at timestamp_ntz, source_url string, body string"


def _base(spark, workdir):
    base = f"{workdir}/tables"
    write_table(spark, base, "product_feeds", FEEDS, FEED_SCHEMA)
    return base


def test_brand_average_keeps_absent_and_null_apart(spark, workdir):
    base = _base(spark, workdir)
    got = {r.brand: r.avg_price for r in products.brand_avg_price(spark, base).collect()}
    # 1.00 and 1.01 average to 1.005, which rounds half up to 1.01.
    assert got == {"Acme": 1.01, "N/A": 5.0, None: 2.5, "": 59.0, " acme": None}


def test_json_export_renders_values_as_written(spark, workdir):
    base = _base(spark, workdir)
    rows = {(r.feed_id, r.position): (r.brand, r.price)
            for r in products.products_json_export(spark, base, f"{workdir}/out").collect()}
    assert rows == {(1, 0): ("Acme", "1.00"), (1, 1): ("N/A", "5"), (1, 2): (None, "2.50"),
                    (2, 0): ("Acme", "1.01"), (2, 1): ("", "59.0"), (2, 2): (" acme", "N/A")}
    written = spark.read.text(f"{workdir}/out/products_json").collect()
    assert any('"brand":null' in r.value for r in written)


def test_feed_parse_report(spark, workdir):
    base = _base(spark, workdir)
    got = {r.feed_id: (r.status, r.n_products)
           for r in products.feed_parse_report(spark, base, f"{workdir}/q").collect()}
    assert got == {1: ("ok", 3), 2: ("ok", 3), 3: ("invalid_json", None),
                   4: ("no_products", None), 5: ("ok", 0)}
    assert spark.read.parquet(f"{workdir}/q/feed_quarantine").count() == 2


def test_price_history(spark, workdir):
    base = _base(spark, workdir)
    got = {r.product_id: r for r in products.product_price_history(spark, base).collect()}
    assert got[1].observations == 2 and got[1].latest_price == 1.01 and got[1].min_price == 1.0
    assert got[5].latest_price is None and got[5].max_price is None


# Made-up registry replies: a number, a quoted number, a null, an absent key, an HTML
# page, a timeout and a reply stored twice.
REPLIES = [
    (1, T, "acme/app", 200, '{"name": "app", "pull_count": 100}'),
    (2, T + dt.timedelta(hours=1), "acme/app", 200, '{"pull_count": "120"}'),
    (2, T + dt.timedelta(hours=1), "acme/app", 200, '{"pull_count": "120"}'),
    (3, T + dt.timedelta(days=1), "acme/app", 200, '{"pull_count": null}'),
    (4, T + dt.timedelta(days=1), "acme/app", 404, '{"message": "not found"}'),
    (5, T + dt.timedelta(days=2), "acme/app", 503, "<html><body>busy</body></html>"),
    (6, T + dt.timedelta(days=2), "acme/app", None, None),
    (7, T + dt.timedelta(days=3), "acme/app", 200, '{"pull_count": 90}'),
]
REPLY_SCHEMA = "reply_id bigint, requested_at timestamp_ntz, repository string, http_status bigint, body string"


def test_registry_jobs(spark, workdir):
    base = f"{workdir}/tables"
    write_table(spark, base, "registry_replies", REPLIES, REPLY_SCHEMA)
    counts = {r.reply_id: r.downloads for r in registry.image_pull_counts(spark, base).collect()}
    assert counts == {1: "100", 2: "120", 3: None, 4: "Not available", 5: "Not available",
                      6: "Not available", 7: "90"}
    (latest,) = registry.latest_pull_count(spark, base).collect()
    assert (latest.pull_count, latest.observed_at) == (90, T + dt.timedelta(days=3))
    growth = [(str(r.day), r.pull_count, r.growth)
              for r in registry.daily_pull_growth(spark, base).orderBy("day").collect()]
    assert growth == [("2024-03-01", 120, None), ("2024-03-04", 90, -30)]
    health = {str(r.day): (r.polls, r.ok, r.not_found, r.server_error, r.timeouts, r.missing_count)
              for r in registry.registry_poll_health(spark, base).collect()}
    assert health == {"2024-03-01": (2, 2, 0, 0, 0, 0), "2024-03-02": (2, 1, 1, 0, 0, 1),
                      "2024-03-03": (2, 0, 0, 1, 1, 0), "2024-03-04": (1, 1, 0, 0, 0, 0)}


# Made-up bodies: what only a lenient reader takes for JSON, then odd but valid ones.
@pytest.mark.parametrize("body, valid", [
    ('{"a": 1} oops', False), ('{"a": 1}}', False), ('{"a": 1}]', False), ("{'a': 1}", False),
    ('{"products":[]}],[]], oops', False), ('1],"z":[]} oops', False), ('1],[]', False), ("[[1], [2]]", True),
    ('{"a": NaN}', False), ('{"a": 01}', False), ('{"a": 1,}', False), ("1, 2", False), ("", False),
    (None, False), ('{"a": 1, "a": 2}', True), ("[1, 2]", True), ("null", True), (' {"a": "}"} ', True)])
def test_only_one_whole_json_value_is_valid(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(is_json(F.col("body")).alias("v")).first()
    assert row.v is valid


def test_numbers_keep_their_spelling_and_strings_their_digits(spark):
    body = '{"a": 59.10, "b": "5 \\"6", "c": [1.0, -2e3], "d": "\\"7", "e": 1e2, "f": null, "g": "8"}'
    row = (spark.createDataFrame([(body,)], "body string")
           .select(read_json(F.col("body"), "map<string,string>").alias("m")).first())
    assert row.m == {"a": "59.10", "b": '5 "6', "c": '[1.0,-2e3]', "d": '"7', "e": "1e2",
                     "f": None, "g": "8"}


def test_nested_numbers_are_exported_as_written(spark, workdir):
    base = f"{workdir}/tables"
    body = """{"products": [{"dimensions": {"width": 1.50, "note": "2.50 \\"3\\"", "deep": [{"x": -2e3}, 7]}, "tags": ["1.0", 1.0]}]}"""
    write_table(spark, base, "product_feeds", [(1, T, "u", body)], FEED_SCHEMA)
    (row,) = products.products_json_export(spark, base, f"{workdir}/out", ("dimensions", "tags", "price")).collect()
    assert row.dimensions == """{"width":1.50,"note":"2.50 \\"3\\"","deep":[{"x":-2e3},7]}"""
    assert (row.tags, row.price) == ('["1.0",1.0]', "N/A")


def test_feeds_after_lenient_json_give_no_products(spark, workdir):
    bodies = ['{"products": [{"brand": "A", "price": 1e2}]}', '{"products": [{"brand": "B"}]} oops',
              "{'products': [{'brand': 'C'}]}", '{"products": [{"brand": "D", "price": NaN}]}',
              '{"products": [{"brand": "E", "brand": "F", "price": 59.10}, 5, null]}']
    base = f"{workdir}/tables"
    write_table(spark, base, "product_feeds", [(i, T, "u", b) for i, b in enumerate(bodies)], FEED_SCHEMA)
    rows = {(r.feed_id, r.position): (r.brand, r.price) for r in products.products_projected(spark, base).collect()}
    assert rows == {(0, 0): ("A", "1e2"), (4, 0): ("E", "59.10"), (4, 1): ("N/A", "N/A"), (4, 2): ("N/A", "N/A")}
    status = {r.feed_id: r.status for r in products.feed_parse_report(spark, base, f"{workdir}/q").collect()}
    assert status == {0: "ok", 1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "ok"}


def test_only_numbers_and_quoted_numbers_count_as_pull_counts(spark, workdir):
    values = ["5", '"6"', "true", '"1d"', '"NaN"', '"7.5"', "8e1", "[9]"]
    base = f"{workdir}/tables"
    write_table(spark, base, "registry_replies",
                [(i, T, f"r{i}", 200, '{"pull_count": %s}' % v) for i, v in enumerate(values)], REPLY_SCHEMA)
    latest = {r.repository: r.pull_count for r in registry.latest_pull_count(spark, base).collect()}
    assert latest == {"r0": 5, "r1": 6, "r6": 80}
    missing = {r.repository for r in registry.registry_poll_health(spark, base).collect() if r.missing_count}
    assert missing == {"r2", "r3", "r4", "r7"}
