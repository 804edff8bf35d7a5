"""Product feeds: downloaded JSON documents ``{"products": [...], ...}``.

Only bodies that are valid JSON count (invalid ones never fail a job). The products array
is exploded with its position, and each product becomes a map from key to text. The map
keeps an absent key (no entry), which the exports show as ``N/A``, apart from a JSON null
(an entry holding NULL). Numbers keep their spelling, and prices are read as exact
decimals from it, quoted numbers included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.json_text import as_double, as_whole, has_member, is_json, members, read_marked
from meterline.functions.money import cents
from meterline.operators.parallelism import spread
from meterline.session import run_folder
from meterline.sources.tables import read_table

FEEDS_TABLE = "product_feeds"
ABSENT = "N/A"
DEFAULT_KEYS = ("brand", "price")


def parsed_feeds(feeds: DataFrame) -> DataFrame:
    """Feeds with ``_products``, the JSON text of each element of the products array (NULL
    when the body is not valid JSON or has no such array at the top level)."""
    products = read_marked(F.col("body"), "struct<products: array<string>>")["products"]
    return spread(feeds).withColumn("_products", products)


def product_elements(feeds: DataFrame) -> DataFrame:
    """One row per element of every parsed feed's products array: feed_id, fetched_at,
    position (0-based) and the element's members ``_p`` as a map (NULL when it is no
    object)."""
    return (parsed_feeds(feeds)
            .select("feed_id", "fetched_at", F.posexplode("_products").alias("position", "_text"))
            .select("feed_id", "fetched_at", "position", members(F.col("_text")).alias("_p")))


def kept_value(p: Column, key: str) -> Column:
    """The text of member ``key`` (NULL for a JSON null), or 'N/A' when the key is absent."""
    return F.when(has_member(p, key), p[key]).otherwise(F.lit(ABSENT))


def _feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FEEDS_TABLE)


def products_projected(spark: SparkSession, base_dir: str,
                       keys: tuple[str, ...] = DEFAULT_KEYS) -> DataFrame:
    """feed_id, position and, per kept key, its JSON text or 'N/A' when absent. An element
    that is not an object has no keys."""
    return product_elements(_feeds(spark, base_dir)).select(
        "feed_id", "position", *[kept_value(F.col("_p"), k).alias(k) for k in keys])


def brand_avg_price_of(elements: DataFrame) -> DataFrame:
    """Mean price per brand text (absent brand 'N/A', JSON null its own NULL group),
    rounded half up to cents, highest first, NULL means last."""
    p = F.col("_p")
    brand = kept_value(p, "brand")
    price = p["price"].try_cast("decimal(28,10)")
    return (elements.groupBy(brand.alias("brand"))
            .agg(cents(F.avg(price)).alias("avg_price"))
            .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_first("brand")))


def brand_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean product price per brand over every downloaded feed."""
    return brand_avg_price_of(product_elements(_feeds(spark, base_dir)))


def products_json_export(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                         keys: tuple[str, ...] = DEFAULT_KEYS) -> DataFrame:
    """Unnest every feed's products keeping ``keys`` ('N/A' for absent keys), write
    them as JSON records with null fields kept, and store the brand average-price
    result as a table. Returns the projected records read back."""
    warehouse = warehouse or run_folder(spark, "products")
    projected = products_projected(spark, base_dir, keys)
    path = f"{warehouse}/products_json"
    projected.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    brand_avg_price(spark, base_dir).write.mode("overwrite").parquet(f"{warehouse}/brand_avg_price")
    return spark.read.schema(projected.schema).json(path)


def product_records_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product of every parsed feed as one typed row."""
    elems = product_elements(_feeds(spark, base_dir))
    p = F.col("_p")
    dims = members(p["dimensions"])
    return elems.select(
        "feed_id", "fetched_at", "position",
        as_whole(p["id"]).alias("product_id"),
        p["title"].alias("title"),
        p["category"].alias("category"),
        p["brand"].alias("brand"),
        as_double(p["price"]).alias("price"),
        as_whole(p["stock"]).alias("stock"),
        as_double(p["rating"]).alias("rating"),
        F.coalesce(F.from_json(p["tags"], "array<string>"),
                   F.array().cast("array<string>")).alias("tags"),
        as_double(dims["width"]).alias("width"),
        as_double(dims["height"]).alias("height"),
        as_double(dims["depth"]).alias("depth"),
    )


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product id: first and last time seen, number of observations, lowest,
    highest and latest price (latest feed with a price; ties to the larger feed id,
    then the smaller position). One aggregation with partial combining, so a product
    listed in most feeds does not gather in one task."""
    flat = product_records_flat(spark, base_dir).where(F.col("product_id").isNotNull())
    price = F.col("price")
    order = F.when(price.isNotNull(),
                   F.struct("fetched_at", "feed_id", (-F.col("position")).alias("neg_position")))
    return (flat.groupBy("product_id")
            .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("observations"),
                 F.min(price).alias("min_price"), F.max(price).alias("max_price"),
                 F.max_by(price, order).alias("latest_price")))


def feed_parse_report(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Status and product count of every feed ('invalid_json', 'no_products', 'ok');
    feeds that are not 'ok' are written with their body to ``<warehouse>/feed_quarantine``."""
    warehouse = warehouse or run_folder(spark, "feeds")
    parsed = parsed_feeds(_feeds(spark, base_dir))
    status = (F.when(~is_json(F.col("body")), "invalid_json")
              .when(F.col("_products").isNull(), "no_products").otherwise("ok"))
    report = parsed.select("feed_id", status.alias("status"),
                           F.when(status == "ok", F.size("_products")).cast("int").alias("n_products"),
                           "body")
    path = f"{warehouse}/feed_report"
    report.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(report.schema).parquet(path)
    (stored.where(F.col("status") != "ok").select("feed_id", "status", "body")
     .write.mode("overwrite").parquet(f"{warehouse}/feed_quarantine"))
    return stored.select("feed_id", "status", "n_products")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ELEMENTS_SQL = """
f AS (SELECT feed_id, fetched_at, body FROM product_feeds
      WHERE json_valid(body) AND json_type(body, '$.products') = 'ARRAY'),
e AS (SELECT feed_id, fetched_at, body,
             unnest(range(CAST(json_array_length(body, '$.products') AS BIGINT))) AS position FROM f),
p AS (SELECT feed_id, fetched_at, CAST(position AS INTEGER) AS position,
             json_extract(body, '$.products[' || position || ']') AS elem FROM e)"""

_BRAND_TEXT_SQL = """CASE WHEN json_extract(elem, '$.brand') IS NULL THEN 'N/A'
            WHEN json_type(elem, '$.brand') = 'NULL' THEN NULL
            ELSE json_extract_string(elem, '$.brand') END"""

_PRICE_TEXT_SQL = """CASE WHEN json_extract(elem, '$.price') IS NULL THEN 'N/A'
            WHEN json_type(elem, '$.price') = 'NULL' THEN NULL
            ELSE json_extract_string(elem, '$.price') END"""

BRAND_AVG_PRICE_SQL = f"""
WITH {_ELEMENTS_SQL.strip()},
b AS (SELECT {_BRAND_TEXT_SQL} AS brand,
             TRY_CAST(json_extract_string(elem, '$.price') AS DECIMAL(28,10)) AS d FROM p),
s AS (SELECT brand, CAST(SUM(d) * 100 AS HUGEINT) AS cents_sum, COUNT(d) AS n FROM b GROUP BY brand)
SELECT brand,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(cents_sum) * ((2 * abs(cents_sum) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_price
FROM s
"""

PRODUCTS_JSON_EXPORT_SQL = f"""
WITH {_ELEMENTS_SQL.strip()}
SELECT feed_id, position, {_BRAND_TEXT_SQL} AS brand, {_PRICE_TEXT_SQL} AS price FROM p
"""

FEED_PARSE_REPORT_SQL = """
SELECT feed_id,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN coalesce(json_type(body, '$.products'), '') <> 'ARRAY' THEN 'no_products'
            ELSE 'ok' END AS status,
       CASE WHEN json_valid(body) AND json_type(body, '$.products') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.products') AS INTEGER) END AS n_products
FROM product_feeds
"""

PRODUCT_RECORDS_FLAT_SQL = f"""
WITH {_ELEMENTS_SQL.strip()}
SELECT feed_id, fetched_at, position,
       TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) AS product_id,
       json_extract_string(elem, '$.title') AS title,
       json_extract_string(elem, '$.category') AS category,
       json_extract_string(elem, '$.brand') AS brand,
       TRY_CAST(json_extract_string(elem, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(elem, '$.stock') AS BIGINT) AS stock,
       TRY_CAST(json_extract_string(elem, '$.rating') AS DOUBLE) AS rating,
       COALESCE(CAST(json_extract(elem, '$.tags') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS tags,
       TRY_CAST(json_extract_string(elem, '$.dimensions.width') AS DOUBLE) AS width,
       TRY_CAST(json_extract_string(elem, '$.dimensions.height') AS DOUBLE) AS height,
       TRY_CAST(json_extract_string(elem, '$.dimensions.depth') AS DOUBLE) AS depth
FROM p
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH flat AS ({PRODUCT_RECORDS_FLAT_SQL.strip()})
SELECT product_id, MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen,
       COUNT(*) AS observations, MIN(price) AS min_price, MAX(price) AS max_price,
       arg_max(price, (fetched_at, feed_id, -position)) FILTER (WHERE price IS NOT NULL) AS latest_price
FROM flat WHERE product_id IS NOT NULL GROUP BY product_id
"""
