"""Replies of an image-registry API polled for download counts.

A reply body is a JSON object with a ``pull_count`` member, an error object, an HTML
page, or NULL (timeouts). The count is read from bodies that are valid JSON, with its
number as written. Replies stored twice share a ``reply_id`` and count once; the count is
taken out of the body first, so that whole bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.json_text import STRICT, as_double, as_whole, has_member, read_json
from meterline.sources.tables import read_table

REPLIES_TABLE = "registry_replies"
NOT_AVAILABLE = "Not available"


def reply_members(body: Column) -> Column:
    """The members of a body that is a JSON object, as a map from key to text; NULL for any
    other body."""
    return read_json(body, "map<string,string>")


def usable_count(body: Column) -> Column:
    """The count as bigint when it is a JSON number or a quoted whole number."""
    text = reply_members(body)["pull_count"]
    unquoted = F.from_json(body, "struct<pull_count: double>", STRICT)["pull_count"]
    return F.when(text.rlike(r"^-?\d+$") | (as_double(text).isNotNull() & unquoted.isNotNull()),
                  as_whole(text))


def image_pull_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reply's download count as text, or 'Not available' when the reply has
    none (JSON null stays NULL)."""
    fields = F.col("_fields")
    downloads = F.when(has_member(fields, "pull_count"), fields["pull_count"]).otherwise(F.lit(NOT_AVAILABLE))
    return (read_table(spark, base_dir, REPLIES_TABLE)
            .withColumn("_fields", reply_members(F.col("body")))
            .select("reply_id", "repository", "requested_at", downloads.alias("downloads"))
            .dropDuplicates(["reply_id"]))


def _usable(spark: SparkSession, base_dir: str) -> DataFrame:
    replies = read_table(spark, base_dir, REPLIES_TABLE)
    counted = replies.select("reply_id", "repository", "requested_at",
                             usable_count(F.col("body")).alias("pull_count"))
    return counted.where(F.col("pull_count").isNotNull())


def latest_pull_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository, the count of its latest usable reply (ties to the larger
    reply_id) and when it was observed. Repeated copies give the same answer, so no
    de-duplication is needed; max_by combines partially on every task."""
    usable = _usable(spark, base_dir)
    order = F.struct("requested_at", "reply_id")
    return (usable.groupBy("repository")
            .agg(F.max_by("pull_count", order).alias("pull_count"),
                 F.max("requested_at").alias("observed_at")))


def daily_pull_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and day with a usable reply: the day's last count and its change
    from the previous such day. The window runs over one row per repository and day."""
    usable = _usable(spark, base_dir)
    daily = (usable.groupBy("repository", F.to_date("requested_at").alias("day"))
             .agg(F.max_by("pull_count", F.struct("requested_at", "reply_id")).alias("pull_count")))
    prev = F.lag("pull_count").over(Window.partitionBy("repository").orderBy("day"))
    return daily.withColumn("growth", F.col("pull_count") - prev)


def registry_poll_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository and day: polls, successes, not-found, server errors, timeouts,
    and successful replies without a usable count."""
    has_count = as_double(reply_members(F.col("body"))["pull_count"]).isNotNull()
    replies = (read_table(spark, base_dir, REPLIES_TABLE)
               .select("reply_id", "repository", "requested_at", "http_status", has_count.alias("has_count"))
               .dropDuplicates(["reply_id"]))
    status = F.col("http_status")
    return (replies.groupBy("repository", F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count_if(status == 200).alias("ok"),
                 F.count_if(status == 404).alias("not_found"),
                 F.count_if((status >= 500) & (status <= 599)).alias("server_error"),
                 F.count_if(status.isNull()).alias("timeouts"),
                 F.count_if((status == 200) & ~F.col("has_count")).alias("missing_count")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT_REPLIES_SQL = """
r AS (SELECT DISTINCT reply_id, requested_at, repository, http_status, body FROM registry_replies)"""

_USABLE_SQL = """
u AS (SELECT reply_id, repository, requested_at,
             CASE WHEN json_type(body, '$.pull_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN TRY_CAST(json_extract(body, '$.pull_count') AS BIGINT)
                  WHEN json_type(body, '$.pull_count') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(body, '$.pull_count'), '-?[0-9]+')
                  THEN TRY_CAST(json_extract_string(body, '$.pull_count') AS BIGINT) END AS pull_count
      FROM registry_replies
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')"""

IMAGE_PULL_COUNTS_SQL = f"""
WITH {_DISTINCT_REPLIES_SQL.strip()}
SELECT reply_id, repository, requested_at,
       CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                 OR json_extract(body, '$.pull_count') IS NULL THEN 'Not available'
            WHEN json_type(body, '$.pull_count') = 'NULL' THEN NULL
            ELSE json_extract_string(body, '$.pull_count') END AS downloads
FROM r
"""

LATEST_PULL_COUNT_SQL = f"""
WITH {_USABLE_SQL.strip()}
SELECT repository, arg_max(pull_count, (requested_at, reply_id)) AS pull_count,
       MAX(requested_at) AS observed_at
FROM u WHERE pull_count IS NOT NULL GROUP BY repository
"""

DAILY_PULL_GROWTH_SQL = f"""
WITH {_USABLE_SQL.strip()},
d AS (SELECT repository, CAST(requested_at AS DATE) AS day,
             arg_max(pull_count, (requested_at, reply_id)) AS pull_count
      FROM u WHERE pull_count IS NOT NULL GROUP BY 1, 2)
SELECT repository, day, pull_count,
       pull_count - lag(pull_count) OVER (PARTITION BY repository ORDER BY day) AS growth
FROM d
"""

REGISTRY_POLL_HEALTH_SQL = f"""
WITH {_DISTINCT_REPLIES_SQL.strip()}
SELECT repository, CAST(requested_at AS DATE) AS day, COUNT(*) AS polls,
       COUNT(*) FILTER (WHERE http_status = 200) AS ok,
       COUNT(*) FILTER (WHERE http_status = 404) AS not_found,
       COUNT(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_error,
       COUNT(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       COUNT(*) FILTER (WHERE http_status = 200 AND NOT coalesce(
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                AND TRY_CAST(json_extract_string(body, '$.pull_count') AS DOUBLE) IS NOT NULL END,
           FALSE)) AS missing_count
FROM r GROUP BY 1, 2
"""
