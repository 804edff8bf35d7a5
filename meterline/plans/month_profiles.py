"""Profiles of any range of months, from one stored summary for each monthly file.

Counts of files add up, but distinct values and medians don't. A summary therefore holds two
sketches of each column, which can be merged: one of its distinct values (HyperLogLog) and one of
its order (KLL). A few kilobytes for each file and column then answer any range, without a look
at the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.parallelism import spread
from meterline.session import run_folder
from meterline.sources.trips import LAYOUTS, file_month, read_trips, trip_table_name

# Distinct values are within 5 % in all but one of millions of cases (six standard errors).
DISTINCT_BITS = 14
# Quantiles are within 1 % of the rank.
QUANTILE_SIZE = 400
SUMMARIES = ("table_name string, source_file string, month date, column_name string, row_count bigint, "
             "non_null bigint, distinct_sketch binary, order_sketch binary")


def _is_number(column_type: str) -> bool:
    return column_type in ("bigint", "int", "double", "float") or column_type.startswith("decimal")


def _summary(name: str, column_type: str) -> Column:
    """Summary of one column over a file's rows."""
    value = F.col(name)
    number = value.cast("double") if _is_number(column_type) else F.lit(None).cast("double")
    return F.struct(
        F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(value).alias("non_null"),
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS).alias("distinct_sketch"),
        F.kll_sketch_agg_double(F.when(~F.isnan(number), number), QUANTILE_SIZE).alias("order_sketch"))


def summarise_months(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Replace the summaries stored at ``path``: one row per service, monthly file and column."""
    for i, service in enumerate(LAYOUTS):
        trips = read_trips(spark, base_dir, service)
        summaries = F.array(*[_summary(c, kind) for c, kind in trips.dtypes if c != "source_file"])
        by_file = spread(trips).groupBy("source_file").agg(summaries.alias("summaries"))
        (by_file.select(F.lit(trip_table_name(service)).alias("table_name"), "source_file",
                        file_month(F.col("source_file")).alias("month"), F.inline("summaries"))
         .write.mode("append" if i else "overwrite").parquet(path))
    return spark.read.schema(SUMMARIES).parquet(path)


def profile_range(summaries: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Profile of both trip tables over the files of ``first``..``last`` ('YYYY-MM', inclusive).

    Per table and column: row_count and non_null, both exact; distinct_values, within 5 %; and for
    numbers median and p95, each a value whose rank is within 2 % of the right one. Columns
    without values have neither, and a range without files has counts of 0."""
    spark = summaries.sparkSession
    chosen = summaries
    if first:
        chosen = chosen.where(F.col("month") >= F.to_date(F.lit(first + "-01")))
    if last:
        chosen = chosen.where(F.col("month") <= F.to_date(F.lit(last + "-01")))
    merged = chosen.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("non_null").alias("non_null"),
        F.hll_union_agg("distinct_sketch").alias("_distinct"), F.kll_merge_agg_double("order_sketch").alias("_order"))

    def quantile(rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("_order") > 0, F.kll_sketch_get_quantile_double("_order", F.lit(rank)))

    columns = spark.createDataFrame([(trip_table_name(s), c) for s, layout in LAYOUTS.items() for c in layout],
                                    "table_name string, column_name string")
    return columns.join(merged, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "non_null")],
        F.coalesce(F.hll_sketch_estimate("_distinct"), F.lit(0)).alias("distinct_values"),
        quantile(0.5).alias("median"), quantile(0.95).alias("p95"))


def month_range_profile(spark: SparkSession, base_dir: str, first: str | None = None, last: str | None = None,
                        summaries_path: str | None = None) -> DataFrame:
    """Profile of a range of months from the summaries stored at ``summaries_path``; without a path
    they are made first."""
    if summaries_path:
        stored = spark.read.schema(SUMMARIES).parquet(summaries_path)
    else:
        stored = summarise_months(spark, base_dir, f"{run_folder(spark, 'month-profiles')}/summaries")
    return profile_range(stored, first, last)
