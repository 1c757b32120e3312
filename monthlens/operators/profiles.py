"""Profiles of all that the feeds have delivered up to each release, from stored summaries.

Each run summarises only the rows loaded since the last one, per unit and release:
sketches of the distinct series and months and of the spread of the values. Sketches
merge, so a profile needs no row that an earlier run has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches: distinct counts within about 1%, ranks of values within about 0.5%.
COUNT_SIZE, VALUE_SIZE = 14, 800
SHARES = {"value_p05": 0.05, "value_p50": 0.5, "value_p95": 0.95}


def summaries(typed: DataFrame) -> DataFrame:
    """One row per unit and release with a value; a null unit counts as empty text."""
    month = F.concat_ws(" ", F.col("period").cast("string"), F.col("series_id"))
    return typed.where(F.col("value").isNotNull()).groupBy(F.coalesce("unit", F.lit("")).alias("unit"), "release").agg(
        F.count("value").alias("value_count"),
        F.hll_sketch_agg("series_id", COUNT_SIZE).alias("series"),
        F.hll_sketch_agg(month, COUNT_SIZE).alias("months"),
        F.kll_sketch_agg_double("value", VALUE_SIZE).alias("values"),
        F.max("loaded_at").alias("loaded_until"),
    )


def profiles(stored: DataFrame) -> DataFrame:
    """Per unit and release, the merged summaries of this and all earlier releases."""
    upto = stored.select("unit", F.col("release").alias("upto")).distinct()
    merged = upto.join(stored, "unit").where(F.col("release") <= F.col("upto")).groupBy("unit", "upto").agg(
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("series")).alias("series_count"),
        F.hll_sketch_estimate(F.hll_union_agg("months")).alias("month_count"),
        F.kll_merge_agg_double("values").alias("values"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("values", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return merged.select("unit", F.col("upto").alias("release"), "value_count", "series_count", "month_count", *quantiles)
