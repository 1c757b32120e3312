"""Saved service responses: unwrap the JSON envelopes into typed records.

A successful fetch stores ``{"request": ..., "response": {"total": N, "data": [...]}}``;
a failed one stores ``{"error": ...}`` with a non-200 status. Parsing uses
``from_json`` with a declared schema, so pretty-printed and escaped bodies
parse alike on the executors, and only the fields used are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthlens.functions.text import bad_field, parse_period, parse_value

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("seriesId", T.StringType()),
        T.StructField("seriesDescription", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField("total", T.LongType()),
                    T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
                ]
            ),
        )
    ]
)

OK_STATUS = 200


def parsed_envelopes(responses: DataFrame) -> DataFrame:
    """Successful fetches with their parsed ``response`` struct; failed fetches are dropped."""
    return responses.where(F.col("http_status") == OK_STATUS).select(
        "response_id",
        "fetched_at",
        "release",
        F.from_json("body", ENVELOPE_SCHEMA)["response"].alias("response"),
    )


def scan_records(responses: DataFrame) -> DataFrame:
    """One raw record per element of ``response.data`` of every successful fetch.

    ``position`` is the element's 0-based index. A successful body without a
    ``response.data`` array fails the query (``raise_error``) instead of
    silently giving no rows.
    """
    env = parsed_envelopes(responses)
    data = F.when(
        F.col("response.data").isNull(),
        F.raise_error(
            F.concat(F.lit("successful response without response.data: "), F.col("response_id").cast("string"))
        ),
    ).otherwise(F.col("response.data"))
    return env.select("response_id", "fetched_at", "release", F.posexplode(data).alias("position", "rec")).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "release",
        F.col("rec.period").alias("period"),
        F.col("rec.seriesId").alias("series_id"),
        F.col("rec.seriesDescription").alias("series_description"),
        F.col("rec.value").alias("value"),
        F.col("rec.unit").alias("unit"),
        "fetched_at",
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Typed records with strict parsing: any malformed period or value fails the query.

    Nothing is dropped or de-duplicated; repeated fetches give repeated records.
    The check is a filter, so it runs whatever columns are read of the result.
    """
    field = bad_field("period", "value")
    text = F.concat_ws(", ", F.coalesce("period", F.lit("<null>")), "value")
    malformed = F.raise_error(F.concat(F.lit("malformed "), F.replace(field, F.lit("both"), F.lit("period and value")), F.lit(" in response record: "), text))
    sound = F.when(field.isNull(), F.lit(True)).otherwise(malformed.cast("boolean"))
    return records.where(sound).select(
        "response_id",
        "position",
        "release",
        parse_period("period").alias("period"),
        "series_id",
        F.col("series_description").alias("description"),
        parse_value("value").alias("value"),
        "unit",
        "fetched_at",
    )


INGEST_COLUMNS = ["release", "series_id", "period", "description", "value", "unit", "response_id", "fetched_at"]


def latest_fetch(records: DataFrame) -> DataFrame:
    """Per release, series and period, the record of the latest fetch.

    Latest means greatest ``fetched_at``, then greatest ``response_id``; within
    one response the smallest position wins. The choice is a ``max`` over a
    struct whose leading fields are the ordering, so it aggregates partially on
    the map side and is idempotent: merging a stored result with new records by
    the same rule gives the same table as one pass over everything.
    """
    best = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("response_id"),
            (-F.col("position")).alias("neg_position"),
            F.col("description"),
            F.col("value"),
            F.col("unit"),
        )
    ).alias("best")
    return records.groupBy("release", "series_id", "period").agg(best).select(
        "release",
        "series_id",
        "period",
        F.col("best.description").alias("description"),
        F.col("best.value").alias("value"),
        F.col("best.unit").alias("unit"),
        F.col("best.response_id").alias("response_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        (-F.col("best.neg_position")).alias("position"),
    )


def truncated(responses: DataFrame) -> DataFrame:
    """Successful responses whose reported total exceeds the records returned."""
    env = parsed_envelopes(responses)
    returned = F.size("response.data")
    return (
        env.where(F.col("response.data").isNotNull() & (F.col("response.total") > returned))
        .select(
            "response_id",
            "release",
            F.col("response.total").alias("reported_total"),
            returned.cast("int").alias("returned"),
            (F.col("response.total") - returned).cast("bigint").alias("missing"),
            F.array_min(F.transform("response.data", lambda r: r["period"])).alias("oldest_period"),
        )
    )
