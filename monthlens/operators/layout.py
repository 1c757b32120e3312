"""The published layout of a yearly report: a line per year, a column per series and measure.

Every edition has columns of its own, so each is written as a CSV file of its
own, in a folder per area and release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthlens.functions.numeric import round_half_even
from monthlens.operators.editions import EDITION

MEASURES = ["volume", "share_pct", "growth_pct", "threshold", "zscore"]


def column_names(members: DataFrame) -> DataFrame:
    """``header`` per edition. A series goes by its alias, or by its id where that is missing or shared."""
    same = F.count(F.lit(1)).over(Window.partitionBy(*EDITION, F.lower("alias")))
    by_id = F.coalesce(F.trim("alias") == "", F.lit(True)) | (same > 1)
    series = F.struct((F.col("role") == "total").alias("is_total"), "series_id", "name")
    named = members.withColumn("name", F.when(by_id, F.col("series_id")).otherwise(F.col("alias")))
    rosters = named.groupBy(*EDITION).agg(F.sort_array(F.collect_list(series)).alias("s"))
    each = lambda ending, of="s": F.transform(of, lambda x: F.concat(x["name"], F.lit(ending)))
    parts = F.transform(F.filter("s", lambda x: ~x["is_total"]), lambda x: F.concat(x["name"], F.lit("_Pct")))
    header = F.concat(
        F.array(F.lit("Year")), each("_Vol"), parts, F.array(F.lit("Combined_Pct")), each("_GrowthRate"), each("_Threshold"), each("_Z")
    )
    return rosters.select(*EDITION, header.alias("header"))


def _quoted(name: Column) -> Column:
    return F.when(name.rlike('[",]'), F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(name)


def report_files(grid: DataFrame, members: DataFrame) -> DataFrame:
    """One row per edition with the text of its CSV file: ``area_id, release, value``."""
    number = lambda x: F.coalesce(round_half_even(x, 2).cast("string"), F.lit(""))
    flag = lambda x: F.when(x, "True").otherwise("False")
    series = F.struct((F.col("role") == "total").alias("is_total"), "series_id", *MEASURES)
    years = grid.groupBy(*EDITION, "year").agg(
        F.sort_array(F.collect_list(series)).alias("s"), F.max("combined_pct").alias("combined_pct")
    )
    each = lambda measure, write: F.transform("s", lambda x: write(x[measure]))
    shares = F.transform(F.filter("s", lambda x: ~x["is_total"]), lambda x: number(x["share_pct"]))
    cells = F.concat(
        F.array(F.col("year").cast("string")), each("volume", number), shares, F.array(number(F.col("combined_pct"))),
        each("growth_pct", number), each("threshold", flag), each("zscore", number),
    )
    lines = years.select(*EDITION, F.struct("year", F.array_join(cells, ",").alias("line")).alias("y"))
    files = lines.groupBy(*EDITION).agg(F.sort_array(F.collect_list("y")).alias("years"))
    first = F.concat(F.lit("row_id,"), F.array_join(F.transform("header", _quoted), ","))
    rest = F.transform("years", lambda y, i: F.concat(i.cast("string"), F.lit(","), y["line"]))
    return files.join(column_names(members), EDITION).select(
        *EDITION, F.array_join(F.concat(F.array(first), rest), "\n").alias("value")
    )


def write_report_files(files: DataFrame, path: str) -> None:
    """Write each edition's file into ``area_id=.../release=...`` below ``path``."""
    files.write.partitionBy(*EDITION).text(path)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """The written files as one row per edition and year, measures as arrays in the header's order."""
    files = spark.read.schema("value string, area_id long, release string").text(path, wholetext=True)
    lines = F.split("value", "\n")
    names = F.regexp_extract_all(lines[0], F.lit('(?:^|,)("(?:[^"]|"")*"|[^,"]*)'), 1)
    plain = lambda x: F.when(x.startswith('"'), F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(x)
    rows = files.select(
        *EDITION,
        F.transform(F.slice(names, F.lit(2), F.size(names)), plain).alias("header"),
        F.explode(F.filter(F.slice(lines, F.lit(2), F.size(lines)), lambda x: x != "")).alias("line"),
    ).withColumn("c", F.split("line", ",", -1)).withColumn("n", ((F.size("c") - 2) / 5).cast("int"))
    n = F.col("n")
    number = lambda x: F.when(x != "", x.cast("double"))  # an empty cell is a null, no text to parse
    numbers = lambda start, length: F.transform(F.slice("c", start, length), number)
    return rows.select(
        *EDITION,
        F.col("c")[0].cast("int").alias("row_id"),
        F.col("c")[1].cast("int").alias("year"),
        "header",
        numbers(F.lit(3), n).alias("volume"),
        numbers(n + 3, n - 1).alias("share_pct"),
        number(F.get("c", 2 * n + 1)).alias("combined_pct"),
        numbers(2 * n + 3, n).alias("growth_pct"),
        F.transform(F.slice("c", 3 * n + 3, n), lambda x: x == "True").alias("threshold"),
        numbers(4 * n + 3, n).alias("zscore"),
    )
