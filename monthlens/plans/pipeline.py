"""Shared stages of the edition analytics, from raw tables to attached values.

:class:`EditionPipeline` wires the raw feed through validation, monthly
means and yearly means to edition members, lazily: each property is a
DataFrame plan, and Spark runs only what a job's result needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthlens.operators import editions as ed
from monthlens.session import materialize
from monthlens.sources import feeds, tables


class EditionPipeline:
    """Lazy stages from raw observation rows to edition-level values.

    ``typed`` may be given to run the analytics on another typed source (for
    example records ingested from saved responses); it needs the columns
    ``release, series_id, period, value``. ``monthly`` replaces the monthly
    means outright, and ``catalog``, ``areas`` and ``prices`` replace the
    tables otherwise read from ``data_dir``. ``materialize`` checkpoints the
    monthly statistics and the edition members once they are first needed.
    With ``yearly_only`` no single months are kept, for jobs that need means of years alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        typed: DataFrame | None = None,
        monthly: DataFrame | None = None,
        catalog: DataFrame | None = None,
        areas: DataFrame | None = None,
        prices: DataFrame | None = None,
        materialize: bool = True,
        yearly_only: bool = False,
    ):
        self.spark = spark
        self.yearly_only = yearly_only
        self.materialize = materialize
        self.data_dir = data_dir
        self._typed = typed
        self._monthly = monthly
        # Tables given directly take the place of those in ``data_dir``.
        for name, df in (("catalog", catalog), ("areas", areas), ("prices", prices)):
            if df is not None:
                self.__dict__[name] = df

    # raw inputs -------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return tables.observations(self.spark, self.data_dir)

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.series_catalog(self.spark, self.data_dir)

    @cached_property
    def areas(self) -> DataFrame:
        return tables.areas(self.spark, self.data_dir)

    @cached_property
    def raw_prices(self) -> DataFrame:
        return tables.price_records(self.spark, self.data_dir)

    # typed values -----------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        if self._typed is not None:
            return self._typed
        return feeds.typed_rows(self.raw)

    @cached_property
    def years(self) -> DataFrame:
        """Per release, series and year: its means, and value sum, value count and row count of each month.

        The only aggregation over the raw feed. With ``materialize`` it is
        written once under the shared checkpoint folder, so jobs with several
        outputs, or several branches over the same values, read the compact
        table instead of scanning and validating the raw feed again.
        """
        def build():
            years = feeds.months_by_year(self.typed)
            return years.drop("months") if self.yearly_only else years

        if not self.materialize:
            return build()
        return materialize(self.spark, build())

    def _yearly_column(self, name: str) -> DataFrame:
        return self.years.where(F.col(name).isNotNull()).select("release", "series_id", "year", F.col(name).alias("volume"))

    @cached_property
    def stats(self) -> DataFrame:
        """The same with one row per release, series and month."""
        return self.years.select("release", "series_id", F.inline("months")).where(F.col("period").isNotNull())

    @cached_property
    def monthly(self) -> DataFrame:
        """``release, series_id, period, value``: monthly means, non-null only."""
        if self._monthly is not None:
            return self._monthly
        return feeds.means_from_stats(self.stats)

    @cached_property
    def yearly(self) -> DataFrame:
        """``release, series_id, year, volume``: plain means of the monthly values."""
        if self._monthly is None:
            return self._yearly_column("volume")
        return feeds.yearly_means(self.monthly)

    @cached_property
    def raw_yearly(self) -> DataFrame:
        """``release, series_id, year, volume``: means of the raw non-null values."""
        return self._yearly_column("raw_volume")

    @cached_property
    def monthly_sums(self) -> DataFrame:
        """``release, series_id, period, value``: sums, 0 for months of only null values."""
        return feeds.sums_from_stats(self.stats)

    @cached_property
    def prices(self) -> DataFrame:
        """Driver price per release, series and month: mean of the non-null typed values."""
        typed = feeds.typed_rows(self.raw_prices).select("release", "series_id", "period", "value")
        return feeds.monthly_means(typed).withColumnRenamed("value", "price")

    # editions ---------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        """Edition members: parts with a yearly mean in the release plus the area's total."""
        def build():
            present = self.yearly.select("release", "series_id").distinct()
            return ed.edition_members(present, self.catalog, self.areas)

        if not self.materialize:
            return build()
        return materialize(self.spark, build())

    @cached_property
    def yearly_rows(self) -> DataFrame:
        return ed.attach(self.yearly, self.members)

    @cached_property
    def raw_yearly_rows(self) -> DataFrame:
        return ed.attach(self.raw_yearly, self.members)

    @cached_property
    def monthly_rows(self) -> DataFrame:
        return ed.attach(self.monthly, self.members)

    @cached_property
    def year_panel(self) -> DataFrame:
        """One row per edition year with a map of its series' twelve monthly values."""
        if self._monthly is None:
            values = feeds.each_month(self.years, feeds.month_mean)
        else:
            values = feeds.months_together(self.monthly)
        return ed.panel(ed.attach(values, self.members), "year", "values")

    @cached_property
    def months(self) -> DataFrame:
        """One row per edition month with a map of its series' values."""
        return ed.months_of_years(self.year_panel)

    @cached_property
    def month_sums(self) -> DataFrame:
        """The same with sums in place of means, 0 for months of only null values."""
        values = feeds.each_month(self.years, feeds.month_sum)
        return ed.months_of_years(ed.panel(ed.attach(values, self.members), "year", "values"))

    @cached_property
    def monthly_sum_rows(self) -> DataFrame:
        return ed.attach(self.monthly_sums, self.members)
