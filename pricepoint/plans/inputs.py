"""Lazy DataFrames for every stage of the retail model over one source folder.

Nothing here runs a Spark job: each property returns a plan that Catalyst
prunes and optimises together with whatever consumes it.  Each stage is built
once per instance and shared, so a report that uses a table in several
branches reads (and analyses) it once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepoint.operators import conform, dimensions, enrich, pricing
from pricepoint.sources import raw


class RetailInputs:
    """The retail model's tables, derived from the raw tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 bucket_seconds: int = pricing.DEFAULT_BUCKET_SECONDS):
        self.spark = spark
        self.source_dir = source_dir
        self.bucket_seconds = bucket_seconds
        self._reads: dict[str, DataFrame] = {}
        self._dimensions: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._reads:
            self._reads[name] = raw.read_raw(self.spark, self.source_dir, name)
        return self._reads[name]

    def lines(self, dimension: str) -> DataFrame:
        return self.read(raw.DIMENSION_LINES[dimension]).select("value")

    def dimension(self, dimension: str) -> DataFrame:
        if dimension not in self._dimensions:
            self._dimensions[dimension] = dimensions.load_dimension(
                self.lines(dimension), dimensions.SPECS[dimension])
        return self._dimensions[dimension]

    def dimension_rejects(self, dimension: str) -> DataFrame:
        return dimensions.dimension_rejects(self.lines(dimension), dimensions.SPECS[dimension])

    @cached_property
    def price_history(self) -> DataFrame:
        return conform.load_price_history(self.read(raw.PRICE_HISTORY))

    @cached_property
    def sales_history(self) -> DataFrame:
        return conform.load_sales_history(self.read(raw.SALES_HISTORY))

    @property
    def price_events(self) -> DataFrame:
        return self.read(raw.PRICE_EVENTS)

    @property
    def sales_events(self) -> DataFrame:
        return self.read(raw.SALES_EVENTS)

    @cached_property
    def conformed_sales(self) -> DataFrame:
        return conform.conform_sales(self.sales_history, self.sales_events)

    def conformed_prices(self, distinct_history: bool = True) -> DataFrame:
        return conform.conform_prices(self.price_history, self.price_events, distinct_history)

    @cached_property
    def pricing_changes(self) -> DataFrame:
        """Changes for pricing; exact history repeats never alter a price."""
        return self.conformed_prices(distinct_history=False)

    @cached_property
    def priced_sales(self) -> DataFrame:
        return pricing.price_sales_as_of(self.conformed_sales, self.pricing_changes,
                                         self.bucket_seconds)

    @cached_property
    def clean_items(self) -> DataFrame:
        return enrich.clean_item_keys(self.dimension("item"), self.dimension("department"))

    @cached_property
    def enriched_sales(self) -> DataFrame:
        return self._enriched(self.priced_sales)

    def enriched_between(self, first_day: str, last_day: str) -> DataFrame:
        """Enriched sales of some days; those of other days are never priced."""
        days = F.col("sale_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        return self._enriched(pricing.price_sales_as_of(
            self.conformed_sales.where(days), self.pricing_changes, self.bucket_seconds))

    def _enriched(self, priced: DataFrame) -> DataFrame:
        return enrich.enrich_sales(priced, self.clean_items, self.dimension("currency"), self.dimension("calendar"))
