"""Lazy access to every layer of the marketplace model from one set of raw tables.

``Marketplace`` wires the builders together: each property is a lazy
DataFrame built from the ones it needs, so a report asks for what it uses
and Catalyst prunes the rest. Nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import cleaning, kpis, star
from marketlake.sources.landing import read_all_landing


def layer(build):
    """A lazily built table of the model, passed through the model's ``stage`` hook if it has one."""
    def get(self) -> DataFrame:
        if self.stage:
            return self.stage(build.__name__, lambda: build(self))
        return build(self)

    get.__name__ = build.__name__
    get.__doc__ = build.__doc__
    return cached_property(get)


class Marketplace:
    """The clean layer and star schema over one set of raw tables.

    ``stage(name, build)`` optionally returns a stored copy of a table,
    calling ``build`` only when none is stored yet, so later tables build on
    stored ones and a stored table never re-plans its inputs.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], stage=None):
        self.spark = spark
        self.raw = raw
        self.stage = stage

    @classmethod
    def from_landing(cls, spark: SparkSession, base: str, stage=None) -> "Marketplace":
        return cls(spark, read_all_landing(spark, base), stage)

    # clean layer
    @layer
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw["shop_orders"])

    @layer
    def clean_buyers(self) -> DataFrame:
        return cleaning.clean_buyers(self.raw["buyers"])

    @layer
    def clean_merchants(self) -> DataFrame:
        return cleaning.clean_merchants(self.raw["merchants"])

    @layer
    def clean_order_lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw["order_lines"])

    @layer
    def clean_payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw["order_payments"])

    @layer
    def clean_reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw["order_reviews"])

    @layer
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw["products"], self.raw["category_names"])

    @layer
    def geo_centroids(self) -> DataFrame:
        return cleaning.geo_centroids(self.raw["geo_points"])

    # star schema
    @layer
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.clean_orders)

    @layer
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.clean_buyers, self.clean_orders, self.geo_centroids)

    @layer
    def dim_seller(self) -> DataFrame:
        return star.dim_seller(self.clean_merchants, self.geo_centroids)

    @layer
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.clean_products)

    @layer
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.clean_order_lines, self.clean_orders, self.clean_buyers)

    @layer
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.clean_orders, self.clean_buyers, self.clean_order_lines,
                                self.clean_payments, self.clean_reviews)

    @layer
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.clean_payments, self.clean_orders, self.clean_buyers)

    @layer
    def kpi_monthly(self) -> DataFrame:
        return kpis.kpi_monthly(self.fact_orders)

    @layer
    def kpi_sellers(self) -> DataFrame:
        return kpis.kpi_sellers(self.fact_sales, self.fact_orders, self.dim_seller)

    def table(self, name: str) -> DataFrame:
        """Any clean or star table by name."""
        return getattr(self, name)


CLEAN_NAMES = cleaning.CLEAN_TABLES
STAR_NAMES = ("dim_date", "dim_customer", "dim_seller", "dim_product", "fact_sales", "fact_orders",
              "fact_payments", "kpi_monthly", "kpi_sellers")
