"""Prepared views of one source folder, built once and shared by the queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import views as v
from marketlens.sources.stored import written
from marketlens.sources.tables import Sources


class Prepared:
    """The source tables of a folder and the views derived from them.

    Each view is defined once per instance, so a query that uses one view in
    several branches carries the same plan in each, and Spark reuses its shuffles.
    """

    def __init__(self, sources: Sources):
        self.src = sources

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet",
           deduplicated: bool = False) -> "Prepared":
        return cls(Sources(spark, source_dir, fmt, deduplicated))

    def stored(self, *names: str, folder: str | None = None,
               columns: dict[str, tuple[str, ...]] | None = None) -> "Prepared":
        """Prepared views that read the named ones from Parquet tables, so that a query
        with several branches computes them once.

        The tables are written in order, each from those before it, below ``folder`` or
        as new tables in the shared folder.  Of a view in ``columns``, only the columns named
        there are computed and kept, for queries that read no others.
        """
        kept = Prepared(self.src)
        for name in names:
            view = getattr(kept, name)
            if columns and name in columns:
                view = view.select(*columns[name])
            if folder:
                view.write.mode("overwrite").parquet(f"{folder}/{name}")
                view = self.src.spark.read.parquet(f"{folder}/{name}")
            else:
                view = written(view, name)
            kept.__dict__[name] = view
        return kept

    @cached_property
    def reviews(self) -> DataFrame:
        """The reviews without copies, as a view so that jobs can store them."""
        return self.src.reviews

    @cached_property
    def orders_located(self) -> DataFrame:
        return v.orders_located(self.src.orders, self.src.shoppers, self.src.states)

    @cached_property
    def order_places(self) -> DataFrame:
        """Located orders for queries that need nothing but their place: the full view if
        it is in use anyway, else from the two ids of the orders alone."""
        if "orders_located" in self.__dict__:
            return self.orders_located
        return v.orders_located(self.src.only("shop_orders", "customer_id"),
                                self.src.shoppers, self.src.states)

    @cached_property
    def sellers_located(self) -> DataFrame:
        return v.sellers_located(self.src.merchants, self.src.states)

    @cached_property
    def items_located(self) -> DataFrame:
        return v.items_located(self.src.lines, self.order_places)

    @cached_property
    def items_categorized(self) -> DataFrame:
        return v.items_categorized(self.items_located, self.src.products, self.src.categories)

    @cached_property
    def items_with_sellers(self) -> DataFrame:
        return v.items_with_sellers(self.items_categorized, self.src.merchants)

    @cached_property
    def order_totals(self) -> DataFrame:
        return v.order_totals(self.src.only("order_lines", "price", "freight"), self.order_places)

    @cached_property
    def order_reviews(self) -> DataFrame:
        return v.order_reviews(self.reviews, self.orders_located)

    @cached_property
    def review_places(self) -> DataFrame:
        """Score and place of every review of a located order."""
        return v.review_places(self.reviews, self.order_places)

    @cached_property
    def item_reviews(self) -> DataFrame:
        return v.item_reviews(self.items_categorized, self.reviews)

    @cached_property
    def order_payments(self) -> DataFrame:
        return v.order_payments(self.src.payments, self.order_places)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        return v.delivered_orders(self.orders_located)

    @cached_property
    def order_lead_times(self) -> DataFrame:
        return v.order_lead_times(self.delivered_orders)

    @cached_property
    def late_deliveries(self) -> DataFrame:
        return v.late_deliveries(self.order_reviews)
