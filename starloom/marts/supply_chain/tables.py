"""Supply-chain star schemas for sales and inventory, with conformed product and supplier dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.numbers import MONEY_TYPE
from starloom.marts.supply_chain import demand, stock, suppliers
from starloom.operators.dimensions import (
    build_dimension,
    build_dense_calendar,
    with_surrogate_key,
)
from starloom.operators.distributions import argmax_label
from starloom.plans.mart import Mart, partitioned_table, table


class _SharedDimensions(Mart):
    """Conformed dimensions shared by both star schemas."""

    source_names = ("order_lines", "inventory", "supplier_offers")

    @table
    def dim_product(self) -> DataFrame:
        """Dimension of sold products, with surrogate keys assigned in order of first sale."""
        return build_dimension(
            self.sources["order_lines"],
            "product_id",
            "product_key",
            first_seen_by="sale_id",
        )

    @table
    def dim_supplier(self) -> DataFrame:
        """Supplier dimension, using the most frequent spelling of each supplier's name."""
        name_counts = (
            self.sources.distinct("supplier_offers")
            .groupBy("supplier_id", "supplier_name")
            .count()
        )
        most_frequent_name = argmax_label("supplier_name", F.col("count")).alias(
            "supplier_name"
        )
        return with_surrogate_key(
            name_counts.groupBy("supplier_id").agg(most_frequent_name),
            ["supplier_id"],
            "supplier_key",
        )


class SupplyChainMart(_SharedDimensions):
    """Star schema of store sales, keyed by product, store and date."""

    name = "supply_chain"

    @table
    def stg_sales(self) -> DataFrame:
        """Deduplicated order lines, with null quantities and amounts filled with 0."""
        order_lines = self.sources.distinct("order_lines").fillna(
            0, ["quantity", "sales_amount"]
        )
        return order_lines.select(
            "sale_id",
            "order_time",
            "product_id",
            "store_id",
            "quantity",
            "sales_amount",
        )

    @table
    def dim_store(self) -> DataFrame:
        """Store dimension, with surrogate keys assigned in order of first sale."""
        return build_dimension(
            self.sources["order_lines"],
            "store_id",
            "store_key",
            first_seen_by="sale_id",
        )

    @table
    def dim_time(self) -> DataFrame:
        """Date dimension covering every day from the first sale to the last."""
        return build_dense_calendar(self.sources["order_lines"], "order_time")

    @partitioned_table("sale_year")
    def fact_sales(self) -> DataFrame:
        """One row per distinct order line. Lines missing a product, store or time are kept with a null foreign key."""
        joined_df = self.stg_sales.join(self.dim_product, "product_id", "left").join(
            self.dim_store, "store_id", "left"
        )
        return joined_df.select(
            "sale_id",
            date_key("order_time").alias("date_key"),
            "product_key",
            "store_key",
            F.col("quantity").alias("quantity_sold"),
            F.col("sales_amount").cast(MONEY_TYPE).alias("revenue"),
            F.year("order_time").alias("sale_year"),
        )

    @table
    def monthly_product_sales(self) -> DataFrame:
        """Units and revenue per product and month. Includes duplicate rows, as the planning reports do."""
        return demand.build_demand_series(self.sources["order_lines"], ["month"]).drop(
            "grain"
        )

    @table
    def product_turnover(self) -> DataFrame:
        """Inventory turnover per product. Includes duplicate rows, as the planning reports do."""
        return stock.compute_inventory_turnover(
            self.sources["order_lines"], self.sources["inventory"]
        )

    @table
    def supplier_performance(self) -> DataFrame:
        """Quoted and actual lead times per supplier."""
        return suppliers.build_supplier_scorecard(
            self.sources.distinct("supplier_offers")
        )


class InventoryMart(_SharedDimensions):
    """Inventory snapshots keyed by product, warehouse and date. Suppliers use a bridge table to avoid join fan-out."""

    name = "inventory"

    @table
    def dim_warehouse(self) -> DataFrame:
        """Warehouse dimension, with surrogate keys assigned in `warehouse_id` order."""
        return build_dimension(
            self.sources["inventory"], "warehouse_id", "warehouse_key"
        )

    @table
    def dim_time(self) -> DataFrame:
        """Date dimension covering every day from the first inventory snapshot to the last."""
        return build_dense_calendar(self.sources["inventory"], "last_updated")

    @table
    def bridge_product_supplier(self) -> DataFrame:
        """One row per supplier offer. Products with no sales have a null `product_key`."""
        offers = self.sources.distinct("supplier_offers").select(
            "product_id", "supplier_id", "lead_time_days"
        )
        return (
            offers.join(self.dim_product, "product_id", "left")
            .join(self.dim_supplier, "supplier_id")
            .select(
                "product_id",
                "supplier_id",
                "product_key",
                "supplier_key",
                "lead_time_days",
            )
        )

    @partitioned_table("count_year")
    def fact_inventory(self) -> DataFrame:
        """One row per distinct inventory snapshot, with its reorder quantity and stockout days."""
        self.after("dim_time")
        snapshots = stock.with_stockout_days(self.sources.distinct("inventory"))
        joined_df = snapshots.join(self.dim_product, "product_id", "left").join(
            self.dim_warehouse, "warehouse_id"
        )
        return joined_df.select(
            *stock.INVENTORY_KEY,
            date_key("last_updated").alias("date_key"),
            "product_key",
            "warehouse_key",
            "stock_level",
            "reorder_level",
            stock.shortfall().alias("reorder_quantity"),
            "stockout_days",
            F.year("last_updated").alias("count_year"),
        )
