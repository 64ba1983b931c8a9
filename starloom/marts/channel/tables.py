"""Sales channel snowflake schema: two fact tables with conformed buyer, product, geography and date dimensions."""

from __future__ import annotations

import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import fiscal_attributes
from starloom.functions.text import UNKNOWN, title_case
from starloom.marts.buyers import REPORTING_DATE, get_earliest_records
from starloom.marts.channel import checks, members, views
from starloom.marts.channel.lines import (
    IS_INTERNET,
    IS_RESELLER,
    derived_measure_columns,
    get_valid_sales_lines,
)
from starloom.operators.customers import compute_rfm, rfm_segments
from starloom.operators.dimensions import (
    build_dimension,
    build_dense_calendar,
    get_distinct_members,
    get_distinct_dates,
    with_surrogate_key,
)
from starloom.operators.joins import prepare_for_skew_join, join_lookup
from starloom.operators.quality import summarize_quality_report
from starloom.operators.versioning import as_current_version
from starloom.plans.mart import Mart, partitioned_table, report, table
from starloom.plans.view import get_module_views

CALENDAR_DATE_RANGE = (
    datetime.date(views.FIRST_YEAR, 1, 1),
    datetime.date(views.LAST_YEAR, 12, 31),
)
GEOGRAPHY_COLUMNS = ("territory", "country", "city")


class ChannelMart(Mart):
    """Internet and reseller sales mart. Lines with an unmatched buyer or product are kept with a null surrogate key."""

    name = "channel"
    source_names = ("order_lines", "buyers", "products")
    views = get_module_views(views)
    shortcuts = {
        "vw_sales": "stg_lines",
        "fact_internet_sales": "_internet_lines",
        "vw_homed_sales": "_homed_lines",
        "vw_products": "_product_lookup",
        "vw_buyers": "_buyer_lookup",
        "vw_customers": "customers",
        "dim_reseller": "resellers",
        "vw_calendar": "calendar",
    }

    @cached_property
    def buyers(self) -> DataFrame:
        """The earliest record for each buyer, with city and country normalized to title case."""
        location_exprs = {"city": title_case("city"), "country": title_case("country")}
        return (
            get_earliest_records(self.sources["buyers"])
            .withColumns(location_exprs)
            .fillna({"occupation": UNKNOWN})
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Individual customers with their segments."""
        return members.customers(self.buyers)

    @cached_property
    def resellers(self) -> DataFrame:
        """Buyers that are resellers."""
        return members.resellers(self.buyers)

    @cached_property
    def products(self) -> DataFrame:
        """Deduplicated products with standardized text columns."""
        return members.standardize_products(self.sources.distinct("products"))

    @cached_property
    def priced_products(self) -> DataFrame:
        """Products with prices and price bands derived from internet sales."""
        return members.priced_products(
            self.products, self.stg_lines.filter(IS_INTERNET)
        )

    @cached_property
    def customer_measures(self) -> DataFrame:
        """RFM measures per internet buyer: recency in calendar days, distinct order count and total spend."""
        internet_lines_df = self.stg_lines.filter(IS_INTERNET)
        order_count = F.count_distinct("order_number")
        return compute_rfm(
            internet_lines_df,
            "buyer_id",
            "order_date",
            "revenue",
            order_count,
            lambda start, end: F.datediff(end, start),
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """Dense calendar covering the reporting years and any order dates outside them, with a has_orders flag."""
        order_times_df = self.sources["order_lines"].select("order_time")
        calendar_df = build_dense_calendar(
            order_times_df, "order_time", CALENDAR_DATE_RANGE
        ).withColumns(fiscal_attributes("full_date"))
        order_dates_df = get_distinct_dates(order_times_df).withColumn(
            "has_orders", F.lit(1)
        )
        return calendar_df.join(order_dates_df, "full_date", "left").fillna(
            {"has_orders": 0}
        )

    def at_home(self, lines_df: DataFrame) -> DataFrame:
        """Add the buyer's home territory to each line, dropping lines that have none."""
        home_territories_df = self.buyers.select(
            "buyer_id", F.col("territory").alias("home_territory")
        ).dropna()
        return join_lookup(lines_df, home_territories_df, "buyer_id", "inner")

    @property
    def _internet_lines(self) -> DataFrame:
        return self.stg_lines.filter(IS_INTERNET)

    @property
    def _homed_lines(self) -> DataFrame:
        return self.at_home(self.stg_lines)

    @property
    def _product_lookup(self) -> DataFrame:
        """Product lookup without prices, to avoid scanning the sales lines. Reports that need prices override it."""
        return prepare_for_skew_join(
            self.products.withColumn("product_tier", F.lit(None).cast("string"))
        )

    @property
    def _buyer_lookup(self) -> DataFrame:
        return prepare_for_skew_join(
            self.buyers.withColumnRenamed("territory", "home_territory")
        )

    @report
    def source_checks(self) -> DataFrame:
        """Data quality check results for the raw source tables."""
        return checks.source_checks(
            self.sources["order_lines"],
            self.sources["buyers"],
            self.sources["products"],
        )

    @report
    def source_check_totals(self) -> DataFrame:
        """Counts of passed and failed source checks."""
        return summarize_quality_report(self.source_checks)

    @partitioned_table("sales_channel")
    def stg_lines(self) -> DataFrame:
        """Valid sales lines before surrogate key lookups. Feeds prices, customer segments and both fact tables."""
        return get_valid_sales_lines(self.sources["order_lines"])

    @table
    def dim_date(self) -> DataFrame:
        """Date dimension, with the fiscal year formatted as a finance label such as FY2011."""
        return self.calendar.withColumn(
            "fiscal_year", F.concat(F.lit(views.FISCAL_YEAR_PREFIX), "fiscal_year")
        )

    @table
    def dim_territory(self) -> DataFrame:
        """One row per territory found in the order lines or buyers."""
        territories_df = get_distinct_members(
            *(
                self.sources[name].select("territory")
                for name in ("order_lines", "buyers")
            )
        )
        return build_dimension(territories_df, "territory", "territory_sk")

    @table
    def dim_geography(self) -> DataFrame:
        """One row per distinct buyer location."""
        locations_df = with_surrogate_key(
            get_distinct_members(self.buyers.select(*GEOGRAPHY_COLUMNS)),
            GEOGRAPHY_COLUMNS,
            "geography_sk",
        )
        return locations_df.join(self.dim_territory, "territory", "left").drop(
            "territory"
        )

    @table
    def dim_buyer(self) -> DataFrame:
        """Attributes common to customers and resellers, with a shared surrogate key range."""
        location_key = F.struct(*GEOGRAPHY_COLUMNS).alias("place")
        home_territory = F.col("territory").alias("home_territory")
        buyers_df = self.buyers.select(
            "buyer_id", "buyer_type", "occupation", home_territory, location_key
        )
        keyed_df = with_surrogate_key(buyers_df, ["buyer_id"], "buyer_sk")
        locations_df = self.dim_geography.join(
            self.dim_territory, "territory_sk", "left"
        )
        return join_lookup(
            keyed_df, locations_df.select(location_key, "geography_sk"), "place"
        ).drop("place")

    @table
    def rfm_segments(self) -> DataFrame:
        """RFM scores, segment and recommended action for each internet buyer."""
        return rfm_segments(self.customer_measures, "buyer_id")

    @table
    def dim_customer(self) -> DataFrame:
        """The initial SCD Type 2 version of each customer, effective from the first purchase date."""
        keyed_df = self.customers.join(
            self.dim_buyer.select("buyer_id", "buyer_sk"), "buyer_id"
        )
        segmented_df = keyed_df.join(
            self.rfm_segments.withColumnRenamed("segment", "rfm_segment"),
            "buyer_id",
            "left",
        )
        return as_current_version(
            segmented_df, F.coalesce("first_purchase_date", F.lit(REPORTING_DATE))
        )

    @table
    def dim_reseller(self) -> DataFrame:
        """One row per reseller."""
        return self.resellers.join(
            self.dim_buyer.select("buyer_id", "buyer_sk"), "buyer_id"
        )

    @table
    def dim_product(self) -> DataFrame:
        """The initial SCD Type 2 version of each product."""
        keyed_df = with_surrogate_key(
            self.priced_products, ["product_id"], "product_sk"
        )
        return as_current_version(keyed_df, F.lit(REPORTING_DATE))

    def _with_keys(self, lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.join(
                self.dim_buyer.select("buyer_id", "buyer_sk", "home_territory"),
                "buyer_id",
                "left",
            )
            .join(
                self.dim_product.select("product_id", "product_sk"),
                "product_id",
                "left",
            )
            .join(self.dim_territory, "territory", "left")
        )

    def _fact(self, channel_filter: str) -> DataFrame:
        """Build a fact table, adding derived measures after the joins since large dimensions force a shuffle."""
        lines_df = self.stg_lines.filter(channel_filter)
        derived_measures = derived_measure_columns()
        return (
            self._with_keys(lines_df.drop(*derived_measures))
            .withColumns(derived_measures)
            .select(self._with_keys(lines_df).columns)
        )

    @partitioned_table("order_year")
    def fact_internet_sales(self) -> DataFrame:
        """One row per internet sales line."""
        return self._fact(IS_INTERNET)

    @partitioned_table("order_year")
    def fact_reseller_sales(self) -> DataFrame:
        """One row per reseller sales line."""
        return self._fact(IS_RESELLER)

    def load(self) -> Self:
        """Load and export the tables. Views are published by the reporting job; existing views remain readable."""
        self.load_tables()
        self.export_tables()
        return self
