"""Reporting layer built on the loaded sales channel warehouse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.marts.channel import views
from starloom.marts.channel.tables import ChannelMart
from starloom.operators.ordering import rank_descending, top_k_with_ties
from starloom.plans.view import View
from starloom.runtime import map_concurrently, run_concurrently

TOP_PRODUCTS_LIMIT = 10


class MaterializedRanking(NamedTuple):
    """A dense ranking of a view, materialized because a global SQL rank would sort all rows in a single task."""

    name: str
    view: View
    measure: str
    key: list[str]
    rank: str = "revenue_rank"

    def of(self, mart: ChannelMart, **overrides: DataFrame) -> DataFrame:
        """Read the view and add a dense rank by the measure, in descending order."""
        return rank_descending(
            mart.read(self.view, **overrides),
            self.measure,
            self.key,
            self.rank,
            dense=True,
        )


CUSTOMER_RANKING = MaterializedRanking(
    "customer_ranking", views.CUSTOMER_VALUE, "revenue", ["buyer_id"], "value_rank"
)
PRODUCT_RANKING = MaterializedRanking(
    "product_ranking", views.PRODUCT_PERFORMANCE, "total_revenue", ["product_id"]
)
INTERNET_RANKING = MaterializedRanking(
    "internet_ranking", views.INTERNET_PRODUCTS, "revenue", ["product_id"]
)
RESELLER_RANKING = MaterializedRanking(
    "reseller_ranking", views.RESELLER_PERFORMANCE, "revenue", ["buyer_id", "territory"]
)
VELOCITY_RANKING = MaterializedRanking(
    "velocity_ranking",
    views.SALES_VELOCITY,
    "avg_monthly_revenue",
    ["product_id"],
    "velocity_rank",
)
RANKINGS = (
    CUSTOMER_RANKING,
    PRODUCT_RANKING,
    INTERNET_RANKING,
    RESELLER_RANKING,
    VELOCITY_RANKING,
)


def top_products(mart: ChannelMart, k: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top k products by revenue, including ties."""
    products_df = mart.read(views.PRODUCT_PERFORMANCE).drop(
        "product_name", "category", "subcategory"
    )
    return top_k_with_ties(products_df, "total_revenue", k, "revenue_rank")


def publish_views(mart: ChannelMart) -> None:
    """Convert the fiscal year labels in dim_date to integers for sorting and filtering, then publish the views."""
    mart.build(mart.table_names())
    year_number = F.replace("fiscal_year", F.lit(views.FISCAL_YEAR_PREFIX), F.lit(""))
    mart.rewrite_column("dim_date", "fiscal_year", year_number, "int")
    mart.publish()


def catalog(mart: ChannelMart) -> DataFrame:
    """Return the warehouse tables and published views with their row counts, which are computed once per load."""
    warehouse = mart.warehouse
    object_names = [*mart.table_names(), *mart.views]
    if warehouse.is_newer("catalog", than=mart.table_names()):
        catalog_df = warehouse.table("catalog")
        if {row.object_name for row in catalog_df.collect()} == set(object_names):
            return catalog_df
    line_view_counts = warehouse.sql(views.LINE_VIEW_SIZES).first().asDict()
    return warehouse.report(
        "catalog", warehouse.overview(object_names, known_sizes=line_view_counts)
    )


def publish(mart: ChannelMart) -> None:
    """Publish the views, then materialize the rankings, standard reports and catalog."""
    spark, warehouse = mart.spark, mart.warehouse
    publish_views(mart)
    run_concurrently(
        spark,
        lambda: map_concurrently(
            spark,
            lambda ranking: warehouse.replace(ranking.name, ranking.of(mart)),
            RANKINGS,
        ),
        lambda: mart.store_reports(
            [views.YEARLY_GROWTH, views.AGE_GROUPS, views.MONTHS_SIDE_BY_SIDE]
        ),
        lambda: warehouse.report("top_products", top_products(mart)),
        lambda: catalog(mart),
    )
