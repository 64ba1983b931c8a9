"""Test reports on small synthetic datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.marts.attrition.queries import exit_score_analysis
from starloom.marts.channel import queries as channel
from starloom.marts.fulfilment.queries import delivery_progress, fulfilment_line_kpis
from starloom.marts.revenue.queries import revenue_day_part_totals
from starloom.marts.supply_chain import queries as supply_chain
from starloom.marts.supply_chain.expected import PLAN_WITHOUT_FORECAST_SQL
from starloom.marts.supply_chain.stock import with_stockout_days
from starloom.sources.tables import Sources
from tests.awkward import write_sources
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write sources with four sales of two products to one customer and one reseller, plus a customer with no orders."""
    sales = [
        ("Internet", 1, "bell", datetime(2013, 5, 1, 5), 10, 4),
        ("Internet", 1, "bike", datetime(2013, 6, 1, 9), 600, 400),
        ("Reseller", 3, "bike", datetime(2013, 6, 2, 11), 360, 300),
        ("Internet", 1, "bell", datetime(2019, 3, 4, 22), 30, 6),
    ]
    order_lines = [
        dict(zip(("sales_channel", "buyer_id", "product_id", "order_time"), sale))
        | {"sale_id": i, "order_number": i, "line_number": 1, "quantity": 1}
        | {
            "unit_price": Decimal(amount),
            "sales_amount": Decimal(amount),
            "product_cost": Decimal(cost),
        }
        for i, (*sale, amount, cost) in enumerate(sales)
    ]
    buyer_rows = [
        (1, "Customer", " oak by", "North"),
        (2, "Customer", "ELMTON", None),
        (3, "Reseller", None, "East"),
    ]
    buyers = [
        dict(
            zip(("buyer_id", "buyer_type", "city", "territory"), buyer),
            extract_date=date(2015, 1, 1),
        )
        for buyer in buyer_rows
    ]
    products = [
        {"product_id": "bell", "category": "cycling "},
        {"product_id": "bike", "category": "CYCLING", "color": "red"},
    ]
    tables = {"order_lines": order_lines, "buyers": buyers, "products": products}
    return write_sources(tmp_path_factory.mktemp("shop"), tables)


def test_each_order_is_counted_under_one_shipment_status(spark, sources):
    statuses = [
        "Delivered",
        "Delivered",
        "In Transit",
        "Planned",
        "Returned",
        None,
        "delivered",
    ]
    shipments = [
        {
            "shipment_number": i,
            "order_number": i,
            "delivery_number": i,
            "shipment_status": status,
        }
        for i, status in enumerate(statuses)
    ]
    shipments[0] |= {
        "shipped_lines": [
            {"product_id": "bell", "shipped_quantity": 1},
            {"product_id": "bike", "shipped_quantity": 1},
        ],
        "delivered_lines": [{"product_id": "bell"}] * 2,
    }
    order_lines = [{"sale_id": i, "order_number": i, "quantity": 10} for i in range(8)]
    source_dir = sources(order_lines=order_lines, shipments=shipments)
    assert rows_of(delivery_progress(spark, source_dir)) == [(2, 1, 1, 1, 2, 1, 90.0)]
    assert rows_of(fulfilment_line_kpis(spark, source_dir)) == [(3, 90.0)]


def test_leaver_without_exit_interview_is_not_classified_as_employed(spark, sources):
    exit_records = [
        [{"attrition": True}],
        [{"attrition": True, "exit_interview_score": 1}],
        [],
    ]
    source_dir = sources(
        employees=[
            {"employee_id": i, "exit_records": records}
            for i, records in enumerate(exit_records)
        ]
    )
    categories_df = exit_score_analysis(spark, source_dir).filter(
        "breakdown = 'department_and_category'"
    )
    expected = [("No Exit Interview", 1), ("High Dissatisfaction", 1)]
    assert_same_rows(categories_df.select("exit_score_category", "leavers"), expected)


def test_monthly_reports_cover_every_year(spark, shop):
    expected = [
        (date(2013, 5, 1), 10, 0),
        (date(2013, 6, 1), 600, 360),
        (date(2019, 3, 1), 30, 0),
    ]
    assert_same_rows(channel.channel_months_side_by_side(spark, shop), expected)
    trend_2019_df = channel.channel_monthly_trend(spark, shop).filter(
        "year(order_month) = 2019"
    )
    assert rows_of(
        trend_2019_df.select("fiscal_year", "fiscal_quarter", "revenue")
    ) == [(2018, 3, 30)]


def test_profit_by_channel_and_tier(spark, shop):
    expected = [
        ("Internet", 2013, "Entry", 1, 10, 4, 6, 60.0, 206),
        ("Internet", 2013, "Premium", 1, 600, 400, 200, 100 / 3, 206),
        ("Reseller", 2013, "Premium", 1, 360, 300, 60, 100 / 6, 60),
    ]
    assert_same_rows(channel.channel_tier_profit(spark, shop), expected)


def test_customer_and_product_profiles(spark, shop):
    customers_df = channel.channel_customer_profile(spark, shop)
    assert_same_rows(
        customers_df.select(
            "buyer_id",
            "city",
            "territory",
            "rfm_score",
            "rfm_segment",
            "order_count",
            "profit",
        ),
        [
            (1, "Oak By", "North", 6, "At Risk", 3, 230),
            (2, "Elmton", None, None, None, 0, None),
        ],
    )
    products_df = channel.channel_product_profile(spark, shop)
    assert_same_rows(
        products_df.select(
            "product_id",
            "color",
            "avg_unit_price",
            "product_tier",
            "revenue",
            "category_revenue",
        ),
        [
            ("bell", "NA", 20.0, "Entry", 40, 640),
            ("bike", "Red", 600.0, "Premium", 600, 640),
        ],
    )


def test_night_day_parts_are_aggregated_separately(spark, shop):
    expected = [
        ("Night (0-5)", 1, 10, 10, 1),
        ("Morning (6-11)", 2, 960, 480, 96),
        ("Night (21-23)", 1, 30, 30, 3),
    ]
    assert_same_rows(revenue_day_part_totals(spark, shop), expected)


def test_stockout_lasts_until_next_inventory_snapshot(spark, sources):
    snapshots = [
        ("A", 1, 0, 3),
        ("A", 1, -2, 3),
        ("A", 4, None, None),
        ("A", 6, 0, 3),
        ("B", 9, 5, 0),
        ("B", 0, 5, None),
    ]
    rows = [
        {
            "product_id": "bell",
            "store_id": "S1",
            "warehouse_id": warehouse_id,
            "stock_level": stock_level,
        }
        | {"last_updated": date(2014, 6, day) if day else None}
        for warehouse_id, day, stock_level, _ in snapshots
    ]
    actual_df = with_stockout_days(Sources(spark, sources(inventory=rows))["inventory"])
    assert_same_rows(
        actual_df.select("stock_level", "stockout_days"),
        [snapshot[2:] for snapshot in snapshots],
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "sample_dir"])
def test_replenishment_plan_matches_individual_reports(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    plan_df = supply_chain.replenishment_plan(spark, source_dir)
    forecast_cols = ["product_id", "forecast_30_days"]
    assert_matches_sql(
        plan_df.drop("forecast_30_days"), PLAN_WITHOUT_FORECAST_SQL, source_dir
    )
    expected_df = (
        supply_chain.demand_forecast_by_product(spark, source_dir)
        .select(forecast_cols)
        .dropna()
    )
    assert_same_rows(plan_df.select(forecast_cols).dropna(), rows_of(expected_df))
