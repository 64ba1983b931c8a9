"""Layered SQL views for the sales channel mart: base views on tables, reports on those, and summaries on reports."""

from starloom.marts.channel.lines import IS_INTERNET, IS_RESELLER
from starloom.plans.view import View

# Inclusive range of years covered by the calendar-based reports.
FIRST_YEAR, LAST_YEAR = 2010, 2015
FISCAL_YEAR_PREFIX = "FY"

_IN_REPORTING_YEARS = f"order_year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
_MARGIN = "try_divide(100d * coalesce(sum(profit), 0), sum(revenue)) AS margin_pct"
_BY_CHANNEL = f"""
    coalesce(sum(IF({IS_INTERNET}, revenue, NULL)), 0) AS internet_revenue,
    coalesce(sum(IF({IS_RESELLER}, revenue, NULL)), 0) AS reseller_revenue
"""


def _rounded_pct_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to two decimals, so that threshold flags match the displayed value."""
    return f"round(try_divide(100 * CAST({numerator} AS DECIMAL(20, 2)), CAST({denominator} AS DECIMAL(20, 2))), 2)"


SALES = View(
    "vw_sales",
    "The lines of both channels.",
    "SELECT * FROM {fact_internet_sales} UNION ALL SELECT * FROM {fact_reseller_sales}",
)

CALENDAR = View(
    "vw_calendar",
    "The calendar with the fiscal year as a number, whether a load last stored it as a label or it was retyped since.",
    f"""
    SELECT * EXCEPT (fiscal_year), int(replace(string(fiscal_year), '{FISCAL_YEAR_PREFIX}')) AS fiscal_year
    FROM {{dim_date}}
    """,
)

PRODUCTS = View(
    "vw_products",
    "The current version of each product.",
    "SELECT * FROM {dim_product} WHERE is_current = 1",
)

CUSTOMERS = View(
    "vw_customers",
    "The current version of each customer.",
    "SELECT * FROM {dim_customer} WHERE is_current = 1",
)

GEOGRAPHY_HIERARCHY = View(
    "vw_geography_hierarchy",
    "Each place that belongs to a territory.",
    """
    SELECT geography_sk, city, country, territory_sk, territory
    FROM {dim_geography} JOIN {dim_territory} USING (territory_sk)
    """,
)

BUYERS = View(
    "vw_buyers",
    "Each buyer with as much of city, country and home territory as is known.",
    """
    SELECT buyer_sk, buyer_id, buyer_type, occupation, city, country, home_territory
    FROM {dim_buyer} LEFT JOIN {dim_geography} USING (geography_sk)
    """,
)

HOMED_SALES = View(
    "vw_homed_sales",
    "The lines of buyers at home in one of the few territories. The facts carry it, so no report joins the buyers.",
    """
    SELECT * FROM {vw_sales}
    WHERE array_contains((SELECT collect_set(territory) FROM {vw_geography_hierarchy}), home_territory)
    """,
)

PLACED_SALES = View(
    "vw_placed_sales",
    "The lines of the reporting years that have a known product and a buyer with a home territory.",
    f"""
    SELECT s.*, category, subcategory, product_tier
    FROM {{vw_homed_sales}} s JOIN {{vw_products}} p ON p.product_id = s.product_id
    WHERE {_IN_REPORTING_YEARS}
    """,
)

SALES_SUMMARY = View(
    "vw_sales_summary",
    "Sales per channel, quarter, the buyer's home territory and product subcategory.",
    f"""
    SELECT sales_channel, order_year, quarter AS order_quarter, home_territory AS territory, category, subcategory,
           fiscal_year, count(DISTINCT order_number) AS orders, sum(revenue) AS revenue, coalesce(sum(cost), 0) AS cost,
           coalesce(sum(discount), 0) AS discount, coalesce(sum(profit), 0) AS profit, {_MARGIN}
    FROM {{vw_placed_sales}} JOIN {{vw_calendar}} ON date_key = order_date_key
    GROUP BY sales_channel, order_year, quarter, home_territory, category, subcategory, fiscal_year
    """,
)

YEARLY_COMPARISON = View(
    "vw_yearly_comparison",
    "The two channels side by side per year. Orders are counted per year, so that none counts twice.",
    f"""
    WITH channels AS (
        SELECT order_year, sales_channel, count(DISTINCT order_number) AS orders, sum(revenue) AS revenue, {_MARGIN}
        FROM {{vw_placed_sales}}
        GROUP BY order_year, sales_channel
    ), years AS (
        SELECT order_year, coalesce(max(revenue) FILTER (WHERE {IS_INTERNET}), 0) AS internet_revenue,
               coalesce(max(revenue) FILTER (WHERE {IS_RESELLER}), 0) AS reseller_revenue,
               CAST(sum(revenue) AS DECIMAL(28, 2)) AS combined_revenue,
               coalesce(max(orders) FILTER (WHERE {IS_INTERNET}), 0) AS internet_orders,
               coalesce(max(orders) FILTER (WHERE {IS_RESELLER}), 0) AS reseller_orders,
               max(margin_pct) FILTER (WHERE {IS_INTERNET}) AS internet_margin_pct,
               max(margin_pct) FILTER (WHERE {IS_RESELLER}) AS reseller_margin_pct,
               lag(sum(revenue)) OVER (ORDER BY order_year) AS previous
        FROM channels
        GROUP BY order_year
    )
    SELECT * EXCEPT (previous), try_divide(100d * (combined_revenue - previous), previous) AS growth_pct FROM years
    """,
)

TIER_PROFIT = View(
    "vw_tier_profit",
    "Profit per channel, year and product tier, beside the channel's profit in that year.",
    f"""
    SELECT sales_channel, order_year, product_tier, count(DISTINCT order_number) AS orders, sum(revenue) AS revenue,
           coalesce(sum(cost), 0) AS cost, coalesce(sum(profit), 0) AS profit, {_MARGIN},
           CAST(sum(coalesce(sum(profit), 0)) OVER (PARTITION BY sales_channel, order_year) AS DECIMAL(28, 2))
               AS channel_year_profit
    FROM {{vw_placed_sales}}
    GROUP BY sales_channel, order_year, product_tier
    """,
)

TERRITORY_PERFORMANCE = View(
    "vw_territory_performance",
    "Revenue and margin per territory in which the sales are booked, flagged where the margin is thin.",
    f"""
    WITH territories AS (
        SELECT territory, {_BY_CHANNEL}, sum(revenue) AS total_revenue, coalesce(sum(profit), 0) AS profit,
               count(DISTINCT sales_channel, order_number) AS order_count, {_MARGIN}
        FROM {{vw_sales}}
        WHERE territory IS NOT NULL
        GROUP BY territory
    )
    SELECT *,
           CASE WHEN {_rounded_pct_sql("profit", "total_revenue")} < 20 AND total_revenue > 1000000 THEN 'Priority Fix'
                WHEN {_rounded_pct_sql("profit", "total_revenue")} < 30 THEN 'Watch'
                ELSE 'Healthy' END AS risk_flag
    FROM territories
    """,
)

PRODUCT_PERFORMANCE = View(
    "vw_product_performance",
    "Revenue by channel and margin of each catalogue product that has sold.",
    f"""
    WITH sold AS (
        SELECT product_id, {_BY_CHANNEL}, sum(revenue) AS total_revenue, coalesce(sum(profit), 0) AS profit,
               count(*) AS line_count, {_MARGIN}
        FROM {{vw_sales}}
        GROUP BY product_id
    )
    SELECT sold.*, product_name, category, subcategory
    FROM sold JOIN {{vw_products}} p ON p.product_id = sold.product_id
    """,
)

MONTHLY_TREND = View(
    "vw_monthly_trend",
    "Sales per month and channel.",
    f"""
    SELECT trunc(order_date, 'month') AS order_month, sales_channel, fiscal_year, fiscal_quarter,
           count(DISTINCT order_number) AS order_count, sum(revenue) AS revenue, coalesce(sum(profit), 0) AS profit,
           {_MARGIN}, try_divide(double(sum(unit_price)), count(unit_price)) AS avg_unit_price
    FROM {{vw_sales}} JOIN {{vw_calendar}} ON date_key = order_date_key
    GROUP BY ALL
    """,
)

CUSTOMER_VALUE = View(
    "vw_customer_value",
    "Every customer, buying or not, with lifetime internet totals and a value tier.",
    f"""
    WITH bought AS (
        SELECT buyer_id, count(DISTINCT order_number) AS orders, sum(revenue) AS revenue, sum(profit) AS profit,
               count(*) AS lines, min(order_date) AS first_order, max(order_date) AS last_order,
               datediff(max(order_date), min(order_date)) AS lifetime_days
        FROM {{vw_sales}}
        WHERE {IS_INTERNET}
        GROUP BY buyer_id
    )
    SELECT buyer_id, coalesce(orders, 0) AS order_count, revenue, profit, double(revenue) / lines AS avg_line_value,
           first_order, last_order, lifetime_days, try_divide(double(revenue), lifetime_days) AS revenue_per_day,
           CASE WHEN revenue >= 10000 THEN 'Platinum'
                WHEN revenue >= 5000 THEN 'Gold'
                WHEN revenue >= 1000 THEN 'Silver'
                WHEN revenue IS NOT NULL THEN 'Bronze' END AS value_tier
    FROM {{vw_customers}} LEFT JOIN bought USING (buyer_id)
    """,
)

CUSTOMER_SEGMENTS = View(
    "vw_customer_segments",
    "Every customer's demographic segments next to their lifetime totals.",
    """
    SELECT buyer_id, customer_name, gender, age_group, income_band, customer_segment, loyalty_segment,
           order_count, revenue, profit, avg_line_value, first_order, last_order
    FROM {vw_customers} JOIN {vw_customer_value} USING (buyer_id)
    """,
)

CUSTOMER_PROFILE = View(
    "vw_customer_profile",
    "Marketing's record of each customer: who and where they are, how they buy, and what to do about it.",
    """
    SELECT buyer_id, gender, age_group, occupation, customer_segment, tenure_years, loyalty_segment, city, country,
           home_territory AS territory, r.recency_days, r.r_score + r.f_score + r.m_score AS rfm_score,
           r.segment AS rfm_segment, r.recommended_action, order_count, revenue, profit, avg_line_value, first_order,
           last_order
    FROM {vw_customers}
    JOIN {vw_buyers} USING (buyer_id)
    JOIN {vw_customer_value} USING (buyer_id)
    LEFT JOIN {rfm_segments} r USING (buyer_id)
    """,
)

RFM_SUMMARY = View(
    "vw_rfm_summary",
    "Customers and revenue per recency-frequency-spend segment, with what to do about it.",
    """
    SELECT segment, recommended_action, count(*) AS customer_count, CAST(sum(monetary) AS DECIMAL(28, 2)) AS revenue
    FROM {rfm_segments}
    GROUP BY segment, recommended_action
    """,
)

RESELLER_PERFORMANCE = View(
    "vw_reseller_performance",
    "Each reseller per territory it sells in.",
    f"""
    WITH sold AS (
        SELECT buyer_id, territory, count(DISTINCT order_number) AS order_count, sum(revenue) AS revenue,
               coalesce(sum(discount), 0) AS discount, coalesce(sum(profit), 0) AS profit, {_MARGIN},
               double(sum(revenue)) / count(*) AS avg_line_value
        FROM {{vw_sales}}
        WHERE {IS_RESELLER} AND territory IS NOT NULL
        GROUP BY buyer_id, territory
    )
    SELECT buyer_id, territory, reseller_name, business_type, order_count, revenue, discount, profit, margin_pct,
           avg_line_value
    FROM sold JOIN {{dim_reseller}} USING (buyer_id)
    """,
)

KPI_SUMMARY = View(
    "vw_kpi_summary",
    "One row over both channels. Revenue per customer sets all revenue against the internet customers.",
    f"""
    WITH totals AS (
        SELECT coalesce(sum(revenue), 0) AS total_revenue, {_BY_CHANNEL}, coalesce(sum(profit), 0) AS profit, {_MARGIN},
               count(DISTINCT order_number) AS order_count, count(DISTINCT product_id) AS product_count,
               count(DISTINCT IF({IS_INTERNET}, buyer_id, NULL)) AS customer_count
        FROM {{vw_sales}}
    )
    SELECT *, try_divide(double(total_revenue), order_count) AS avg_order_value,
           try_divide(double(total_revenue), customer_count) AS revenue_per_customer,
           try_divide(100d * internet_revenue, total_revenue) AS internet_share_pct,
           try_divide(100d * reseller_revenue, total_revenue) AS reseller_share_pct
    FROM totals
    """,
)

INTERNET_PRODUCTS = View(
    "vw_internet_products",
    "One flat row per catalogue product with internet sales.",
    f"""
    WITH sold AS (
        SELECT product_id, count(DISTINCT order_number) AS order_count, count(*) AS line_count, sum(revenue) AS revenue,
               coalesce(sum(discount), 0) AS discount, sum(profit) AS profit, {_MARGIN},
               try_divide(100d * coalesce(sum(discount), 0), sum(revenue)) AS discount_pct
        FROM {{fact_internet_sales}}
        GROUP BY product_id
    )
    SELECT sold.*, product_name, category, subcategory
    FROM sold JOIN {{vw_products}} p ON p.product_id = sold.product_id
    """,
)

PRODUCT_PROFILE = View(
    "vw_product_profile",
    "Each internet product's colour and price bands beside its sales and its category's revenue.",
    """
    WITH categories AS (
        SELECT /*+ REBALANCE */ category, CAST(sum(revenue) AS DECIMAL(28, 2)) AS category_revenue
        FROM {vw_internet_products}
        GROUP BY category
    )
    SELECT product_id, s.product_name, s.category, s.subcategory, color, avg_unit_price, price_band, product_tier,
           line_count, order_count, revenue, discount, profit, margin_pct, category_revenue
    FROM {vw_internet_products} s
    JOIN {vw_products} USING (product_id)
    JOIN categories c ON c.category <=> s.category
    """,
)

DISCOUNT_IMPACT = View(
    "vw_discount_impact",
    "Internet discounts and margin per subcategory, flagged where discounts exceed 5% of revenue.",
    f"""
    SELECT category, subcategory, sum(line_count) AS line_count, CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
           CAST(sum(discount) AS DECIMAL(28, 2)) AS discount, CAST(sum(profit) AS DECIMAL(28, 2)) AS profit, {_MARGIN},
           try_divide(100d * sum(discount), sum(revenue)) AS discount_pct,
           IF({_rounded_pct_sql("sum(discount)", "sum(revenue)")} > 5, 'High Discount Risk', 'Normal') AS discount_flag
    FROM {{vw_internet_products}}
    GROUP BY category, subcategory
    """,
)

SALES_VELOCITY = View(
    "vw_sales_velocity",
    "Each catalogue product's internet revenue over the months in which it sold.",
    f"""
    WITH months AS (
        SELECT product_id, sum(revenue) AS revenue
        FROM {{vw_sales}}
        WHERE {IS_INTERNET} AND {_IN_REPORTING_YEARS}
        GROUP BY product_id, trunc(order_date, 'month')
    ), paces AS (
        SELECT product_id, int(count(*)) AS active_months,
               CAST(round(avg(revenue), 2) AS DECIMAL(28, 2)) AS avg_monthly_revenue,
               max(revenue) AS peak_monthly_revenue,
               IF(min(revenue) = max(revenue), 0d, stddev_pop(revenue)) AS revenue_stddev
        FROM months
        GROUP BY product_id
    )
    SELECT paces.*,
           CASE WHEN avg_monthly_revenue >= 50000 THEN 'Fast Mover'
                WHEN avg_monthly_revenue >= 10000 THEN 'Steady Mover'
                WHEN avg_monthly_revenue >= 1000 THEN 'Slow Mover'
                ELSE 'Low Velocity' END AS velocity_tier
    FROM paces JOIN {{vw_products}} p ON p.product_id = paces.product_id
    """,
)


def _denormalized_lines_sql(
    buyers: str, buyer_columns: list[str], product_columns: list[str]
) -> str:
    """Return SQL for denormalized sales lines in the reporting years.

    Lines must have a territory and a matching product. Internet lines must also have a matching buyer.
    """
    internet_only_exprs = (
        f"IF({IS_INTERNET}, b.{col_name}, NULL) AS {col_name}"
        for col_name in buyer_columns
    )
    return f"""
    SELECT sales_channel, order_number, line_number, order_date, fiscal_year, quarter, year_month, is_weekend, season,
           s.territory, {", ".join(product_columns)}, revenue, profit, margin_pct, discount, discount_pct, unit_price,
           {", ".join(internet_only_exprs)}
    FROM {{vw_sales}} s
    JOIN {{vw_calendar}} ON date_key = order_date_key
    JOIN {{vw_products}} p ON p.product_id = s.product_id
    LEFT JOIN {buyers} b ON b.buyer_id = s.buyer_id
    WHERE {_IN_REPORTING_YEARS} AND s.territory IS NOT NULL AND ({IS_RESELLER} OR b.buyer_id IS NOT NULL)
    """


EXECUTIVE_LINES = View(
    "vw_executive_lines",
    "The lines of both channels, flattened with calendar, category and occupation.",
    _denormalized_lines_sql("{vw_buyers}", ["occupation"], ["category", "subcategory"]),
)

BUYER_SEGMENTS = View(
    "vw_buyer_segments",
    "Each buyer with the customer segments, which are null for resellers.",
    """
    SELECT b.buyer_id, occupation, age_group, income_band, customer_segment, rfm_segment
    FROM {dim_buyer} b LEFT JOIN {vw_customers} USING (buyer_sk)
    """,
)

EXECUTIVE_FLAT = View(
    "vw_executive_flat",
    "The executive lines with product tiers and customer segments too.",
    _denormalized_lines_sql(
        "{vw_buyer_segments}",
        ["occupation", "age_group", "income_band", "customer_segment", "rfm_segment"],
        ["category", "subcategory", "product_tier", "price_band"],
    ),
)

# Pre-aggregated row counts for the views that join each line to its buyer. A direct count would reduce a buyer's lines
# to identical rows, which compress so well that AQE fails to detect and split the skewed partition of a hot key.
LINE_VIEW_SIZES = f"""
WITH pairs AS (
    SELECT product_id, buyer_id, count(*) AS lines, count(territory) AS booked,
           count(territory) FILTER (WHERE {IS_RESELLER}) AS booked_by_resellers
    FROM {{vw_sales}}
    WHERE {_IN_REPORTING_YEARS}
    GROUP BY product_id, buyer_id
), per_buyer AS (
    SELECT buyer_id, sum(lines) AS lines, sum(booked) AS booked, sum(booked_by_resellers) AS booked_by_resellers
    FROM pairs SEMI JOIN {{vw_products}} USING (product_id)
    GROUP BY buyer_id
), sizes AS (
    SELECT coalesce(sum(lines) FILTER (WHERE home_territory IS NOT NULL), 0) AS placed,
           coalesce(sum(IF(b.buyer_id IS NULL, booked_by_resellers, booked)), 0) AS flat
    FROM per_buyer s LEFT JOIN {{vw_buyers}} b ON b.buyer_id = s.buyer_id
)
SELECT placed AS {PLACED_SALES.name}, flat AS {EXECUTIVE_LINES.name}, flat AS {EXECUTIVE_FLAT.name} FROM sizes
"""

YEARLY_GROWTH = View(
    "vw_yearly_growth",
    "Combined revenue in millions and its growth.",
    "SELECT order_year, double(combined_revenue) / 1e6 AS revenue_millions, growth_pct FROM {vw_yearly_comparison}",
)

AGE_GROUPS = View(
    "vw_age_groups",
    "Customers and revenue per age group, with the mean of the customers' mean line values.",
    """
    SELECT age_group, count(*) AS customer_count, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue,
           avg(avg_line_value) AS avg_line_value
    FROM {vw_customer_segments}
    GROUP BY age_group
    """,
)

MONTHS_SIDE_BY_SIDE = View(
    "vw_months_side_by_side",
    "Each month's revenue with one column per channel.",
    """
    SELECT order_month, coalesce(internet, 0) AS internet_revenue, coalesce(reseller, 0) AS reseller_revenue
    FROM (SELECT order_month, sales_channel, revenue FROM {vw_monthly_trend})
    PIVOT (max(revenue) FOR sales_channel IN ('Internet' AS internet, 'Reseller' AS reseller))
    """,
)
