"""DuckDB reference queries that compute the expected results for the channel mart tests."""

from starloom.marts.expected import (
    DISTINCT_PRODUCTS,
    EARLIEST_BUYER_RECORDS,
    PERSON_NAME,
    age,
    quality_report_sql,
    day_number,
    divide_to_cents,
    parse_iso_date,
    month_start,
    pct,
    round_quotient,
    title_case,
)

SALES_CTE = f"""
WITH first_sent AS (
    SELECT *, CAST(order_time AS DATE) AS order_date, sales_amount - product_cost AS line_profit,
           year(order_time - INTERVAL 6 MONTH) AS fiscal_year
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY sales_channel, order_number, line_number ORDER BY sale_id) = 1
),
online AS (
    SELECT * FROM first_sent WHERE sales_channel = 'Internet' AND line_profit IS NOT NULL AND order_time IS NOT NULL
),
trade AS (
    SELECT * FROM first_sent
    WHERE sales_channel = 'Reseller' AND sales_amount IS NOT NULL AND product_id IS NOT NULL AND buyer_id IS NOT NULL
),
sales AS (SELECT * FROM online UNION ALL SELECT * FROM trade),
goods AS (
    SELECT product_id, {title_case("product_name")} AS product_name, {title_case("category")} AS category,
           {title_case("subcategory")} AS subcategory, coalesce({title_case("color")}, 'NA') AS color
    FROM {DISTINCT_PRODUCTS}
),
people AS (SELECT * RENAME (territory AS home) FROM {EARLIEST_BUYER_RECORDS}),
placed AS (
    SELECT * FROM sales JOIN goods USING (product_id) JOIN people USING (buyer_id)
    WHERE year(order_date) BETWEEN 2010 AND 2015 AND home IS NOT NULL
),
aged AS (
    SELECT buyer_id, {PERSON_NAME} AS customer_name,
           CASE WHEN gender IN ('M', 'm') THEN 'Male' WHEN gender IN ('F', 'f') THEN 'Female'
                ELSE 'Unknown' END AS gender,
           CASE WHEN marital_status IN ('M', 'm') THEN 'Married' WHEN marital_status IN ('S', 's') THEN 'Single'
                ELSE 'Unknown' END AS marital_status,
           coalesce(yearly_income, median(CAST(yearly_income AS DOUBLE)) OVER ()) AS income, {age("birth_date")} AS age,
           round((DATE '2014-12-31' - first_purchase_date) / 365.25, 1) AS tenure_years,
           IF(income > 0 AND income <= 1e9, CAST(least(ceil(income / 40000), 4) AS INT), NULL) AS bracket
    FROM people WHERE buyer_type = 'Customer'
),
customers AS (
    SELECT *, ['Budget', 'Standard', 'Premium', 'Luxury'][bracket] AS customer_segment,
           ['Low (<40K)', 'Mid (40K-80K)', 'High (80K-120K)', 'Very High (120K+)'][bracket] AS income_band,
           CASE WHEN age NOT BETWEEN 1 AND 150 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
                WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' ELSE '55+' END AS age_group,
           CASE WHEN tenure_years > 100 THEN NULL WHEN tenure_years > 5 THEN 'Loyal (5+ Yr)'
                WHEN tenure_years > 2 THEN 'Regular (2-5 Yr)' WHEN tenure_years > -1 THEN 'New (<2 Yr)'
           END AS loyalty_segment
    FROM aged
),
lifetimes AS (
    SELECT buyer_id, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue, sum(line_profit) AS profit,
           avg(sales_amount) AS avg_line_value, min(order_date) AS first_order, max(order_date) AS last_order
    FROM online WHERE buyer_id IS NOT NULL GROUP BY ALL
)
"""
_UNIT_PRICE = divide_to_cents("sales_amount", "quantity")
_REVENUE_BY_CHANNEL = """
coalesce(sum(sales_amount) FILTER (sales_channel = 'Internet'), 0) AS internet_revenue,
coalesce(sum(sales_amount) FILTER (sales_channel = 'Reseller'), 0) AS reseller_revenue
"""
_PROFIT = "coalesce(sum(line_profit), 0) AS profit"
_AMOUNT_AGGREGATES = f"sum(sales_amount) AS revenue, coalesce(sum(discount_amount), 0) AS discount, {_PROFIT}"
_MARGIN = f"{pct('profit', 'sum(sales_amount)')} AS margin_pct"


def _basis_points(numerator: str, denominator: str) -> str:
    return round_quotient(
        f"{numerator} * 1000000", f"{denominator} * 100", half_even=False
    )


def _count_raw_lines_sql(channel: str, condition: str) -> str:
    return f"SELECT count(*) FROM order_lines WHERE sales_channel = '{channel}' AND ({condition})"


CHANNEL_WAREHOUSE_LOAD_SQL = f"""{SALES_CTE}
SELECT sales_channel, order_number, line_number, {day_number("order_date")} AS order_date_key,
       {day_number("ship_date")} AS ship_date_key, buyer_sk, product_sk, sales_amount AS revenue, line_profit AS profit,
       {pct("profit", "revenue")} AS margin_pct, coalesce({pct("discount_amount", "revenue")}, 0) AS discount_pct,
       {_UNIT_PRICE} AS unit_price,
       IF(sales_channel = 'Reseller', {pct("profit", "product_cost")}, NULL) AS reseller_margin_pct,
       ship_date - order_date AS days_to_ship
FROM sales
LEFT JOIN (SELECT buyer_id, row_number() OVER (ORDER BY buyer_id) AS buyer_sk FROM people) USING (buyer_id)
LEFT JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_sk FROM goods) USING (product_id)
"""

CHANNEL_REPORTING_PUBLISH_SQL = f"""{SALES_CTE}
SELECT sales_channel, year(order_date) AS order_year, quarter(order_date) AS order_quarter, home AS territory, category,
       subcategory, fiscal_year, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue,
       coalesce(sum(product_cost), 0) AS cost, coalesce(sum(discount_amount), 0) AS discount, {_PROFIT}, {_MARGIN}
FROM placed GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

_UNKNOWN_BUYER_FILTER = (
    "buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT buyer_id FROM buyers)"
)
_UNKNOWN_PRODUCT_FILTER = "product_id NOT IN (SELECT product_id FROM products)"

CHANNEL_SOURCE_CHECKS_SQL = quality_report_sql(
    {
        "internet_negative_amount": _count_raw_lines_sql(
            "Internet", "sales_amount < 0"
        ),
        "internet_negative_cost": _count_raw_lines_sql("Internet", "product_cost < 0"),
        "internet_future_order": _count_raw_lines_sql(
            "Internet", "order_time >= '2015-01-01'"
        ),
        "internet_null_order_time": _count_raw_lines_sql(
            "Internet", "order_time IS NULL"
        ),
        "internet_ship_before_order": _count_raw_lines_sql(
            "Internet", "(ship_date >= CAST(order_time AS DATE)) IS NOT TRUE"
        ),
        "internet_unknown_product": _count_raw_lines_sql(
            "Internet", f"product_id IS NULL OR {_UNKNOWN_PRODUCT_FILTER}"
        ),
        "internet_unknown_buyer": _count_raw_lines_sql(
            "Internet", f"buyer_id IS NULL OR {_UNKNOWN_BUYER_FILTER}"
        ),
        "internet_repeated_line": """
            SELECT count(*) - count(DISTINCT (order_number, line_number))
            FROM order_lines WHERE sales_channel = 'Internet'
        """,
        "reseller_negative_amount": _count_raw_lines_sql(
            "Reseller", "sales_amount < 0"
        ),
        "reseller_future_order": _count_raw_lines_sql(
            "Reseller", "order_time >= '2015-01-01'"
        ),
        "reseller_unknown_buyer": _count_raw_lines_sql(
            "Reseller", _UNKNOWN_BUYER_FILTER
        ),
        "repeated_buyer": "SELECT count(*) - count(DISTINCT buyer_id) FROM buyers",
        "repeated_product": "SELECT count(*) - count(DISTINCT product_id) FROM products",
        "income_not_positive": "SELECT count(*) FROM buyers WHERE yearly_income <= 0",
        "bad_birth_date": f"SELECT count(birth_date) - count({parse_iso_date('birth_date')}) FROM buyers",
    }
)

FISCAL_CALENDAR_SQL = f"""
WITH ordered AS (SELECT DISTINCT CAST(order_time AS DATE) AS day FROM order_lines),
span AS (
    SELECT least(min(day), DATE '2010-01-01') AS first_day, greatest(max(day), DATE '2015-12-31') AS final_day
    FROM ordered
),
days AS (SELECT CAST(unnest(generate_series(first_day, final_day, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span)
SELECT full_date, {day_number("full_date")} AS date_key, monthname(full_date) AS month_name,
       dayname(full_date) AS day_name, weekofyear(full_date) AS iso_week, isodow(full_date) AS day_of_week,
       IF(day_of_week > 5, 1, 0) AS is_weekend, year(full_date - INTERVAL 6 MONTH) AS fiscal_year,
       quarter(full_date - INTERVAL 6 MONTH) AS fiscal_quarter,
       IF(strftime(full_date, '%m-%d') IN ('01-01', '07-04', '11-25', '12-25', '12-31'), 1, 0) AS is_holiday,
       ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(full_date + INTERVAL 1 MONTH)] AS season,
       IF(day IS NULL, 0, 1) AS has_orders
FROM days LEFT JOIN ordered ON day = full_date
"""

EXECUTIVE_CSV_EXPORT_SQL = f"""{SALES_CTE}
SELECT sales_channel, order_number, line_number, order_date, fiscal_year, nullif(territory, '') AS territory,
       nullif(category, '') AS category, sales_amount AS revenue, line_profit AS profit,
       IF(sales_channel = 'Internet', nullif(coalesce(occupation, 'Unknown'), ''), NULL) AS occupation
FROM sales JOIN goods USING (product_id) LEFT JOIN people USING (buyer_id)
WHERE year(order_date) BETWEEN 2010 AND 2015 AND sales.territory IS NOT NULL
  AND (sales_channel = 'Reseller' OR buyer_type IS NOT NULL)
"""

CHANNEL_CUSTOMER_DIMENSION_SQL = f"""{SALES_CTE}
SELECT buyer_id, gender, marital_status, income AS yearly_income, customer_segment, age, age_group, tenure_years,
       loyalty_segment
FROM customers
"""

CHANNEL_PRODUCT_DIMENSION_SQL = f"""{SALES_CTE},
prices AS (SELECT product_id, avg({_UNIT_PRICE}) AS price FROM online GROUP BY ALL)
SELECT product_id, product_name, category, color, coalesce(price, median(price) OVER ()) AS avg_unit_price,
       CASE WHEN avg_unit_price > 1e9 THEN NULL WHEN avg_unit_price > 1000 THEN 'High (>$1000)'
            WHEN avg_unit_price > 200 THEN 'Mid ($200-$1000)' WHEN avg_unit_price > 0 THEN 'Low (<$200)'
       END AS price_band,
       CASE WHEN avg_unit_price > 1e9 THEN NULL WHEN avg_unit_price > 1000 THEN 'Flagship'
            WHEN avg_unit_price > 500 THEN 'Premium' WHEN avg_unit_price > 200 THEN 'Standard'
            WHEN avg_unit_price > 0 THEN 'Entry' END AS product_tier
FROM goods LEFT JOIN prices USING (product_id)
"""

GEOGRAPHY_HIERARCHY_SQL = f"""
WITH places AS (
    SELECT *, row_number() OVER (ORDER BY territory NULLS FIRST, country NULLS FIRST, city NULLS FIRST) AS geography_sk
    FROM (SELECT DISTINCT territory, {title_case("country")} AS country, {title_case("city")} AS city FROM {EARLIEST_BUYER_RECORDS})
    WHERE coalesce(territory, country, city) IS NOT NULL
),
territories AS (
    SELECT territory, row_number() OVER (ORDER BY territory NULLS LAST) AS territory_sk
    FROM (SELECT territory FROM buyers UNION SELECT territory FROM order_lines)
)
SELECT geography_sk, city, country, territory_sk, territory FROM places JOIN territories USING (territory)
"""


def _quartile(column: str) -> str:
    edges = (
        f"quantile_cont(CAST({column} AS DOUBLE), {quantile}) OVER ()"
        for quantile in (0.25, 0.5, 0.75)
    )
    return (
        "(1 + "
        + " + ".join(
            f"CAST(CAST({edge} AS DECIMAL(28, 4)) < {column} AS INT)" for edge in edges
        )
        + ")"
    )


RFM_SEGMENTS_SQL = f"""{SALES_CTE},
measures AS (
    SELECT buyer_id, 1 + (SELECT max(order_date) FROM online) - last_order AS recency_days, orders AS frequency,
           revenue AS monetary, row_number() OVER (ORDER BY orders, buyer_id) AS place
    FROM lifetimes
),
scored AS (
    SELECT * EXCLUDE (place), 5 - {_quartile("recency_days")} AS r_score, {_quartile("place")} AS f_score,
           {_quartile("monetary")} AS m_score, (r_score + f_score + m_score - 1) // 2 AS grade
    FROM measures
)
SELECT * EXCLUDE (grade), ['Lost', 'At Risk', 'Potential Loyalist', 'Loyal', 'Champions'][grade] AS segment,
       ['Re-activation or accept churn', 'Win-back campaign', 'Engage & nurture', 'Loyalty program',
        'Reward & upsell'][grade] AS recommended_action
FROM scored
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT segment, recommended_action, count(*) AS customer_count, sum(monetary) AS revenue
FROM ({RFM_SEGMENTS_SQL}) GROUP BY ALL
"""

CUSTOMER_VALUE_TIERS_SQL = f"""{SALES_CTE}
SELECT buyer_id, coalesce(orders, 0) AS order_count, revenue, profit, avg_line_value, first_order, last_order,
       last_order - first_order AS lifetime_days, revenue / nullif(lifetime_days, 0) AS revenue_per_day,
       CASE WHEN revenue < 1000 THEN 'Bronze' WHEN revenue < 5000 THEN 'Silver' WHEN revenue < 10000 THEN 'Gold'
            WHEN revenue >= 10000 THEN 'Platinum' END AS value_tier,
       IF(revenue IS NULL, NULL, dense_rank() OVER (ORDER BY revenue DESC NULLS LAST)) AS value_rank
FROM (SELECT DISTINCT buyer_id FROM buyers WHERE buyer_type = 'Customer') LEFT JOIN lifetimes USING (buyer_id)
"""

TOP_VALUE_CUSTOMERS_SQL = (
    f"SELECT * FROM ({CUSTOMER_VALUE_TIERS_SQL}) WHERE value_rank <= 20"
)

CUSTOMER_SEGMENT_TOTALS_SQL = f"""{SALES_CTE}
SELECT buyer_id, customer_name, gender, age_group, income_band, customer_segment, loyalty_segment,
       coalesce(orders, 0) AS order_count, revenue, profit, avg_line_value, first_order, last_order
FROM customers LEFT JOIN lifetimes USING (buyer_id)
"""

CUSTOMER_AGE_GROUPS_SQL = f"""
SELECT age_group, count(*) AS customer_count, coalesce(sum(revenue), 0) AS revenue,
       avg(avg_line_value) AS avg_line_value
FROM ({CUSTOMER_SEGMENT_TOTALS_SQL}) GROUP BY ALL
"""

TERRITORY_PERFORMANCE_SQL = f"""{SALES_CTE}
SELECT territory, {_REVENUE_BY_CHANNEL}, sum(sales_amount) AS total_revenue, {_PROFIT},
       count(DISTINCT (sales_channel, order_number)) AS order_count, {_MARGIN},
       CASE WHEN {_basis_points("profit", "total_revenue")} < 2000 AND total_revenue > 1000000 THEN 'Priority Fix'
            WHEN {_basis_points("profit", "total_revenue")} < 3000 THEN 'Watch' ELSE 'Healthy' END AS risk_flag
FROM sales WHERE territory IS NOT NULL GROUP BY territory
"""

CHANNEL_PRODUCT_RANKING_SQL = f"""{SALES_CTE}
SELECT product_id, {_REVENUE_BY_CHANNEL}, sum(sales_amount) AS total_revenue, {_PROFIT}, count(*) AS line_count, {_MARGIN},
       product_name, category, subcategory, dense_rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM sales JOIN goods USING (product_id) GROUP BY product_id, product_name, category, subcategory
"""

CHANNEL_TOP_PRODUCTS_SQL = f"""
SELECT product_id, revenue_rank, internet_revenue, reseller_revenue, total_revenue, profit, line_count, margin_pct
FROM ({CHANNEL_PRODUCT_RANKING_SQL}) WHERE revenue_rank <= 10
"""

INTERNET_PRODUCT_RANKING_SQL = f"""{SALES_CTE}
SELECT product_id, count(DISTINCT order_number) AS order_count, count(*) AS line_count, {_AMOUNT_AGGREGATES}, {_MARGIN},
       {pct("discount", "revenue")} AS discount_pct, product_name, category, subcategory,
       dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM online JOIN goods USING (product_id) GROUP BY product_id, product_name, category, subcategory
"""


def _channel_margin_sql(channel: str) -> str:
    return pct(
        f"coalesce(sum(line_profit) FILTER (sales_channel = '{channel}'), 0)",
        f"{channel.lower()}_revenue",
    )


CHANNEL_YEARLY_COMPARISON_SQL = f"""{SALES_CTE}
SELECT year(order_date) AS order_year, {_REVENUE_BY_CHANNEL}, sum(sales_amount) AS combined_revenue,
       count(DISTINCT order_number) FILTER (sales_channel = 'Internet') AS internet_orders,
       count(DISTINCT order_number) FILTER (sales_channel = 'Reseller') AS reseller_orders,
       {_channel_margin_sql("Internet")} AS internet_margin_pct, {_channel_margin_sql("Reseller")} AS reseller_margin_pct,
       {pct("combined_revenue", "lag(combined_revenue) OVER (ORDER BY order_year)")} - 100 AS growth_pct
FROM placed GROUP BY order_year
"""

CHANNEL_MONTHLY_TREND_SQL = f"""{SALES_CTE}
SELECT {month_start("order_date")} AS order_month, sales_channel, fiscal_year,
       quarter(order_date - INTERVAL 6 MONTH) AS fiscal_quarter, count(DISTINCT order_number) AS order_count,
       sum(sales_amount) AS revenue, {_PROFIT}, {_MARGIN}, avg({_UNIT_PRICE}) AS avg_unit_price
FROM sales WHERE order_date IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CHANNEL_MONTHS_SIDE_BY_SIDE_SQL = f"""{SALES_CTE}
SELECT {month_start("order_date")} AS order_month, {_REVENUE_BY_CHANNEL}
FROM sales WHERE order_date IS NOT NULL GROUP BY ALL
"""

CHANNEL_KPI_SUMMARY_SQL = f"""{SALES_CTE}
SELECT coalesce(sum(sales_amount), 0) AS total_revenue, {_REVENUE_BY_CHANNEL}, {_PROFIT}, {_MARGIN},
       count(DISTINCT order_number) AS order_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT buyer_id) FILTER (sales_channel = 'Internet') AS customer_count,
       total_revenue / nullif(order_count, 0) AS avg_order_value,
       total_revenue / nullif(customer_count, 0) AS revenue_per_customer,
       {pct("internet_revenue", "total_revenue")} AS internet_share_pct,
       {pct("reseller_revenue", "total_revenue")} AS reseller_share_pct
FROM sales
"""

DISCOUNT_IMPACT_SQL = f"""{SALES_CTE}
SELECT category, subcategory, count(*) AS line_count, {_AMOUNT_AGGREGATES}, {_MARGIN},
       {pct("discount", "revenue")} AS discount_pct,
       IF({_basis_points("discount", "revenue")} > 500, 'High Discount Risk', 'Normal') AS discount_flag
FROM online JOIN goods USING (product_id) GROUP BY category, subcategory
"""

PRODUCT_SALES_VELOCITY_SQL = f"""{SALES_CTE},
months AS (
    SELECT product_id, sum(sales_amount) AS revenue FROM online JOIN goods USING (product_id)
    WHERE year(order_date) BETWEEN 2010 AND 2015 GROUP BY product_id, {month_start("order_date")}
)
SELECT product_id, count(*) AS active_months,
       {divide_to_cents("sum(revenue)", "count(*)", half_even=False)} AS avg_monthly_revenue,
       max(revenue) AS peak_monthly_revenue, stddev_pop(revenue) AS revenue_stddev,
       CASE WHEN avg_monthly_revenue < 1000 THEN 'Low Velocity' WHEN avg_monthly_revenue < 10000 THEN 'Slow Mover'
            WHEN avg_monthly_revenue < 50000 THEN 'Steady Mover' ELSE 'Fast Mover' END AS velocity_tier,
       dense_rank() OVER (ORDER BY avg_monthly_revenue DESC) AS velocity_rank
FROM months GROUP BY product_id
"""

RESELLER_PERFORMANCE_SQL = f"""{SALES_CTE}
SELECT buyer_id, territory, trim(reseller_name, ' ') AS reseller_name, trim(business_type, ' ') AS business_type,
       count(DISTINCT order_number) AS order_count, {_AMOUNT_AGGREGATES}, {_MARGIN}, avg(sales_amount) AS avg_line_value,
       dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM trade JOIN people USING (buyer_id)
WHERE territory IS NOT NULL AND buyer_type = 'Reseller' GROUP BY 1, 2, 3, 4
"""

CHANNEL_CUSTOMER_PROFILE_SQL = f"""{SALES_CTE}
SELECT buyer_id, customers.gender, age_group, coalesce(occupation, 'Unknown') AS occupation, customer_segment,
       tenure_years, loyalty_segment, {title_case("city")} AS city, {title_case("country")} AS country, home AS territory,
       recency_days, r_score + f_score + m_score AS rfm_score, segment AS rfm_segment, recommended_action,
       coalesce(orders, 0) AS order_count, revenue, profit, avg_line_value, first_order, last_order
FROM customers JOIN people USING (buyer_id)
LEFT JOIN lifetimes USING (buyer_id)
LEFT JOIN ({RFM_SEGMENTS_SQL}) USING (buyer_id)
"""

_PRICE_SUBQUERY = f"(SELECT product_id, avg_unit_price, price_band, product_tier FROM ({CHANNEL_PRODUCT_DIMENSION_SQL}))"

CHANNEL_PRODUCT_PROFILE_SQL = f"""{SALES_CTE}
SELECT product_id, product_name, category, subcategory, color, avg_unit_price, price_band, product_tier,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count, {_AMOUNT_AGGREGATES}, {_MARGIN},
       sum(revenue) OVER (PARTITION BY category) AS category_revenue
FROM online JOIN goods USING (product_id) JOIN {_PRICE_SUBQUERY} USING (product_id) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

CHANNEL_TIER_PROFIT_SQL = f"""{SALES_CTE}
SELECT sales_channel, year(order_date) AS order_year, product_tier, count(DISTINCT order_number) AS orders,
       sum(sales_amount) AS revenue, coalesce(sum(product_cost), 0) AS cost, {_PROFIT}, {_MARGIN},
       sum(profit) OVER (PARTITION BY sales_channel, order_year) AS channel_year_profit
FROM placed JOIN {_PRICE_SUBQUERY} USING (product_id) GROUP BY 1, 2, 3
"""
