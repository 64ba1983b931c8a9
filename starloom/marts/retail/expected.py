"""DuckDB SQL queries that compute the expected retail mart results for tests."""

from starloom.marts.expected import (
    DISTINCT_PRODUCTS,
    EARLIEST_BUYER_RECORDS,
    GENDER_SEGMENT,
    DISTINCT_ORDER_LINES,
    PERSON_NAME,
    day_number,
    divide_to_cents,
    pct,
)

_SALES_CTE = f"""
WITH filled AS (
    SELECT sale_id, buyer_id, product_id, order_time,
           coalesce(quantity, CAST(round(median(CAST(quantity AS DECIMAL(18, 1))) OVER ()) AS INT)) AS quantity,
           coalesce(sales_amount, round(median(CAST(sales_amount AS DECIMAL(18, 3))) OVER (), 2)) AS sales_amount
    FROM {DISTINCT_ORDER_LINES}
),
sales AS (
    SELECT filled.*, {PERSON_NAME} AS customer_name, {GENDER_SEGMENT} AS segment, territory, product_name, category
    FROM filled JOIN {EARLIEST_BUYER_RECORDS} USING (buyer_id) JOIN {DISTINCT_PRODUCTS} USING (product_id)
    WHERE quantity > 0 AND order_time IS NOT NULL
),
in_periods AS (
    SELECT sales.*, grain, CAST(date_trunc(grain, order_time) AS DATE) AS period_start
    FROM sales, (VALUES ('month'), ('year')) grains(grain)
)
"""
_GROWTH_PCT = pct("total_sales - previous_sales", "previous_sales")

RETAIL_WAREHOUSE_LOAD_SQL = f"""{_SALES_CTE}
SELECT sale_id, buyer_id, product_id, {day_number("order_time")} AS date_id, quantity, sales_amount,
       {divide_to_cents("sales_amount", "quantity", half_even=False)} AS unit_price,
       customer_name, segment, territory, category
FROM sales
"""

RETAIL_PRODUCT_PERFORMANCE_SQL = f"""{_SALES_CTE},
prices AS (SELECT product_id, avg({divide_to_cents("sales_amount", "quantity")}) AS price FROM filled GROUP BY ALL),
sold AS (SELECT product_id, sum(quantity) AS total_quantity, sum(sales_amount) AS total_sales FROM sales GROUP BY ALL)
SELECT product_id, coalesce(price, median(price) OVER ()) AS avg_price,
       CASE WHEN avg_price > 200 THEN 'Luxury' WHEN avg_price > 100 THEN 'Premium'
            WHEN avg_price > 50 THEN 'Standard' WHEN avg_price > 0 THEN 'Budget' END AS price_range,
       total_quantity, total_sales,
       IF(total_sales IS NULL, NULL, rank() OVER (ORDER BY total_sales DESC NULLS LAST)) AS sales_rank
FROM {DISTINCT_PRODUCTS} LEFT JOIN prices USING (product_id) LEFT JOIN sold USING (product_id)
"""

RETAIL_TOP_PRODUCTS_SQL = f"""{_SALES_CTE}
SELECT product_id, product_name, category, count(*) AS sale_count, sum(quantity) AS total_quantity,
       sum(sales_amount) AS total_sales, row_number() OVER (ORDER BY total_sales DESC, product_id) AS sort_position
FROM sales GROUP BY product_id, product_name, category QUALIFY sort_position <= 5
"""

RETAIL_SALES_GROWTH_SQL = f"""{_SALES_CTE}
SELECT grain, period_start, count(*) AS sale_count, sum(sales_amount) AS total_sales,
       lag(total_sales) OVER (PARTITION BY grain ORDER BY period_start) AS previous_sales, {_GROWTH_PCT} AS growth_pct
FROM in_periods GROUP BY grain, period_start
"""

PRODUCT_CALENDAR_GROWTH_SQL = f"""{_SALES_CTE},
totals AS (SELECT product_id, grain, period_start, sum(sales_amount) AS total_sales FROM in_periods GROUP BY ALL),
earlier AS (
    SELECT product_id, grain, CAST(period_start + to_months(IF(grain = 'year', 12, 1)) AS DATE) AS period_start,
           total_sales AS previous_sales
    FROM totals
)
SELECT *, {_GROWTH_PCT} AS growth_pct FROM totals LEFT JOIN earlier USING (product_id, grain, period_start)
"""

RETAIL_CUSTOMER_INSIGHTS_SQL = f"""{_SALES_CTE}
SELECT buyer_id, customer_name, territory, segment, 'Unknown' AS age_group, count(*) AS sale_count,
       sum(sales_amount) AS total_spent, avg(sales_amount) AS avg_sale_value
FROM sales GROUP BY ALL
"""

RETAIL_REGIONAL_SALES_SQL = f"""{_SALES_CTE}
SELECT territory, count(*) AS sale_count, sum(sales_amount) AS total_sales, avg(sales_amount) AS avg_sale_value,
       count(DISTINCT buyer_id) AS customer_count
FROM sales GROUP BY ALL
"""

RETAIL_CATEGORY_SALES_SQL = f"""{_SALES_CTE}
SELECT category, count(*) AS sale_count, sum(quantity) AS total_quantity, sum(sales_amount) AS total_sales,
       {pct("total_sales", "(SELECT sum(sales_amount) FROM sales)")} AS share_pct
FROM sales GROUP BY category
"""

RETAIL_KPI_SUMMARY_SQL = f"""{_SALES_CTE}
SELECT coalesce(sum(sales_amount), 0) AS total_revenue, count(*) AS sale_count, avg(sales_amount) AS avg_sale_value,
       count(DISTINCT buyer_id) AS customer_count, total_revenue / nullif(customer_count, 0) AS revenue_per_customer,
       (SELECT growth_pct FROM ({RETAIL_SALES_GROWTH_SQL})
        WHERE grain = 'year' AND growth_pct IS NOT NULL ORDER BY period_start DESC LIMIT 1) AS latest_growth_pct
FROM sales
"""
