"""DuckDB SQL queries that compute the expected revenue mart results for tests."""

from starloom.marts.expected import (
    DISTINCT_PRODUCTS,
    EARLIEST_BUYER_RECORDS,
    DISTINCT_ORDER_LINES,
    age,
    divide_to_cents,
    month_start,
    pct,
    round_quotient,
    elapsed_days,
)

SALES = f"""
WITH priced AS (
    SELECT *, CAST(unit_price * quantity AS DECIMAL(18, 2)) AS gross,
           CAST(coalesce(discount_rate, 0) * 10000 AS HUGEINT) AS basis_points, hour(order_time) AS sale_hour
    FROM {DISTINCT_ORDER_LINES} LEFT JOIN {DISTINCT_PRODUCTS} USING (product_id)
    WHERE buyer_id IS NOT NULL AND sales_amount > 0
),
discounted AS (SELECT *, {divide_to_cents("gross * basis_points", "10000")} AS discount FROM priced),
sales AS (
    SELECT *, gross - discount AS net, {divide_to_cents("4 * gross", "10")} AS gross_profit,
           {divide_to_cents("10 * net - 6 * gross", "10")} AS net_profit,
           CAST(basis_points > 0 AS INT) AS promotion_flag,
           CASE WHEN sale_hour >= 21 THEN 'Night (21-23)' WHEN sale_hour >= 17 THEN 'Evening (17-20)'
                WHEN sale_hour >= 12 THEN 'Afternoon (12-16)' WHEN sale_hour >= 6 THEN 'Morning (6-11)'
                WHEN sale_hour >= 0 THEN 'Night (0-5)' END AS time_of_day
    FROM discounted
),
dated AS (SELECT *, {month_start("order_time")} AS sale_month FROM sales WHERE order_time IS NOT NULL)
"""
_REVENUE_AGGREGATES = (
    "count(*) AS sale_count, coalesce(sum(net), 0) AS revenue, avg(net) AS avg_order"
)
_REVENUE_SHARE_PCT = f"{pct('revenue', 'sum(revenue) OVER ()')} AS share_pct"

REVENUE_WAREHOUSE_LOAD_SQL = f"""{SALES}
SELECT sale_id, buyer_id, CAST(order_time AS DATE) AS sale_date, time_of_day,
       replace(product_name || '__' || category, ' ', '_') AS product_key, gross, discount, net, gross_profit,
       net_profit, promotion_flag
FROM sales
"""

REVENUE_KPI_SUMMARY_SQL = f"""{SALES}
SELECT count(*) AS sale_count, count(DISTINCT buyer_id) AS customer_count, coalesce(sum(net), 0) AS net_revenue,
       coalesce(sum(gross), 0) AS gross_revenue, coalesce(sum(discount), 0) AS total_discount,
       coalesce(sum(quantity), 0) AS units, net_revenue / nullif(sale_count, 0) AS avg_order_value,
       net_revenue / nullif(customer_count, 0) AS revenue_per_customer,
       {pct("total_discount", "gross_revenue")} AS discount_pct,
       100 * avg(discount_rate) FILTER (discount_rate > 0) AS avg_promo_rate_pct,
       (SELECT 100 * avg(CAST(n > 1 AS INT)) FROM (SELECT count(*) AS n FROM sales GROUP BY buyer_id))
           AS repeat_rate_pct
FROM sales
"""

REVENUE_MONTHLY_SUMMARY_SQL = f"""{SALES}
SELECT sale_month, strftime(sale_month, '%B %Y') AS period, {_REVENUE_AGGREGATES}, coalesce(sum(quantity), 0) AS units,
       revenue - lag(revenue) OVER (ORDER BY sale_month) AS change, {pct("change", "revenue - change")} AS change_pct,
       CAST(last_day(sale_month) > (SELECT max(order_time) FROM dated) AS INT) AS is_partial_month
FROM dated GROUP BY sale_month
"""

REVENUE_BY_ATTRIBUTE_SQL = f"""{SALES},
people AS (SELECT buyer_id, city, gender, {age("birth_date")} AS age FROM {EARLIEST_BUYER_RECORDS}),
labelled AS (
    SELECT buyer_id, net, unnest(['payment_method', 'category', 'city', 'gender', 'age_group']) AS attribute,
           unnest([payment_method, category, city, gender,
                   CASE WHEN age BETWEEN 1 AND 25 THEN 'Gen-Z (<=25)'
                        WHEN age BETWEEN 26 AND 35 THEN 'Millennial (26-35)'
                        WHEN age BETWEEN 36 AND 50 THEN 'Gen-X (36-50)'
                        WHEN age BETWEEN 51 AND 100 THEN 'Boomer (50+)' END]) AS label
    FROM sales LEFT JOIN people USING (buyer_id)
)
SELECT attribute, label, count(*) AS sale_count, count(DISTINCT buyer_id) AS customer_count,
       coalesce(sum(net), 0) AS revenue, {pct("revenue", "sum(revenue) OVER (PARTITION BY attribute)")} AS share_pct
FROM labelled GROUP BY attribute, label
"""

REVENUE_BY_CATEGORY_SQL = f"""{SALES},
totals AS (SELECT category, {_REVENUE_AGGREGATES}, coalesce(sum(quantity), 0) AS units, {_REVENUE_SHARE_PCT} FROM sales GROUP BY category),
named AS (SELECT * FROM totals WHERE category IS NOT NULL)
SELECT *, IF(category = (SELECT category FROM named ORDER BY revenue DESC, category LIMIT 1), 1, 0) AS is_best,
       IF(category = (SELECT category FROM named ORDER BY revenue, category LIMIT 1), 1, 0) AS is_worst
FROM totals
"""

PROMOTION_IMPACT_SQL = f"""{SALES}
SELECT promotion_flag, {_REVENUE_AGGREGATES}, avg(gross) AS avg_gross, avg(discount) AS avg_discount,
       coalesce(sum(discount), 0) AS total_discount, avg(net_profit) AS avg_net_profit, {_REVENUE_SHARE_PCT}
FROM sales GROUP BY promotion_flag
"""

PROMOTION_MARGIN_EROSION_SQL = f"""{SALES}
SELECT category, count(*) FILTER (promotion_flag = 1) AS promoted_sales,
       count(*) FILTER (promotion_flag = 0) AS other_sales,
       coalesce(sum(net) FILTER (promotion_flag = 1), 0) AS promoted_revenue,
       coalesce(sum(net) FILTER (promotion_flag = 0), 0) AS other_revenue,
       coalesce(sum(discount) FILTER (promotion_flag = 1), 0) AS total_discount,
       100 * avg(discount_rate) FILTER (promotion_flag = 1) AS avg_rate_pct,
       avg(net_profit) FILTER (promotion_flag = 1) AS avg_profit_promoted,
       avg(net_profit) FILTER (promotion_flag = 0) AS avg_profit_other,
       avg_profit_other - avg_profit_promoted AS erosion
FROM sales GROUP BY category
"""

REVENUE_BY_HOUR_SQL = f"""{SALES}
SELECT sale_hour, time_of_day, {_REVENUE_AGGREGATES},
       {pct("sum(revenue) OVER (PARTITION BY time_of_day)", "sum(revenue) OVER ()")} AS day_part_share_pct,
       CAST(row_number() OVER (ORDER BY sale_count DESC, sale_hour) = 1 AS INT) AS is_busiest,
       CAST(row_number() OVER (ORDER BY revenue DESC, sale_hour) = 1 AS INT) AS is_top_revenue
FROM dated GROUP BY sale_hour, time_of_day
"""

PEAK_SHOPPING_HOURS_SQL = f"""{SALES}
SELECT sale_hour, {_REVENUE_AGGREGATES}, row_number() OVER (ORDER BY sale_count DESC, sale_hour) AS sort_position
FROM dated GROUP BY sale_hour QUALIFY sort_position <= 5
"""

REVENUE_BY_DAY_PART_SQL = f"""{SALES}
SELECT time_of_day, category, {_REVENUE_AGGREGATES}, {_REVENUE_SHARE_PCT} FROM dated GROUP BY time_of_day, category
"""

PRODUCT_PARETO_SQL = f"""{SALES},
ordered AS (
    SELECT product_id, coalesce(sum(net), 0) AS revenue, count(*) AS sale_count,
           row_number() OVER (ORDER BY revenue DESC, product_id) AS sort_position,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS cumulative_revenue, sum(revenue) OVER () AS whole
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT * EXCLUDE (whole), {pct("revenue", "whole")} AS share_pct,
       {pct("cumulative_revenue", "whole")} AS cumulative_pct,
       IF({round_quotient("cumulative_revenue * 1000000", "whole * 100")} <= 8000, 1, 0) AS is_core
FROM ordered
"""

COHORT_RETENTION_SQL = f"""{SALES},
cells AS (
    SELECT cohort_month, datediff('month', cohort_month, sale_month) AS month_offset,
           count(DISTINCT buyer_id) AS active_customers
    FROM (SELECT buyer_id, sale_month, min(sale_month) OVER (PARTITION BY buyer_id) AS cohort_month FROM dated)
    GROUP BY ALL
),
grid AS (
    SELECT cohort_month, offsets.month_offset, active_customers AS cohort_size
    FROM cells, (SELECT DISTINCT month_offset FROM cells) offsets WHERE cells.month_offset = 0
)
SELECT *, {pct("active_customers", "cohort_size")} AS retention_pct
FROM grid LEFT JOIN cells USING (cohort_month, month_offset)
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""{SALES}
SELECT buyer_id, 1 + {elapsed_days("max(order_time)", "(SELECT max(order_time) FROM sales)")} AS recency_days,
       count(*) AS frequency, coalesce(sum(net), 0) AS monetary,
       {divide_to_cents("monetary", "frequency")} AS avg_order_value, avg_order_value * frequency AS lifetime_value
FROM sales GROUP BY buyer_id
"""

REVENUE_SEASONAL_DECOMPOSITION_SQL = f"""{SALES},
months AS (
    SELECT store_id, CAST(unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH)) AS DATE)
               AS sale_month
    FROM dated WHERE store_id IS NOT NULL GROUP BY store_id
),
series AS (
    SELECT store_id, sale_month, coalesce(sum(net), 0) AS observed,
           (lag(observed) OVER store + 2 * observed + lead(observed) OVER store) / 4 AS trend,
           row_number() OVER store % 2 AS phase
    FROM months LEFT JOIN dated USING (store_id, sale_month)
    GROUP BY store_id, sale_month
    WINDOW store AS (PARTITION BY store_id ORDER BY sale_month)
    QUALIFY count(*) OVER (PARTITION BY store_id) >= 4
),
phases AS (
    SELECT store_id, phase, avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY store_id) AS seasonal
    FROM series GROUP BY store_id, phase
)
SELECT store_id, sale_month, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM series JOIN phases USING (store_id, phase)
"""

PRODUCT_DIMENSION_SQL = f"""{SALES}
SELECT replace(product_name || '__' || category, ' ', '_') AS product_key,
       first(product_name ORDER BY product_id) AS product_name, first(category ORDER BY product_id) AS category,
       median(CAST(unit_price AS DOUBLE)) AS median_price
FROM sales WHERE product_key IS NOT NULL GROUP BY product_key
"""

REVENUE_DAY_PART_TOTALS_SQL = f"{SALES} SELECT time_of_day, {_REVENUE_AGGREGATES}, {_REVENUE_SHARE_PCT} FROM dated GROUP BY time_of_day"
