"""DuckDB reference queries that compute the expected supply-chain results for tests."""

from starloom.marts.expected import (
    DISTINCT_ORDER_LINES,
    day_number,
    divide_to_cents,
    pct,
    round_quotient,
)

_DISTINCT_OFFERS = "(SELECT DISTINCT * FROM supplier_offers)"
_LATEST_SALE_DATE = "(SELECT CAST(max(order_time) AS DATE) FROM order_lines)"
_DATED_LINES = """(
    SELECT *, CAST(order_time AS DATE) AS sale_date FROM order_lines
    WHERE product_id IS NOT NULL AND order_time IS NOT NULL
)"""
_DEMAND_AGGREGATES = """
count(sale_id) AS sale_count, coalesce(sum(quantity), 0) AS units, coalesce(sum(sales_amount), 0) AS revenue
"""


def _surrogate_keys_sql(dimension: str) -> str:
    return f"""(
        SELECT {dimension}_id, row_number() OVER (ORDER BY min(sale_id)) AS {dimension}_key
        FROM order_lines WHERE {dimension}_id IS NOT NULL GROUP BY {dimension}_id
    )"""


SUPPLY_CHAIN_WAREHOUSE_LOAD_SQL = f"""
SELECT sale_id, {day_number("order_time")} AS date_key, product_key, store_key, coalesce(quantity, 0) AS quantity_sold,
       coalesce(sales_amount, 0) AS revenue
FROM {DISTINCT_ORDER_LINES} LEFT JOIN {_surrogate_keys_sql("product")} USING (product_id) LEFT JOIN {_surrogate_keys_sql("store")} USING (store_id)
"""

PRODUCT_MOVEMENT_SQL = f"""
SELECT product_id, {_DEMAND_AGGREGATES},
       CAST(trunc(avg(units) OVER () + 0.25 * coalesce(stddev_samp(units) OVER (), 0)) AS BIGINT) AS fast_threshold,
       CAST(trunc(avg(units) OVER () - 0.25 * coalesce(stddev_samp(units) OVER (), 0)) AS BIGINT) AS slow_threshold,
       CASE WHEN units > fast_threshold THEN 'Fast Moving' WHEN units >= slow_threshold THEN 'Moderate'
            ELSE 'Slow Moving' END AS movement
FROM {_DATED_LINES} WHERE order_time >= {_LATEST_SALE_DATE} - INTERVAL 3 MONTH GROUP BY product_id
"""

PRODUCT_DEMAND_SERIES_SQL = f"""
WITH dated AS {_DATED_LINES},
years AS (
    SELECT product_id, unnest(range(min(year(sale_date)), max(year(sale_date)) + 1)) AS year
    FROM dated GROUP BY product_id
)
SELECT *, revenue / nullif(units, 0) AS revenue_per_unit FROM (
    SELECT product_id, 'week' AS grain, sale_date + CAST(7 - isodow(sale_date) AS INT) AS period_end, {_DEMAND_AGGREGATES}
    FROM dated GROUP BY ALL
    UNION ALL SELECT product_id, 'month', last_day(sale_date), {_DEMAND_AGGREGATES} FROM dated GROUP BY ALL
    UNION ALL SELECT years.product_id, 'year', make_date(year, 12, 31), {_DEMAND_AGGREGATES}
    FROM years LEFT JOIN dated ON dated.product_id = years.product_id AND year(sale_date) = year GROUP BY ALL
)
"""

DEMAND_MOVING_AVERAGES_SQL = f"""
SELECT *, row_number() OVER days - 1 AS day_number, avg(units) OVER (days ROWS 6 PRECEDING) AS avg_7,
       avg(units) OVER (days ROWS 29 PRECEDING) AS avg_30
FROM (SELECT product_id, sale_date, coalesce(sum(quantity), 0) AS units FROM {_DATED_LINES} GROUP BY ALL)
WINDOW days AS (PARTITION BY product_id ORDER BY sale_date)
"""

RESTOCK_ALERTS_SQL = """
SELECT product_id, store_id, warehouse_id, last_updated, stock_level, reorder_level,
       CAST(reorder_level AS BIGINT) - stock_level AS reorder_quantity,
       IF(stock_level < 0.5 * reorder_level, 'Critical', 'Low Stock') AS stock_status,
       count(*) FILTER (stock_status = 'Critical') OVER (PARTITION BY product_id) AS product_critical_alerts,
       count(*) FILTER (stock_status = 'Low Stock') OVER (PARTITION BY product_id) AS product_low_alerts
FROM inventory WHERE stock_level < reorder_level
"""

STOCK_ALERT_RATE_SQL = f"""
SELECT count(*) AS records, count(*) FILTER (stock_level < reorder_level) AS alerts,
       (SELECT count(*) FROM ({RESTOCK_ALERTS_SQL}) WHERE stock_status = 'Critical') AS critical_alerts,
       {pct("alerts", "records")} AS alert_pct
FROM inventory
"""

REORDER_POINTS_SQL = f"""
WITH demand AS (
    SELECT product_id, {divide_to_cents("coalesce(sum(quantity), 0)", "90")} AS daily_demand
    FROM {_DATED_LINES} WHERE sale_date >= {_LATEST_SALE_DATE} - 90 GROUP BY ALL
),
leads AS (
    SELECT product_id, avg(lead_time_days) AS avg_lead_days, sum(lead_time_days) AS days,
           count(lead_time_days) AS quotes
    FROM {_DISTINCT_OFFERS} GROUP BY ALL
),
levels AS (
    SELECT product_id, avg(reorder_level) AS current_level, sum(reorder_level) AS summed, count(reorder_level) AS counts
    FROM inventory GROUP BY ALL
),
points AS (
    SELECT *, {round_quotient("daily_demand * 100 * days", "100 * quotes")} AS reorder_point
    FROM demand LEFT JOIN leads USING (product_id) LEFT JOIN levels USING (product_id)
),
padded AS (SELECT *, {round_quotient("reorder_point", "10")} AS safety_stock FROM points)
SELECT product_id, daily_demand, avg_lead_days, current_level, reorder_point, safety_stock,
       reorder_point + safety_stock AS final_point, {round_quotient("final_point * counts - summed", "counts")} AS adjustment,
       CASE WHEN adjustment > 10 THEN 'raise' WHEN adjustment < -10 THEN 'lower'
            WHEN adjustment IS NOT NULL THEN 'keep' END AS advice
FROM padded
"""

INVENTORY_TURNOVER_SQL = """
SELECT *, units_sold / nullif(avg_stock, 0) AS turnover_ratio
FROM (SELECT product_id, coalesce(sum(quantity), 0) AS units_sold FROM order_lines GROUP BY ALL)
JOIN (SELECT product_id, avg(stock_level) AS avg_stock FROM inventory GROUP BY ALL) USING (product_id)
"""

STOCK_BOX_STATS_SQL = """
WITH levels AS (
    SELECT product_id, CAST(stock_level AS DOUBLE) AS level,
           quantile_cont(level, [0.25, 0.5, 0.75]) OVER (PARTITION BY product_id) AS q,
           level BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM inventory WHERE stock_level IS NOT NULL
)
SELECT product_id, count(*) AS record_count, q[1] AS stock_q1, q[2] AS stock_median, q[3] AS stock_q3,
       least(min(level) FILTER (inside), q[1]) AS whisker_low,
       greatest(max(level) FILTER (inside), q[3]) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM levels GROUP BY product_id, q
"""

SUPPLIER_SCORECARD_SQL = f"""
WITH quoted AS (
    SELECT supplier_id, count(*) AS products_supplied, avg(lead_time_days) AS avg_quoted_days
    FROM {_DISTINCT_OFFERS} GROUP BY ALL
),
actual AS (
    SELECT supplier_id, count(*) AS placed, sum(po.quantity) AS bought,
           avg(po.arrival_date - po.order_date) AS avg_actual_days,
           stddev_samp(po.arrival_date - po.order_date) AS stddev_actual_days
    FROM (SELECT supplier_id, unnest(purchase_orders) AS po FROM {_DISTINCT_OFFERS}) GROUP BY ALL
)
SELECT quoted.*, IF(avg_quoted_days > 7, 'High Risk', 'Efficient') AS supplier_category,
       coalesce(placed, 0) AS order_count, coalesce(bought, 0) AS total_quantity, avg_actual_days, stddev_actual_days,
       IF(stddev_actual_days > 0.005, 'Variable', 'Consistent') AS reliability
FROM quoted LEFT JOIN actual USING (supplier_id)
"""

FASTER_SUPPLIER_ALTERNATIVES_SQL = f"""
WITH offers AS {_DISTINCT_OFFERS}
SELECT product_id, slow.supplier_id AS slow_supplier, fast.supplier_id AS fast_supplier,
       slow.lead_time_days AS slow_days, fast.lead_time_days AS fast_days, slow_days - fast_days AS days_saved,
       row_number() OVER (ORDER BY days_saved DESC, product_id, slow_supplier, fast_supplier) AS sort_position
FROM offers slow JOIN offers fast USING (product_id)
WHERE slow_days > (SELECT avg(lead_time_days) FROM offers) AND fast_days < slow_days
QUALIFY sort_position <= 15
"""

SUPPLIER_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_key, supplier_id,
       first(supplier_name ORDER BY uses DESC, supplier_name) AS supplier_name
FROM (SELECT supplier_id, supplier_name, count(supplier_name) AS uses FROM {_DISTINCT_OFFERS} GROUP BY ALL)
GROUP BY supplier_id
"""

INVENTORY_WAREHOUSE_LOAD_SQL = f"""
SELECT product_id, store_id, warehouse_id, {day_number("last_updated")} AS date_key, product_key,
       dense_rank() OVER (ORDER BY warehouse_id) AS warehouse_key, stock_level, reorder_level,
       IF(reorder_level < stock_level, 0, CAST(reorder_level AS BIGINT) - stock_level) AS reorder_quantity,
       CASE WHEN stock_level IS NULL OR last_updated IS NULL THEN NULL WHEN stock_level > 0 THEN 0 ELSE coalesce(
           (SELECT min(later.last_updated) FROM inventory later
            WHERE later.product_id = counted.product_id AND later.store_id = counted.store_id
              AND later.warehouse_id = counted.warehouse_id AND later.last_updated > counted.last_updated),
           (SELECT max(last_updated) FROM inventory)
       ) - last_updated END AS stockout_days
FROM (SELECT DISTINCT * FROM inventory) counted LEFT JOIN {_surrogate_keys_sql("product")} USING (product_id)
"""

PRODUCT_SUPPLIER_BRIDGE_SQL = f"""
SELECT product_id, supplier_id, product_key, dense_rank() OVER (ORDER BY supplier_id) AS supplier_key, lead_time_days
FROM {_DISTINCT_OFFERS} LEFT JOIN {_surrogate_keys_sql("product")} USING (product_id)
"""

PLAN_WITHOUT_FORECAST_SQL = f"""
WITH alerts AS (
    SELECT product_id, sum(reorder_quantity) AS short, max(product_critical_alerts) AS critical
    FROM ({RESTOCK_ALERTS_SQL}) GROUP BY ALL
),
fastest AS (
    SELECT * FROM supplier_offers WHERE lead_time_days IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY lead_time_days, supplier_id) = 1
)
SELECT product_id, movement, final_point, advice, coalesce(short, 0) AS shortfall,
       coalesce(critical, 0) AS critical_alerts, supplier_id AS fastest_supplier, lead_time_days AS fastest_days,
       CASE WHEN critical > 0 THEN 'restock now' WHEN movement = 'Slow Moving' THEN 'reduce orders'
            ELSE 'none' END AS action
FROM (SELECT product_id FROM order_lines WHERE product_id IS NOT NULL UNION SELECT product_id FROM inventory)
LEFT JOIN ({PRODUCT_MOVEMENT_SQL}) USING (product_id)
LEFT JOIN ({REORDER_POINTS_SQL}) USING (product_id)
LEFT JOIN alerts USING (product_id)
LEFT JOIN fastest USING (product_id)
"""
