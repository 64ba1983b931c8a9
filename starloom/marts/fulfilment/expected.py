"""DuckDB reference queries that compute the expected results for the fulfilment tests."""

from starloom.marts.expected import (
    EARLIEST_BUYER_RECORDS,
    DISTINCT_ORDER_LINES,
    PERSON_NAME,
    quality_report_sql,
    month_start,
    pct,
    round_quotient,
)

_ORDERS_CTE = f"""
WITH lines AS (SELECT *, coalesce(quantity * unit_price, 0) AS line_value FROM {DISTINCT_ORDER_LINES}),
ships AS (SELECT DISTINCT * FROM shipments),
shipped AS (
    SELECT order_number, sum(coalesce(entry.shipped_quantity, 0)) AS shipped_quantity
    FROM (SELECT order_number, unnest(shipped_lines) AS entry FROM ships)
    WHERE order_number IS NOT NULL
    GROUP BY ALL
),
firsts AS (
    SELECT * FROM ships
    WHERE order_number IN (SELECT order_number FROM lines)
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY shipment_date NULLS LAST, shipment_number) = 1
),
headers AS (
    SELECT order_number, buyer_id, CAST(order_time AS DATE) AS order_date, order_status,
           sum(line_value) OVER same_order AS order_value,
           sum(coalesce(quantity, 0)) OVER same_order AS ordered_quantity
    FROM lines
    WINDOW same_order AS (PARTITION BY order_number)
    QUALIFY sale_id = min(sale_id) OVER same_order
),
customers AS (
    SELECT buyer_id, coalesce({PERSON_NAME}, reseller_name) AS customer_name, city, country, territory
    FROM {EARLIEST_BUYER_RECORDS}
),
joined AS (
    SELECT *, shipment_date - order_date AS waited
    FROM headers
    LEFT JOIN firsts USING (order_number)
    LEFT JOIN shipped USING (order_number)
    LEFT JOIN customers USING (buyer_id)
),
measured AS (
    SELECT *, coalesce(waited, (SELECT {round_quotient("sum(waited)", "count(waited)")} FROM joined)) AS processing_days,
           coalesce(delivery_date - shipment_date, 0) AS delivery_days,
           CAST(shipment_status IS NOT DISTINCT FROM 'Delivered' AS INT) AS on_time,
           coalesce({pct("shipped_quantity", "ordered_quantity")}, 100) AS fulfilment_pct
    FROM joined
),
ords AS (SELECT *, coalesce(delivery_date - order_date, processing_days) AS cycle_days FROM measured),
carried AS (SELECT * FROM ords WHERE shipment_number IS NOT NULL),
matched AS (
    SELECT shipment_number, order_number, s.delivery_number, s.entry.item_number, s.entry.product_id,
           coalesce(s.entry.shipped_quantity, 0) AS shipped_quantity,
           coalesce(d.entry.delivered_quantity, 0) AS delivered_quantity, coalesce(d.entry.net_price, 0) AS net_price,
           coalesce(d.entry.delivered_quantity * d.entry.net_price, 0) AS line_value
    FROM (SELECT shipment_number, order_number, delivery_number, unnest(shipped_lines) AS entry FROM firsts) s
    LEFT JOIN (SELECT delivery_number, unnest(delivered_lines) AS entry FROM ships) d
        ON d.delivery_number = s.delivery_number AND d.entry.product_id = s.entry.product_id
)
"""

FULFILMENT_WAREHOUSE_LOAD_SQL = f"""{_ORDERS_CTE}
SELECT order_number, buyer_id, order_date, order_value, shipment_number, carrier, processing_days, delivery_days,
       cycle_days, on_time, IF(on_time = 0, 'In Transit / Not Yet Delivered', NULL) AS delay_reason, fulfilment_pct
FROM ords
"""

FULFILMENT_SOURCE_CHECKS_SQL = quality_report_sql(
    {
        **{
            f"null_{column}": f"SELECT count(*) - count({column}) FROM order_lines"
            for column in (
                "order_time",
                "buyer_id",
                "order_status",
                "product_id",
                "quantity",
                "unit_price",
            )
        },
        **{
            f"null_{column}": f"SELECT count(*) - count({column}) FROM shipments"
            for column in (
                "order_number",
                "shipment_date",
                "carrier",
                "delivery_number",
                "delivery_date",
            )
        },
        "orphan_buyers": "SELECT count(DISTINCT buyer_id) FROM order_lines ANTI JOIN buyers USING (buyer_id)",
        "orphan_orders": """
            SELECT count(DISTINCT order_number) FROM shipments ANTI JOIN order_lines USING (order_number)
        """,
        "product_format": "SELECT count(*) FROM order_lines WHERE NOT regexp_full_match(product_id, 'P[0-9]+')",
        "quantity_not_positive": "SELECT count(*) FROM order_lines WHERE quantity <= 0",
        "price_negative": "SELECT count(*) FROM order_lines WHERE unit_price < 0",
        "repeated_shipment_number": "SELECT count(shipment_number) - count(DISTINCT shipment_number) FROM shipments",
        "repeated_delivery_number": "SELECT count(delivery_number) - count(DISTINCT delivery_number) FROM shipments",
        "repeated_buyer_id": "SELECT count(buyer_id) - count(DISTINCT buyer_id) FROM buyers",
    }
)

FULFILMENT_WAREHOUSE_CHECKS_SQL = _ORDERS_CTE + quality_report_sql(
    {
        "order_without_customer": "SELECT count(*) FROM ords ANTI JOIN buyers USING (buyer_id)",
        "order_without_date": "SELECT count(*) FROM ords WHERE order_date IS NULL",
        "negative_order_value": "SELECT count(*) FROM ords WHERE order_value < 0",
        "fulfilment_out_of_range": "SELECT count(*) FROM ords WHERE fulfilment_pct < 0 OR fulfilment_pct > 100",
        "negative_line_quantity": "SELECT count(*) FROM lines WHERE quantity < 0",
        "negative_line_value": "SELECT count(*) FROM lines WHERE line_value < 0",
        "line_without_product": "SELECT count(*) FROM lines WHERE coalesce(product_id, '') = ''",
        "line_without_order": "SELECT count(*) FROM lines ANTI JOIN ords USING (order_number)",
        "totals_differ": "SELECT 0",
        "empty_tables": "SELECT IF(count(*) = 0, 2, 0) FROM lines",
    }
)


def _billed_amount_sql(column: str) -> str:
    return f"IF(isfinite({column}), try_cast(CAST({column} AS VARCHAR) AS DECIMAL(28, 2)), 0)"


ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH headers AS (SELECT o_orderkey AS order_key, {_billed_amount_sql("o_totalprice")} AS header_total FROM orders),
lines AS (
    SELECT l_orderkey AS order_key, sum({_billed_amount_sql("l_extendedprice")}) AS line_total, count(*) AS n
    FROM lineitem GROUP BY ALL
)
SELECT order_key, header_total, line_total, coalesce(n, 0) AS line_count,
       coalesce(header_total, 0) - coalesce(line_total, 0) AS difference,
       CASE WHEN header_total IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            WHEN abs(difference) < 1 THEN 'match' ELSE 'mismatch' END AS status
FROM headers FULL JOIN lines USING (order_key)
"""

CARRIER_SCORECARD_SQL = f"""{_ORDERS_CTE}
SELECT carrier, shipping_type, count(*) AS shipment_count, sum(on_time) AS on_time_count,
       100 * avg(on_time) AS on_time_pct, avg(delivery_days) AS avg_delivery_days,
       min(delivery_days) AS min_delivery_days, max(delivery_days) AS max_delivery_days,
       coalesce(sum(shipped_quantity), 0) AS units_shipped
FROM carried GROUP BY ALL
"""

CARRIER_PERFORMANCE_SQL = f"""{_ORDERS_CTE}
SELECT carrier, count(DISTINCT order_number) AS orders_handled, sum(on_time) AS on_time_count,
       100 * avg(on_time) AS on_time_pct, avg(delivery_days) AS avg_delivery_days,
       1440 * avg(delivery_days) AS avg_delivery_minutes, coalesce(sum(shipped_quantity), 0) AS units_shipped
FROM carried GROUP BY ALL
"""

MONTHLY_DELIVERY_TIMES_SQL = f"""{_ORDERS_CTE}
SELECT {month_start("shipment_date")} AS shipment_month, carrier, shipping_type, count(*) AS shipment_count,
       avg(delivery_days) AS avg_delivery_days, 1440 * avg(delivery_days) AS avg_delivery_minutes,
       min(delivery_days) AS min_delivery_days, max(delivery_days) AS max_delivery_days
FROM carried GROUP BY ALL
"""

SHIPMENT_VOLUME_SQL = f"""{_ORDERS_CTE}
SELECT carrier, shipping_type, delivery_priority, count(*) AS shipment_count,
       coalesce(sum(shipped_quantity), 0) AS units_shipped, avg(delivery_days) AS avg_delivery_days,
       sum(on_time) AS on_time_count, 100 * avg(on_time) AS on_time_pct
FROM carried GROUP BY ALL
"""

SHIPMENT_LINE_MATCHING_SQL = f"{_ORDERS_CTE} SELECT * FROM matched"

SHIPMENT_LINE_DETAILS_SQL = f"""{_ORDERS_CTE}
SELECT matched.*, carrier, shipping_type, delivery_date, delivery_days, on_time, buyer_id, customer_name
FROM matched JOIN carried ON carried.shipment_number = matched.shipment_number
"""

ORDER_LINE_DETAILS_SQL = f"""{_ORDERS_CTE}
SELECT sale_id, order_number, line_number, product_id, coalesce(quantity, 0) AS quantity,
       coalesce(unit_price, 0) AS unit_price, line_value, due_date, order_date, ords.order_status, processing_days,
       ords.buyer_id, customer_name, country
FROM lines JOIN ords USING (order_number)
"""

MATERIAL_FULFILMENT_SQL = f"""{_ORDERS_CTE},
sent AS (
    SELECT entry.product_id, sum(entry.shipped_quantity) AS sent, count(DISTINCT shipment_number) AS shipments,
           count(DISTINCT shipment_number) FILTER (shipment_status = 'Delivered') AS punctual
    FROM (SELECT shipment_number, shipment_status, unnest(shipped_lines) AS entry FROM firsts) GROUP BY ALL
),
arrived AS (
    SELECT entry.product_id, sum(entry.delivered_quantity) AS arrived
    FROM (SELECT unnest(delivered_lines) AS entry FROM firsts) GROUP BY ALL
),
wanted AS (
    SELECT product_id, count(DISTINCT order_number) AS order_count, coalesce(sum(quantity), 0) AS ordered_quantity,
           sum(line_value) AS order_value
    FROM lines WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT wanted.*, coalesce(sent, 0) AS shipped_quantity, coalesce(arrived, 0) AS delivered_quantity,
       coalesce(shipments, 0) AS shipment_count, {pct("punctual", "shipments")} AS on_time_pct,
       {pct("coalesce(arrived, 0)", "ordered_quantity")} AS fulfilment_pct
FROM wanted LEFT JOIN sent USING (product_id) LEFT JOIN arrived USING (product_id)
"""

ORDERED_VERSUS_SHIPPED_SQL = f"""{_ORDERS_CTE}
SELECT order_number, ordered_quantity, shipped_quantity,
       coalesce({pct("shipped_quantity", "ordered_quantity")}, 100) AS fulfilment_pct
FROM headers FULL JOIN shipped USING (order_number)
"""

ORDER_FULFILMENT_RATES_SQL = f"""{_ORDERS_CTE}
SELECT order_number, buyer_id, customer_name, country, order_date, order_status, ordered_quantity, shipped_quantity,
       fulfilment_pct
FROM ords
"""

ORDER_PROCESSING_TIMES_SQL = f"""{_ORDERS_CTE}
SELECT order_number, buyer_id, customer_name, country, territory, order_status, order_date,
       year(order_date) AS order_year, quarter(order_date) AS order_quarter, month(order_date) AS order_month,
       order_value, processing_days
FROM ords
"""

FULFILMENT_CYCLE_TIMES_SQL = f"""{_ORDERS_CTE}
SELECT order_number, buyer_id, customer_name, country, order_date, carrier, shipping_type, processing_days,
       delivery_days, cycle_days, order_value
FROM ords
"""

ORDER_VALUE_BY_CUSTOMER_SQL = f"""{_ORDERS_CTE}
SELECT buyer_id, customer_name, city, country, territory, count(*) AS order_count,
       sum(order_value) AS total_order_value, avg(order_value) AS avg_order_value,
       sum(ordered_quantity) AS units_ordered
FROM ords GROUP BY ALL
"""

TOP_CUSTOMERS_BY_ORDER_VALUE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_order_value DESC, buyer_id) AS sort_position
FROM ({ORDER_VALUE_BY_CUSTOMER_SQL}) WHERE buyer_id IS NOT NULL QUALIFY sort_position <= 10
"""

DELIVERY_DELAY_ANALYSIS_SQL = f"""{_ORDERS_CTE}
SELECT carrier, shipping_type, delivery_priority, {month_start("order_date")} AS order_month,
       count(*) AS affected_orders, avg(delivery_days) AS avg_delay_days, avg(order_value) AS avg_order_value
FROM ords WHERE on_time = 0 GROUP BY ALL
"""

DELIVERY_PROGRESS_SQL = f"""{_ORDERS_CTE}
SELECT count(*) FILTER (on_time = 1) AS delivered_orders,
       count(*) FILTER (shipment_status = 'In Transit') AS in_transit_orders,
       count(*) FILTER (shipment_status = 'Planned') AS planned_orders,
       count(*) FILTER (shipment_status = 'Returned') AS returned_orders,
       count(shipment_number) - delivered_orders - in_transit_orders - planned_orders - returned_orders
           AS other_status_orders,
       count(*) - count(shipment_number) AS unshipped_orders, coalesce(avg(fulfilment_pct), 0) AS avg_fulfilment_pct
FROM ords
"""

MONTHLY_ORDER_TREND_SQL = f"""{_ORDERS_CTE}
SELECT {month_start("order_date")} AS order_month, count(*) AS order_count, sum(order_value) AS order_value,
       avg(processing_days) AS avg_processing_days, count(*) FILTER (order_status = 'Delivered') AS delivered_orders,
       count(*) FILTER (order_status = 'Open') AS open_orders,
       count(*) FILTER (order_status = 'Closed') AS closed_orders
FROM ords GROUP BY ALL
"""

FULFILMENT_KPI_SUMMARY_SQL = f"""{_ORDERS_CTE}
SELECT count(*) AS total_orders, (SELECT count(*) FROM lines) AS total_order_lines,
       coalesce(sum(order_value), 0) AS total_order_value, coalesce(avg(order_value), 0) AS avg_order_value,
       count(DISTINCT buyer_id) AS unique_customers, (SELECT count(DISTINCT product_id) FROM lines) AS unique_products,
       (SELECT count(*) FROM carried) AS total_shipments, count(DISTINCT carrier) AS total_carriers,
       (SELECT coalesce(100 * avg(on_time), 0) FROM carried) AS on_time_pct,
       (SELECT coalesce(avg(delivery_days), 0) FROM carried) AS avg_delivery_days,
       coalesce(avg(processing_days), 0) AS avg_processing_days, coalesce(avg(cycle_days), 0) AS avg_cycle_days
FROM ords
"""

FULFILMENT_LINE_KPIS_SQL = f"""{_ORDERS_CTE}
SELECT (SELECT count(*) FROM matched) AS total_shipment_lines, coalesce(avg(fulfilment_pct), 0) AS avg_fulfilment_pct
FROM ords
"""

ALL_KPIS_SQL = f"SELECT * FROM ({FULFILMENT_KPI_SUMMARY_SQL}) POSITIONAL JOIN ({FULFILMENT_LINE_KPIS_SQL})"

_SHIPMENT_CHECKS_SQL = quality_report_sql(
    {
        "shipment_without_order": "SELECT count(*) FROM firsts ANTI JOIN ords USING (order_number)",
        "shipment_line_without_shipment": "SELECT count(*) FROM matched ANTI JOIN firsts USING (shipment_number)",
        "analytics_without_order": "SELECT count(*) FROM ords ANTI JOIN lines USING (order_number)",
        "negative_shipped_quantity": "SELECT count(*) FROM carried WHERE shipped_quantity < 0",
        "on_time_not_a_flag": "SELECT 0",
        "negative_shipment_line_quantity": """
            SELECT count(*) FROM matched WHERE shipped_quantity < 0 OR delivered_quantity < 0
        """,
        "shipment_line_without_product": "SELECT count(*) FROM matched WHERE coalesce(product_id, '') = ''",
        "null_processing_days": "SELECT count(*) - count(processing_days) FROM ords",
        "empty_shipment_tables": """
            SELECT 3 - (EXISTS (FROM firsts))::INT - (EXISTS (FROM matched))::INT - (EXISTS (FROM ords))::INT
        """,
        "kpi_rows_not_one": "SELECT 0",
        "on_time_rate_out_of_range": "SELECT 0",
        "negative_processing_time": "SELECT IF(avg(processing_days) < 0, 1, 0) FROM ords",
    }
)

ALL_WAREHOUSE_CHECKS_SQL = f"({FULFILMENT_WAREHOUSE_CHECKS_SQL}) UNION ALL ({_ORDERS_CTE} {_SHIPMENT_CHECKS_SQL})"
