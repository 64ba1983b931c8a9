"""Fulfilment reporting views. Means and percentages are left unrounded for the dashboard to format."""

from starloom.plans.view import View

ORDER_PROCESSING_TIMES = View(
    "vw_order_processing_times",
    "Each order with its customer and the days until it first shipped.",
    """
    SELECT order_number, buyer_id, customer_name, country, territory, order_status, order_date,
           year(order_date) AS order_year, quarter(order_date) AS order_quarter, month(order_date) AS order_month,
           order_value, processing_days
    FROM {delivery_analytics} LEFT JOIN {dim_customer} USING (buyer_id)
    """,
)

CYCLE_TIMES = View(
    "vw_cycle_times",
    "Each order's days from order to shipment, from shipment to delivery, and in all.",
    """
    SELECT order_number, buyer_id, customer_name, country, order_date, carrier, shipping_type,
           processing_days, delivery_days, cycle_days, order_value
    FROM {delivery_analytics} LEFT JOIN {dim_customer} USING (buyer_id)
    """,
)

FULFILMENT_RATES = View(
    "vw_fulfilment_rates",
    "Each order's shipped quantity against its ordered quantity, with its customer.",
    """
    SELECT order_number, buyer_id, customer_name, country, order_date, order_status,
           ordered_quantity, shipped_quantity, fulfilment_pct
    FROM {fact_orders} LEFT JOIN {dim_customer} USING (buyer_id)
    """,
)

ORDER_VALUE_BY_CUSTOMER = View(
    "vw_order_value_by_customer",
    "Orders, value and units per buyer.",
    """
    WITH totals AS (
        SELECT buyer_id, count(*) AS order_count, CAST(sum(order_value) AS DECIMAL(28, 2)) AS total_order_value,
               sum(ordered_quantity) AS units_ordered
        FROM {fact_orders}
        GROUP BY buyer_id
    )
    SELECT buyer_id, customer_name, city, country, territory, order_count, total_order_value,
           double(total_order_value) / order_count AS avg_order_value, units_ordered
    FROM totals LEFT JOIN {dim_customer} USING (buyer_id)
    """,
)

CARRIER_SCORECARD = View(
    "vw_carrier_scorecard",
    "Volume, on-time rate and delivery time per carrier and shipping type.",
    """
    SELECT carrier, shipping_type, count(*) AS shipment_count, sum(on_time) AS on_time_count,
           100 * avg(on_time) AS on_time_pct, avg(delivery_days) AS avg_delivery_days,
           min(delivery_days) AS min_delivery_days, max(delivery_days) AS max_delivery_days,
           sum(shipped_quantity) AS units_shipped
    FROM {fact_shipments}
    GROUP BY carrier, shipping_type
    """,
)

CARRIER_PERFORMANCE = View(
    "vw_carrier_performance",
    "Each carrier over all its shipping types. Every first shipment stands for one order.",
    """
    SELECT carrier, count(*) AS orders_handled, sum(on_time) AS on_time_count, 100 * avg(on_time) AS on_time_pct,
           avg(delivery_days) AS avg_delivery_days, avg(delivery_minutes) AS avg_delivery_minutes,
           sum(shipped_quantity) AS units_shipped
    FROM {fact_shipments}
    GROUP BY carrier
    """,
)

MONTHLY_DELIVERY_TIMES = View(
    "vw_monthly_delivery_times",
    "Delivery time per month of shipping, carrier and shipping type.",
    """
    SELECT trunc(shipment_date, 'month') AS shipment_month, carrier, shipping_type, count(*) AS shipment_count,
           avg(delivery_days) AS avg_delivery_days, avg(delivery_minutes) AS avg_delivery_minutes,
           min(delivery_days) AS min_delivery_days, max(delivery_days) AS max_delivery_days
    FROM {fact_shipments}
    GROUP BY ALL
    """,
)

SHIPMENT_VOLUME = View(
    "vw_shipment_volume",
    "Shipments and units per carrier, shipping type and priority.",
    """
    SELECT carrier, shipping_type, delivery_priority, count(*) AS shipment_count,
           sum(shipped_quantity) AS units_shipped, avg(delivery_days) AS avg_delivery_days,
           sum(on_time) AS on_time_count, 100 * avg(on_time) AS on_time_pct
    FROM {fact_shipments}
    GROUP BY carrier, shipping_type, delivery_priority
    """,
)

MONTHLY_ORDER_TREND = View(
    "vw_monthly_order_trend",
    "Orders, value, processing time and status mix per month.",
    """
    SELECT trunc(order_date, 'month') AS order_month, count(*) AS order_count,
           CAST(sum(order_value) AS DECIMAL(28, 2)) AS order_value, avg(processing_days) AS avg_processing_days,
           count_if(order_status = 'Delivered') AS delivered_orders, count_if(order_status = 'Open') AS open_orders,
           count_if(order_status = 'Closed') AS closed_orders
    FROM {delivery_analytics}
    GROUP BY ALL
    """,
)

DELAY_ANALYSIS = View(
    "vw_delay_analysis",
    "Undelivered orders per carrier, shipping type, priority and month.",
    """
    SELECT carrier, shipping_type, delivery_priority, trunc(order_date, 'month') AS order_month,
           count(*) AS affected_orders, avg(delivery_days) AS avg_delay_days,
           double(sum(order_value)) / count(*) AS avg_order_value
    FROM {delivery_analytics}
    WHERE on_time = 0
    GROUP BY ALL
    """,
)

ORDER_LINE_DETAILS = View(
    "vw_order_line_details",
    "Each order line with its order and customer.",
    """
    SELECT l.sale_id, order_number, l.line_number, l.product_id, l.quantity, l.unit_price, l.line_value, l.due_date,
           o.order_date, o.order_status, o.processing_days, o.buyer_id, c.customer_name, c.country
    FROM {fact_order_lines} l
    JOIN {delivery_analytics} o USING (order_number)
    LEFT JOIN {dim_customer} c ON c.buyer_id = o.buyer_id
    """,
)

SHIPMENT_LINE_DETAILS = View(
    "vw_shipment_line_details",
    "Each matched shipment line with its shipment and customer.",
    """
    SELECT l.shipment_number, order_number, l.delivery_number, l.item_number, l.product_id, l.shipped_quantity,
           l.delivered_quantity, l.net_price, l.line_value, o.carrier, o.shipping_type, o.delivery_date,
           o.delivery_days, o.on_time, buyer_id, c.customer_name
    FROM {fact_shipment_lines} l
    JOIN {delivery_analytics} o USING (order_number)
    LEFT JOIN {dim_customer} c USING (buyer_id)
    """,
)

PRODUCT_FULFILMENT = View(
    "vw_product_fulfilment",
    "Ordered, shipped and delivered quantities per product. Each side is summed before the two meet.",
    """
    WITH ordered AS (
        SELECT product_id, count(DISTINCT order_number) AS order_count, sum(quantity) AS ordered_quantity,
               sum(line_value) AS order_value
        FROM {fact_order_lines}
        WHERE product_id IS NOT NULL
        GROUP BY product_id
    ), per_shipment AS (
        SELECT product_id, shipment_number, max(on_time) FILTER (WHERE movement = 'shipped') AS on_time,
               sum(quantity) FILTER (WHERE movement = 'shipped') AS shipped,
               sum(quantity) FILTER (WHERE movement = 'delivered') AS delivered
        FROM {fact_goods_movements}
        GROUP BY product_id, shipment_number
    ), moved AS (
        SELECT product_id, sum(shipped) AS shipped, sum(delivered) AS delivered, count(on_time) AS shipments,
               100 * avg(on_time) AS on_time_pct
        FROM per_shipment
        GROUP BY product_id
    )
    SELECT product_id, order_count, ordered_quantity, order_value, coalesce(shipped, 0) AS shipped_quantity,
           coalesce(delivered, 0) AS delivered_quantity, coalesce(shipments, 0) AS shipment_count, on_time_pct,
           try_divide(100d * coalesce(delivered, 0), ordered_quantity) AS fulfilment_pct
    FROM ordered LEFT JOIN moved USING (product_id)
    """,
)

DELIVERY_PROGRESS = View(
    "vw_delivery_progress",
    "One row that counts every order once, by the status of its first shipment.",
    """
    SELECT count_if(shipment_status = 'Delivered') AS delivered_orders,
           count_if(shipment_status = 'In Transit') AS in_transit_orders,
           count_if(shipment_status = 'Planned') AS planned_orders,
           count_if(shipment_status = 'Returned') AS returned_orders,
           count(shipment_number) - count_if(shipment_status IN ('Delivered', 'In Transit', 'Planned', 'Returned'))
               AS other_status_orders,
           count_if(shipment_number IS NULL) AS unshipped_orders, coalesce(avg(fulfilment_pct), 0) AS avg_fulfilment_pct
    FROM {delivery_analytics}
    """,
)

KPI_SUMMARY = View(
    "vw_kpi_summary",
    "One row of headline figures; an undefined one is 0.",
    """
    SELECT count(*) AS total_orders, coalesce(sum(line_count), 0) AS total_order_lines,
           CAST(coalesce(sum(order_value), 0) AS DECIMAL(28, 2)) AS total_order_value,
           coalesce(try_divide(double(sum(order_value)), count(*)), 0) AS avg_order_value,
           count(DISTINCT buyer_id) AS unique_customers,
           (SELECT count(DISTINCT product_id) FROM {fact_order_lines}) AS unique_products,
           count(shipment_number) AS total_shipments, count(DISTINCT carrier) AS total_carriers,
           coalesce(try_divide(100d * sum(on_time), count(shipment_number)), 0) AS on_time_pct,
           coalesce(try_divide(sum(delivery_days), count(shipment_number)), 0) AS avg_delivery_days,
           coalesce(avg(processing_days), 0) AS avg_processing_days, coalesce(avg(cycle_days), 0) AS avg_cycle_days,
           (SELECT count(*) FROM {fact_shipment_lines}) AS total_shipment_lines,
           coalesce(avg(fulfilment_pct), 0) AS avg_fulfilment_pct
    FROM {delivery_analytics}
    """,
)
