"""Revenue reporting views. Window functions run only on sales already aggregated by month, hour or category."""

from starloom.plans.view import View

_TAKINGS = """
    count(*) AS sale_count, coalesce(sum(net), 0) AS revenue, try_divide(double(sum(net)), count(net)) AS avg_order
"""
_SHARE = "try_divide(100d * coalesce(sum(net), 0), sum(sum(net)) OVER ()) AS share_pct"


def _unrounded_mean_sql(amount: str, promotion_flag: int) -> str:
    """Build SQL for a decimal's unrounded mean over promoted or non-promoted sales; `avg` would round to six places."""
    filtered_amount = f"IF(promotion_flag = {promotion_flag}, {amount}, NULL)"
    return f"try_divide(double(sum({filtered_amount})), count({filtered_amount}))"


SALES = View(
    "vw_sales",
    "The measures of each sale, without what the catalogue says about its product.",
    "SELECT * EXCEPT (product_key, category) FROM {fact_sales}",
)

EXTENT = View(
    "vw_extent",
    "One row: the span of the sales and how many customers, products and categories they involve.",
    """
    SELECT count(*) AS sale_count, min(sale_date) AS first_day, max(sale_date) AS last_day,
           count(DISTINCT buyer_id) AS customers, (SELECT count(*) FROM {dim_product}) AS products,
           (SELECT count(DISTINCT category) FROM {fact_sales}) AS categories
    FROM {fact_sales}
    """,
)

KPI_SUMMARY = View(
    "vw_kpi_summary",
    "One row of headline figures.",
    """
    WITH customers AS (
        SELECT count(*) AS sales, sum(net) AS net, sum(gross) AS gross, sum(discount) AS discount,
               sum(quantity) AS quantity, sum(promotion_flag) AS promoted,
               sum(discount_rate) FILTER (WHERE promotion_flag = 1) AS rates
        FROM {vw_sales}
        GROUP BY buyer_id
    ), totals AS (
        SELECT coalesce(sum(sales), 0) AS sale_count, count(*) AS customer_count,
               CAST(coalesce(sum(net), 0) AS DECIMAL(28, 2)) AS net_revenue,
               CAST(coalesce(sum(gross), 0) AS DECIMAL(28, 2)) AS gross_revenue,
               CAST(coalesce(sum(discount), 0) AS DECIMAL(28, 2)) AS total_discount,
               coalesce(sum(quantity), 0) AS units, try_divide(100d * sum(rates), sum(promoted)) AS avg_promo_rate_pct,
               try_divide(100d * count_if(sales > 1), count(*)) AS repeat_rate_pct
        FROM customers
    )
    SELECT sale_count, customer_count, net_revenue, gross_revenue, total_discount, units,
           try_divide(double(net_revenue), sale_count) AS avg_order_value,
           try_divide(double(net_revenue), customer_count) AS revenue_per_customer,
           try_divide(100d * total_discount, gross_revenue) AS discount_pct, avg_promo_rate_pct, repeat_rate_pct
    FROM totals
    """,
)

MONTHLY_SUMMARY = View(
    "vw_monthly_summary",
    "Revenue per month and its change. The latest month is partial unless sales reach its last day.",
    f"""
    WITH months AS (
        SELECT trunc(sale_date, 'month') AS sale_month, {_TAKINGS}, coalesce(sum(quantity), 0) AS units,
               max(sale_date) AS last_sale
        FROM {{vw_sales}}
        WHERE sale_date IS NOT NULL
        GROUP BY ALL
    )
    SELECT sale_month, date_format(sale_month, 'MMMM yyyy') AS period, sale_count, revenue, avg_order, units,
           CAST(revenue - lag(revenue) OVER in_order AS DECIMAL(28, 2)) AS change,
           try_divide(100d * (revenue - lag(revenue) OVER in_order), lag(revenue) OVER in_order) AS change_pct,
           int(lead(sale_month) OVER in_order IS NULL AND last_sale < last_day(sale_month)) AS is_partial_month
    FROM months
    WINDOW in_order AS (ORDER BY sale_month)
    """,
)

BY_CATEGORY = View(
    "vw_by_category",
    "Revenue per product category, with the best and the worst named category marked.",
    f"""
    WITH categories AS (
        SELECT category, {_TAKINGS}, coalesce(sum(quantity), 0) AS units, {_SHARE} FROM {{fact_sales}} GROUP BY category
    )
    SELECT *,
           int(category IS NOT NULL AND row_number() OVER (ORDER BY category IS NULL, revenue DESC, category) = 1)
               AS is_best,
           int(category IS NOT NULL AND row_number() OVER (ORDER BY category IS NULL, revenue, category) = 1)
               AS is_worst
    FROM categories
    """,
)

PROMOTION_IMPACT = View(
    "vw_promotion_impact",
    "Promoted sales against all others.",
    f"""
    SELECT promotion_flag, {_TAKINGS}, try_divide(double(sum(gross)), count(gross)) AS avg_gross,
           try_divide(double(sum(discount)), count(discount)) AS avg_discount,
           coalesce(sum(discount), 0) AS total_discount,
           try_divide(double(sum(net_profit)), count(net_profit)) AS avg_net_profit, {_SHARE}
    FROM {{vw_sales}}
    GROUP BY promotion_flag
    """,
)

MARGIN_EROSION = View(
    "vw_margin_erosion",
    "Per category, the discounts given and the profit lost on a promoted sale.",
    f"""
    SELECT category, count_if(promotion_flag = 1) AS promoted_sales, count_if(promotion_flag = 0) AS other_sales,
           coalesce(sum(net) FILTER (WHERE promotion_flag = 1), 0) AS promoted_revenue,
           coalesce(sum(net) FILTER (WHERE promotion_flag = 0), 0) AS other_revenue,
           coalesce(sum(discount) FILTER (WHERE promotion_flag = 1), 0) AS total_discount,
           100 * {_unrounded_mean_sql("discount_rate", 1)} AS avg_rate_pct,
           {_unrounded_mean_sql("net_profit", 1)} AS avg_profit_promoted, {_unrounded_mean_sql("net_profit", 0)} AS avg_profit_other,
           {_unrounded_mean_sql("net_profit", 0)} - {_unrounded_mean_sql("net_profit", 1)} AS erosion
    FROM {{fact_sales}}
    GROUP BY category
    """,
)

BY_HOUR = View(
    "vw_by_hour",
    "Sales per hour of the day, with the share of its day part and the peak hours marked.",
    f"""
    WITH hours AS (
        SELECT sale_hour, time_of_day, {_TAKINGS} FROM {{vw_sales}} WHERE order_time IS NOT NULL GROUP BY ALL
    )
    SELECT *,
           try_divide(100d * sum(revenue) OVER (PARTITION BY time_of_day), sum(revenue) OVER ()) AS day_part_share_pct,
           int(row_number() OVER (ORDER BY sale_count DESC, sale_hour) = 1) AS is_busiest,
           int(row_number() OVER (ORDER BY revenue DESC, sale_hour) = 1) AS is_top_revenue
    FROM hours
    """,
)

DAY_PART_TOTALS = View(
    "vw_day_part_totals",
    "Sales per part of the day, with its share of revenue.",
    f"SELECT time_of_day, {_TAKINGS}, {_SHARE} FROM {{vw_sales}} WHERE order_time IS NOT NULL GROUP BY time_of_day",
)

BY_DAY_PART = View(
    "vw_by_day_part",
    "Sales per part of the day and product category.",
    f"""
    SELECT time_of_day, category, {_TAKINGS}, {_SHARE}
    FROM {{fact_sales}}
    WHERE order_time IS NOT NULL
    GROUP BY time_of_day, category
    """,
)

SEGMENT_PROFILE = View(
    "vw_segment_profile",
    "Each customer segment's size, mean measures, share of revenue and lifetime value. "
    "The per-sale means weigh each customer by their number of sales.",
    """
    SELECT segment, count(*) AS customers, avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency,
           double(sum(monetary)) / count(*) AS avg_monetary, CAST(sum(monetary) AS DECIMAL(28, 2)) AS revenue,
           try_divide(100d * sum(monetary), sum(sum(monetary)) OVER ()) AS share_pct,
           min(lifetime_value) AS min_lifetime_value, double(sum(lifetime_value)) / count(*) AS avg_lifetime_value,
           max(lifetime_value) AS max_lifetime_value,
           CAST(sum(lifetime_value) AS DECIMAL(28, 2)) AS total_lifetime_value,
           sum(frequency) AS sale_count, double(sum(monetary)) / sum(frequency) AS revenue_per_sale,
           sum(double(lifetime_value) * frequency) / sum(frequency) AS lifetime_value_per_sale,
           sum(double(recency_days) * frequency) / sum(frequency) AS recency_days_per_sale,
           sum(double(frequency) * frequency) / sum(frequency) AS frequency_per_sale
    FROM {customer_segments}
    GROUP BY segment
    """,
)
