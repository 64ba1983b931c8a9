"""Retail reporting views. Window functions run only on sales already aggregated by month, year or category."""

from starloom.plans.view import View

SALES_OVERVIEW = View(
    "vw_sales_overview",
    "One flat row per sale.",
    """
    SELECT sale_id, buyer_id, product_id, date_id, quantity, sales_amount, unit_price,
           customer_name, segment, territory, age_group, product_name, category, price_range,
           full_date, year, quarter, month, month_name
    FROM {fact_sales}
    JOIN {dim_date} USING (date_id)
    JOIN {dim_product} USING (product_id)
    JOIN {dim_customer} USING (buyer_id)
    """,
)

CUSTOMER_INSIGHTS = View(
    "vw_customer_insights",
    "Sales and spend per buying customer.",
    """
    WITH spend AS (
        SELECT buyer_id, count(*) AS sale_count, sum(sales_amount) AS total_spent FROM {fact_sales} GROUP BY buyer_id
    )
    SELECT buyer_id, customer_name, territory, segment, age_group, sale_count, total_spent,
           double(total_spent) / sale_count AS avg_sale_value
    FROM spend JOIN {dim_customer} USING (buyer_id)
    """,
)

PRODUCT_SALES = View(
    "vw_product_sales",
    "Sales per product that has any.",
    """
    WITH sold AS (
        SELECT product_id, count(*) AS sale_count, sum(quantity) AS total_quantity, sum(sales_amount) AS total_sales
        FROM {fact_sales}
        GROUP BY product_id
    )
    SELECT product_id, product_name, category, sale_count, total_quantity, total_sales
    FROM sold JOIN {stg_products} USING (product_id)
    """,
)

PRODUCT_PERFORMANCE = View(
    "vw_product_performance",
    "Every product with its price and sales; the table product_ranking adds the rank.",
    """
    SELECT product_id, p.product_name, p.category, avg_price, price_range, total_quantity, total_sales
    FROM {dim_product} p LEFT JOIN {vw_product_sales} USING (product_id)
    """,
)

REGIONAL_SALES = View(
    "vw_regional_sales",
    "Sales and customers per home territory of the buyer.",
    """
    SELECT territory, sum(sale_count) AS sale_count, CAST(sum(total_spent) AS DECIMAL(28, 2)) AS total_sales,
           double(sum(total_spent)) / sum(sale_count) AS avg_sale_value, count(*) AS customer_count
    FROM {vw_customer_insights}
    GROUP BY territory
    """,
)

CATEGORY_SALES = View(
    "vw_category_sales",
    "Sales per product category, with its share.",
    """
    SELECT category, sum(sale_count) AS sale_count, sum(total_quantity) AS total_quantity,
           CAST(sum(total_sales) AS DECIMAL(28, 2)) AS total_sales,
           try_divide(100d * sum(total_sales), sum(sum(total_sales)) OVER ()) AS share_pct
    FROM {vw_product_sales}
    GROUP BY category
    """,
)


def _growth_sql(grain: str) -> str:
    return f"""
    WITH periods AS (
        SELECT trunc(sale_date, '{grain}') AS period_start, count(*) AS sale_count, sum(sales_amount) AS total_sales
        FROM {{fact_sales}}
        GROUP BY ALL
    ), compared AS (
        SELECT *, lag(total_sales) OVER (ORDER BY period_start) AS previous_sales FROM periods
    )
    SELECT *, try_divide(100d * (total_sales - previous_sales), previous_sales) AS growth_pct FROM compared
    """


MONTHLY_GROWTH = View(
    "vw_monthly_growth",
    "Sales per month against the month with sales before.",
    _growth_sql("month"),
)

YEARLY_GROWTH = View(
    "vw_yearly_growth",
    "Sales per year against the year with sales before.",
    _growth_sql("year"),
)

KPI_SUMMARY = View(
    "vw_kpi_summary",
    "One row of headline figures, with the latest yearly growth that is defined.",
    """
    WITH buyer_years AS (
        SELECT buyer_id, sale_year, count(*) AS sales, sum(sales_amount) AS spent FROM {fact_sales} GROUP BY ALL
    ), known AS (
        SELECT *, sale_year = min(sale_year) OVER (PARTITION BY buyer_id) AS is_first_year
        FROM buyer_years SEMI JOIN {dim_customer} USING (buyer_id)
    ), years AS (
        SELECT sale_year, sum(sales) AS sales, CAST(sum(spent) AS DECIMAL(28, 2)) AS spent,
               count_if(is_first_year) AS new_customers, lag(sum(spent)) OVER (ORDER BY sale_year) AS previous
        FROM known
        GROUP BY sale_year
    )
    SELECT CAST(coalesce(sum(spent), 0) AS DECIMAL(28, 2)) AS total_revenue, coalesce(sum(sales), 0) AS sale_count,
           try_divide(double(sum(spent)), sum(sales)) AS avg_sale_value,
           coalesce(sum(new_customers), 0) AS customer_count,
           try_divide(double(sum(spent)), sum(new_customers)) AS revenue_per_customer,
           max_by(try_divide(100d * (spent - previous), previous), sale_year) FILTER (WHERE previous <> 0)
               AS latest_growth_pct
    FROM years
    """,
)
