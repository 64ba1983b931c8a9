"""Data dictionary for the channel mart. Each column name has one definition across all tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.marts.channel.reporting import catalog
from starloom.marts.channel.tables import ChannelMart
from starloom.operators.columns import create_literal_df

SOURCE_COLUMNS = {
    "sales_channel": "Internet or Reseller",
    "order_number": "The order's number; it has no dimension of its own",
    "line_number": "The line's number within its order",
    "order_date": "The day the order was placed",
    "ship_date": "The day the line was shipped",
    "due_date": "The day the line was due",
    "quantity": "Units sold",
    "revenue": "The amount billed; summed in summaries",
    "cost": "The cost of the goods; summed in summaries",
    "discount": "The discount as booked; summed in summaries",
    "freight": "The freight charge",
    "territory": "The sales territory; on a line, the one in which it is booked",
    "buyer_id": "The buyer's id in the customer system",
    "buyer_type": "Customer or Reseller",
    "gender": "Male, Female or Unknown, decoded from M or F",
    "marital_status": "Married, Single or Unknown, decoded from M or S",
    "occupation": "The buyer's occupation, or Unknown",
    "yearly_income": "The stated income, or the customers' median where none is stated",
    "first_purchase_date": "The first purchase according to the customer system",
    "reseller_name": "The reseller's trading name",
    "business_type": "The kind of business a reseller runs",
    "city": "The buyer's city, in title case",
    "country": "The buyer's country, in title case",
    "home_territory": "The territory in which the buyer is at home",
    "product_id": "The product's catalogue code",
    "product_name": "The catalogue name, in title case",
    "category": "The catalogue category, in title case",
    "subcategory": "The catalogue subcategory, in title case",
    "color": "The catalogue colour in title case, or NA",
}

DERIVED_COLUMNS = {
    "buyer_sk": "Surrogate key of the buyer, shared by customers and resellers",
    "product_sk": "Surrogate key of the product",
    "geography_sk": "Surrogate key of a city within its country and territory",
    "territory_sk": "Surrogate key of the territory",
    "date_key": "The day as the number yyyyMMdd",
    "order_date_key": "The calendar key of the order date",
    "ship_date_key": "The calendar key of the ship date",
    "due_date_key": "The calendar key of the due date",
    "full_date": "A calendar day",
    "year": "The calendar year",
    "quarter": "The calendar quarter, 1 to 4",
    "month": "The month, 1 to 12",
    "month_name": "The month's English name",
    "year_month": "The month as yyyy-MM",
    "day_of_month": "The day of the month",
    "day_name": "The weekday's English name",
    "iso_week": "The ISO week number",
    "day_of_week": "Monday 1 to Sunday 7",
    "is_weekend": "1 on Saturday and Sunday",
    "fiscal_year": "The year in which the July-to-June fiscal year starts",
    "fiscal_quarter": "1 for July to September, up to 4 for April to June",
    "is_holiday": "1 on the five fixed-date public holidays",
    "season": "Three-month seasons, from Winter (December to February)",
    "has_orders": "1 if an order was placed on the day",
    "order_year": "The calendar year of the order",
    "order_quarter": "The calendar quarter of the order",
    "order_month": "The first day of the order's month",
    "profit": "Revenue minus cost, over the lines that have a cost",
    "margin_pct": "Profit as a percentage of revenue",
    "discount_pct": "Discount as a percentage of revenue",
    "unit_price": "Revenue per unit, rounded to cents",
    "reseller_margin_pct": "On a reseller line, profit as a percentage of cost; per year, of reseller revenue",
    "days_to_ship": "Calendar days from order to shipment",
    "days_to_due": "Calendar days from order to due date",
    "customer_name": "First and last name",
    "age": "Completed years on the reporting day; 0 if the birth date is unusable",
    "age_group": "18-25, 26-35, 36-45, 46-55 or 55+",
    "tenure_years": "Years from the first purchase to the reporting day",
    "loyalty_segment": "New, Regular or Loyal, by tenure",
    "income_band": "Income in bands of 40,000 up to 120,000",
    "customer_segment": "Budget, Standard, Premium or Luxury, by income",
    "recency_days": "1 plus the days from the customer's last order to the latest order of all",
    "frequency": "The customer's distinct internet orders",
    "monetary": "The customer's internet revenue",
    "r_score": "Recency quartile, from 1 to 4 for the most recent",
    "f_score": "Frequency quartile, from 1 to 4 for the most frequent",
    "m_score": "Spend quartile, from 1 to 4 for the highest",
    "segment": "Lost, At Risk, Potential Loyalist, Loyal or Champions, by the sum of the three scores",
    "rfm_score": "The sum of the recency, frequency and spend scores, from 3 to 12",
    "rfm_segment": "The customer's recency-frequency-spend segment; null without internet sales",
    "recommended_action": "What marketing should do about the segment",
    "avg_unit_price": "The mean unit price; a product without internet sales has the median of the others",
    "price_band": "Low, Mid or High, with edges at 200 and 1,000",
    "product_tier": "Entry, Standard, Premium or Flagship, with edges at 200, 500 and 1,000",
    "product_segment": "Low, Mid or High Value, with edges at 100 and 500",
    "orders": "Distinct order numbers",
    "order_count": "Distinct orders",
    "line_count": "Order lines",
    "customer_count": "Distinct customers",
    "product_count": "Distinct products sold",
    "total_revenue": "Revenue over both channels",
    "combined_revenue": "A year's revenue over both channels",
    "category_revenue": "Internet revenue of all products in the product's category",
    "channel_year_profit": "The channel's profit in the year, over all product tiers",
    "revenue_millions": "A year's revenue over both channels, in millions",
    "internet_revenue": "Revenue of the internet channel",
    "reseller_revenue": "Revenue of the reseller channel",
    "internet_orders": "Distinct internet orders",
    "reseller_orders": "Distinct reseller orders",
    "internet_margin_pct": "Internet profit as a percentage of internet revenue",
    "internet_share_pct": "Internet revenue as a percentage of all revenue",
    "reseller_share_pct": "Reseller revenue as a percentage of all revenue",
    "growth_pct": "The change of revenue on the year with sales before",
    "risk_flag": "Priority Fix (margin under 20% on over a million), Watch (under 30%) or Healthy",
    "avg_line_value": "The mean revenue of a line",
    "avg_order_value": "Revenue per order",
    "revenue_per_customer": "Revenue of both channels per internet customer",
    "first_order": "The day of the customer's first internet order",
    "last_order": "The day of the customer's last internet order",
    "lifetime_days": "Days from the first to the last order",
    "revenue_per_day": "Revenue per day of the customer's lifetime",
    "value_tier": "Platinum from 10,000 of revenue, Gold from 5,000, Silver from 1,000, else Bronze",
    "active_months": "Months in which the product sold on the internet",
    "avg_monthly_revenue": "Mean revenue over the active months",
    "peak_monthly_revenue": "Revenue of the best month",
    "revenue_stddev": "Population standard deviation of revenue over the active months",
    "velocity_tier": "Fast (50,000 a month), Steady (10,000) or Slow Mover (1,000), else Low Velocity",
    "discount_flag": "High Discount Risk when discounts exceed 5% of revenue, else Normal",
}

VERSIONING_COLUMNS = {
    "effective_date": "The day from which this version of the member applies",
    "end_date": "The day the next version took over; 9999-12-31 while there is none",
    "is_current": "1 on the member's latest version",
    "row_version": "The version's number, from 1",
}

COLUMNS_BY_ORIGIN = {
    "source": SOURCE_COLUMNS,
    "derived": DERIVED_COLUMNS,
    "versioning": VERSIONING_COLUMNS,
}
COLUMN_DEFINITIONS = {
    name: (origin, text)
    for origin, columns in COLUMNS_BY_ORIGIN.items()
    for name, text in columns.items()
}


def data_dictionary(mart: ChannelMart) -> DataFrame:
    """Return one row per column of each table and published view, based on the current catalog schemas."""
    rows = [
        (
            object_name,
            position,
            column,
            data_type,
            *COLUMN_DEFINITIONS.get(column, (None, None)),
        )
        for object_name in (*mart.table_names(), *mart.views)
        for position, (column, data_type) in enumerate(
            mart.warehouse.table(object_name).dtypes, 1
        )
    ]
    schema = "object_name string, position int, column_name string, data_type string, origin string, definition string"
    return catalog(mart).join(
        create_literal_df(mart.spark, rows, schema), "object_name"
    )
