"""Loaders for the CSV, JSON and Excel file feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.marts.buyers import get_earliest_records
from starloom.marts.retail.tables import customer_attribute_columns
from starloom.operators.cleaning import impute_mode
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpoint, map_concurrently
from starloom.sources.files import read_json_documents, read_untidy_csv
from starloom.sources.workbooks import read_workbooks

EMPLOYEE_SCHEMA = """
    employee_id bigint, last_name string, gender string, gender_legacy string, job_role string, age int,
    job_tenure int, cost_center string
"""
# The employee files have two headers that differ only in case; the second comes from a legacy system.
EMPLOYEE_ALIASES = {"gender_2": "gender_legacy"}

# The documents also contain a social security number. It is omitted from the schema, so it is never read.
CUSTOMER_SCHEMA = "CustomerID bigint, ExtractDate date, FirstName string, LastName string, Gender string, Region string"
CUSTOMER_COLUMNS = (
    "buyer_id",
    "extract_date",
    "first_name",
    "last_name",
    "gender",
    "region_name",
)

SHEET_SCHEMAS = {
    "Shipments": """
        shipment_number bigint, order_number bigint, shipment_date date, carrier string, shipment_status string
    """,
    "Deliveries": "shipment_number bigint, delivery_number bigint, delivery_date date",
}


def load_employee_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the employee staging table from a folder of CSV files, and return its rows."""
    employees_df = read_untidy_csv(
        warehouse.spark, folder, EMPLOYEE_SCHEMA, EMPLOYEE_ALIASES
    )
    return warehouse.replace("stg_employees", employees_df)


def load_customer_documents(folder: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the retail customer dimension from a folder of JSON documents, and return its rows.

    Missing regions are imputed with the mode. Names are never imputed, since that would fabricate an identity.
    """
    raw_df = read_json_documents(warehouse.spark, folder, CUSTOMER_SCHEMA).toDF(
        *CUSTOMER_COLUMNS
    )
    enriched_df = get_earliest_records(raw_df).withColumns(customer_attribute_columns())
    customers_df = checkpoint(
        enriched_df.select(
            "buyer_id", "customer_name", "segment", "region_name", "age_group"
        )
    )
    return warehouse.replace("dim_customer", impute_mode(customers_df, ["region_name"]))


def load_shipment_workbooks(folder: str, warehouse: Warehouse) -> DataFrame:
    """Stage both sheets of the workbooks in a folder, report row counts, and return shipments joined to deliveries."""
    spark = warehouse.spark
    staging_tables = {sheet: f"stg_{sheet.lower()}" for sheet in SHEET_SCHEMAS}

    def stage_sheet(sheet: str) -> DataFrame:
        return warehouse.replace(
            staging_tables[sheet],
            read_workbooks(spark, folder, SHEET_SCHEMAS[sheet], sheet),
        )

    shipments_df, deliveries_df = map_concurrently(spark, stage_sheet, SHEET_SCHEMAS)
    warehouse.report("sheet_row_counts", warehouse.overview(staging_tables.values()))
    return shipments_df.join(deliveries_df, "shipment_number", "left")
