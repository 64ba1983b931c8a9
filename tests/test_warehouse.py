"""Integration tests for warehouse loads: stored tables, published views and rerun behavior."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.cli import main
from starloom.ingest.queries import source_manifest_audit
from starloom.jobs import get_all_jobs
from starloom.marts.attrition import expected as attrition_sql
from starloom.marts.attrition.tables import AttritionMart
from starloom.marts.channel import expected as channel_sql
from starloom.marts.channel import queries as channel
from starloom.marts.channel.tables import ChannelMart
from starloom.marts.fulfilment import expected as fulfilment_sql
from starloom.marts.fulfilment.tables import FulfilmentMart
from starloom.marts.hospital import expected as hospital_sql
from starloom.marts.hospital.tables import HospitalMart
from starloom.marts.retail import expected as retail_sql
from starloom.marts.retail.tables import RetailMart
from starloom.marts.revenue import expected as revenue_sql
from starloom.marts.revenue.queries import revenue_by_hour
from starloom.marts.revenue.tables import RevenueMart
from starloom.marts.supply_chain import expected as supply_sql
from starloom.marts.supply_chain.tables import InventoryMart, SupplyChainMart
from starloom.marts.traffic import expected as traffic_sql
from starloom.marts.traffic.tables import TrafficMart
from starloom.operators.quality import (
    DataQualityError,
    check_foreign_key,
    check_unique,
    require,
)
from starloom.plans.warehouse import WAREHOUSE_DIR_KEY, Warehouse
from starloom.runtime import map_concurrently, get_shared_dir
from starloom.sources.tables import Sources
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of

# Stored tables and published views, mapped to the reference SQL that computes their expected rows from the sources.
STORED_REPORTS = {
    FulfilmentMart: {
        "kpi_summary": fulfilment_sql.ALL_KPIS_SQL,
        "source_checks": fulfilment_sql.FULFILMENT_SOURCE_CHECKS_SQL,
        "warehouse_checks": fulfilment_sql.ALL_WAREHOUSE_CHECKS_SQL,
        "vw_carrier_scorecard": fulfilment_sql.CARRIER_SCORECARD_SQL,
        "vw_product_fulfilment": fulfilment_sql.MATERIAL_FULFILMENT_SQL,
        "vw_shipment_line_details": fulfilment_sql.SHIPMENT_LINE_DETAILS_SQL,
    },
    RetailMart: {
        "kpi_summary": retail_sql.RETAIL_KPI_SUMMARY_SQL,
        "vw_category_sales": retail_sql.RETAIL_CATEGORY_SALES_SQL,
        "vw_regional_sales": retail_sql.RETAIL_REGIONAL_SALES_SQL,
        "vw_monthly_growth": f"""
            SELECT * EXCLUDE (grain) FROM ({retail_sql.RETAIL_SALES_GROWTH_SQL}) WHERE grain = 'month'
        """,
    },
    AttritionMart: {
        "kpi_summary": attrition_sql.ATTRITION_KPI_SUMMARY_SQL,
        "exit_scores": attrition_sql.EXIT_SCORE_ANALYSIS_SQL,
        "department_summary": attrition_sql.ATTRITION_DEPARTMENT_SUMMARY_SQL,
        "high_risk_employees": attrition_sql.HIGH_RISK_EMPLOYEES_SQL,
    },
    SupplyChainMart: {
        "dim_supplier": supply_sql.SUPPLIER_DIMENSION_SQL,
        "supplier_performance": supply_sql.SUPPLIER_SCORECARD_SQL,
        "product_turnover": supply_sql.INVENTORY_TURNOVER_SQL,
        "monthly_product_sales": f"""
            SELECT * EXCLUDE (grain) FROM ({supply_sql.PRODUCT_DEMAND_SERIES_SQL}) WHERE grain = 'month'
        """,
    },
    InventoryMart: {
        "dim_supplier": supply_sql.SUPPLIER_DIMENSION_SQL,
        "bridge_product_supplier": supply_sql.PRODUCT_SUPPLIER_BRIDGE_SQL,
    },
    RevenueMart: {
        "dim_product": revenue_sql.PRODUCT_DIMENSION_SQL,
        "monthly_summary": revenue_sql.REVENUE_MONTHLY_SUMMARY_SQL,
        "cohort_retention": revenue_sql.COHORT_RETENTION_SQL,
        "vw_margin_erosion": revenue_sql.PROMOTION_MARGIN_EROSION_SQL,
    },
    TrafficMart: {
        "vehicle_risk": traffic_sql.VEHICLE_RISK_PROFILE_SQL,
        "vw_hourly_profile": traffic_sql.TRAFFIC_HOURLY_PROFILE_SQL,
        "vw_weather_risk": traffic_sql.WEATHER_ROAD_RISK_SQL,
    },
    HospitalMart: {
        "fact_vitals": hospital_sql.VITALS_FACT_SQL,
        "fact_treatments": hospital_sql.TREATMENTS_FACT_SQL,
        "clinical_checks": hospital_sql.CLINICAL_QUALITY_REPORT_SQL,
        "vw_by_diagnosis": hospital_sql.READMISSION_BY_DIAGNOSIS_SQL,
        "vw_triage_levels": hospital_sql.VITAL_TRIAGE_LEVELS_SQL,
    },
}

# Foreign keys as (fact, dimension, key). Each non-null key must match exactly one dimension row.
STAR_KEYS = {
    FulfilmentMart: [
        ("fact_shipments", "dim_carrier", "carrier"),
        ("delivery_status", "fact_orders", "order_number"),
    ],
    RetailMart: [
        ("fact_sales", "dim_date", "date_id"),
        ("fact_sales", "dim_product", "product_id"),
        ("fact_sales", "dim_customer", "buyer_id"),
    ],
    AttritionMart: [
        ("fact_employee", "dim_job_role", "role_id"),
        ("fact_employee", "dim_education", "education_id"),
    ],
    SupplyChainMart: [
        ("fact_sales", "dim_time", "date_key"),
        ("fact_sales", "dim_store", "store_key"),
    ],
    InventoryMart: [
        ("fact_inventory", "dim_time", "date_key"),
        ("fact_inventory", "dim_warehouse", "warehouse_key"),
    ],
    RevenueMart: [
        ("fact_sales", "dim_date", "date_key"),
        ("fact_sales", "dim_product", "product_key"),
        ("fact_sales", "dim_payment", "payment_id"),
    ],
    TrafficMart: [
        ("fact_traffic", "dim_time", "time_id"),
        ("fact_accident", "dim_time", "time_id"),
        ("fact_accident", "dim_location", "location_id"),
    ],
    HospitalMart: [
        ("fact_admissions", "dim_patient", "patient_key"),
        ("fact_admissions", "dim_doctor", "doctor_id"),
    ],
    ChannelMart: [
        ("fact_internet_sales", "dim_product", "product_sk"),
        ("fact_reseller_sales", "dim_buyer", "buyer_sk"),
        ("dim_buyer", "dim_geography", "geography_sk"),
    ],
}


def assert_referential_integrity(
    warehouse: Warehouse, foreign_keys: list[tuple[str, str, str]]
) -> None:
    for fact, dimension, key in foreign_keys:
        parent_df = warehouse.table(dimension)
        require(
            check_unique(dimension, parent_df, [key]),
            check_foreign_key(fact, warehouse.table(fact), parent_df, key),
        )


def reset_catalog(warehouse: Warehouse) -> Warehouse:
    """Simulate a new session without a metastore: return a warehouse with the same files but no tables or views."""
    return Warehouse(warehouse.spark, f"{warehouse.database}_again", warehouse.root)


@pytest.mark.parametrize(
    "mart_class", STORED_REPORTS, ids=lambda mart_class: mart_class.name
)
def test_load_writes_tables_and_publishes_queryable_views(
    spark, awkward_dir, warehouse, mart_class
):
    mart = mart_class(Sources(spark, awkward_dir), warehouse).load()
    audit_counts = {
        row.object_name: row.row_count
        for row in warehouse.table("load_audit").collect()
    }
    assert (
        set(audit_counts) == set(mart.table_names()) and min(audit_counts.values()) > 0
    )
    assert all(
        object_type == "view" and row_count > 0
        for _, object_type, row_count in rows_of(warehouse.overview(mart.views))
    )
    for name, sql in STORED_REPORTS[mart_class].items():
        assert_matches_sql(warehouse.table(name), sql, awkward_dir)
    assert_referential_integrity(warehouse, STAR_KEYS[mart_class])


def test_load_is_idempotent_after_failed_write(spark, awkward_dir, warehouse):
    def collect_tables(target_warehouse: Warehouse) -> list:
        return map_concurrently(
            spark,
            lambda name: target_warehouse.table(name).toArrow(),
            RetailMart.table_names(),
        )

    RetailMart(Sources(spark, awkward_dir), warehouse).load()
    original_tables = collect_tables(warehouse)
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "fact_sales",
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("id")),
        )
    assert not warehouse.has("fact_sales")

    restarted_warehouse = reset_catalog(warehouse)
    RetailMart(Sources(spark, awkward_dir), restarted_warehouse).load()
    for original, reloaded in zip(
        original_tables, collect_tables(restarted_warehouse), strict=True
    ):
        assert "ssn" not in reloaded.column_names
        assert_same_rows(rows_of(reloaded), rows_of(original))


def test_reporting_requires_only_stored_tables(
    spark, awkward_dir, sources, settings, tmp_path
):
    settings({WAREHOUSE_DIR_KEY: str(tmp_path / "warehouse")})
    warehouse = Warehouse(
        spark, "loaded_elsewhere", str(tmp_path / "warehouse" / ChannelMart.name)
    )
    ChannelMart(Sources(spark, awkward_dir), warehouse).load()
    assert warehouse.sql(
        "SELECT fiscal_year FROM {dim_date} WHERE date_key = :day", day=20130701
    ).first() == ("FY2013",)
    assert (
        next(tmp_path.glob("warehouse/channel/exports/dim_date/*.csv"))
        .read_text()
        .startswith("full_date,")
    )
    assert_referential_integrity(warehouse, STAR_KEYS[ChannelMart])
    versions_df = warehouse.sql(
        "SELECT DISTINCT is_current, row_version, year(end_date) FROM {dim_customer}"
    )
    assert rows_of(versions_df) == [(1, 1, 9999)]
    segments_sql = f"""
        SELECT buyer_id, segment AS rfm_segment
        FROM ({channel_sql.CHANNEL_CUSTOMER_DIMENSION_SQL}) LEFT JOIN ({channel_sql.RFM_SEGMENTS_SQL}) USING (buyer_id)
    """
    assert_matches_sql(
        warehouse.table("dim_customer").select("buyer_id", "rfm_segment"),
        segments_sql,
        awkward_dir,
    )

    empty_source_dir = sources()
    summary_df = channel.channel_reporting_publish(spark, empty_source_dir)
    assert_matches_sql(
        summary_df, channel_sql.CHANNEL_REPORTING_PUBLISH_SQL, awkward_dir
    )
    catalog_files = set(tmp_path.glob("warehouse/channel/catalog/*"))
    data_dictionary = channel.warehouse_data_dictionary(
        spark, empty_source_dir
    ).toPandas()
    assert set(tmp_path.glob("warehouse/channel/catalog/*")) == catalog_files

    assert (
        spark.table("channel.dim_date").where("date_key = 20130701").first().fiscal_year
        == 2013
    )
    assert_matches_sql(
        spark.table("channel.velocity_ranking"),
        channel_sql.PRODUCT_SALES_VELOCITY_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        spark.table("channel.age_groups"),
        channel_sql.CUSTOMER_AGE_GROUPS_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        spark.table("channel.vw_discount_impact"),
        channel_sql.DISCOUNT_IMPACT_SQL,
        awkward_dir,
    )
    assert list(data_dictionary.column_name[data_dictionary.definition.isna()]) == []
    assert set(data_dictionary.origin) == {"source", "derived", "versioning"}
    assert not {"ssn", "tracking_number"} & set(data_dictionary.column_name)
    row_counts = data_dictionary.groupby("object_name").row_count.max()
    assert row_counts["vw_executive_flat"] == row_counts["vw_executive_lines"] > 0

    reloaded_warehouse = ChannelMart.stored(spark, awkward_dir).load().warehouse
    assert not reloaded_warehouse.is_newer("catalog", than=ChannelMart.table_names())
    reloaded_counts = map_concurrently(
        spark,
        lambda name: len(reloaded_warehouse.table(name).toArrow()),
        ChannelMart.views,
    )
    assert reloaded_counts == [row_counts[name] for name in ChannelMart.views]


def test_attrition_load_rejects_duplicate_employees(spark, sources):
    with pytest.raises(DataQualityError, match="repeated_employee"):
        AttritionMart.stored(spark, sources(employees=[{"employee_id": 1}] * 2)).load()


def test_error_lists_missing_source_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "patients.parquet"))
    with pytest.raises(
        FileNotFoundError, match=": admissions, vitals, sensor_readings"
    ):
        source_manifest_audit(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=": admissions, vitals$"):
        HospitalMart.stored(spark, str(tmp_path)).load()


def test_changed_sources_get_new_scratch_warehouse(spark, sources):
    def get_warehouse_root(source_dir: str) -> str:
        return Warehouse.for_sources(Sources(spark, source_dir), "any").root

    source_dir = sources(products=[{"product_id": "P1"}])
    first_root = get_warehouse_root(source_dir)
    assert first_root == get_warehouse_root(source_dir) and first_root.startswith(
        "file:" + spark.conf.get("spark.checkpoint.dir")
    )
    assert first_root != get_warehouse_root(
        sources(products=[{"product_id": "P1"}, {"product_id": "P22"}])
    )


def test_relative_root_resolves_to_same_path_for_catalog_and_filesystem(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, "relative_root", os.path.relpath(tmp_path / "ware house")
    )
    warehouse.replace("numbers", spark.range(3))
    assert warehouse.has("numbers") and (tmp_path / "ware house" / "numbers").is_dir()
    assert reset_catalog(warehouse).table("numbers").count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_single_report_pushes_down_filters_and_prunes_unused_inputs(
    spark, sample_dir, capsys
):
    revenue_by_hour(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(sales_amount,0.00)" in plan
    assert "products" not in plan and "store_id" not in plan


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("starloom.cli.build_session", lambda settings: spark)
    main(["list"])
    list_output = capsys.readouterr().out
    assert all(f"  {name} " in list_output for name in get_all_jobs())
    main(
        [
            "run",
            "inventory_turnover",
            "--source",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        supply_sql.INVENTORY_TURNOVER_SQL,
        awkward_dir,
    )
