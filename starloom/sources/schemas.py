"""Schemas and deduplication keys for the source tables."""

from __future__ import annotations

SCHEMAS = {
    "order_lines": """
        sale_id bigint, order_number bigint, line_number int, sales_channel string, order_time timestamp_ntz,
        due_date date, ship_date date, order_status string, buyer_id bigint, store_id string, territory string,
        payment_method string, tracking_number string, product_id string, quantity int, unit_price decimal(10,2),
        sales_amount decimal(12,2), discount_rate decimal(5,4), discount_amount decimal(12,2),
        product_cost decimal(12,2), freight decimal(10,2)
    """,
    "buyers": """
        buyer_id bigint, extract_date date, buyer_type string, first_name string, last_name string,
        reseller_name string, business_type string, gender string, birth_date string, first_purchase_date date,
        ssn string, street_address string, marital_status string, yearly_income decimal(12,2), occupation string,
        city string, country string, territory string
    """,
    "products": "product_id string, product_name string, category string, subcategory string, color string",
    "shipments": """
        shipment_number bigint, order_number bigint, shipment_date date, carrier string, shipment_status string,
        shipping_type string, delivery_number bigint, delivery_date date, delivery_priority string,
        shipped_lines array<struct<item_number: int, product_id: string, shipped_quantity: int>>,
        delivered_lines array<struct<product_id: string, delivered_quantity: int, net_price: decimal(10,2)>>
    """,
    "inventory": """
        product_id string, store_id string, warehouse_id string, stock_level int, reorder_level int, last_updated date
    """,
    "supplier_offers": """
        supplier_id string, supplier_name string, product_id string, lead_time_days int, order_frequency string,
        purchase_orders array<struct<order_id: string, order_date: date, arrival_date: date, quantity: int>>
    """,
    "employees": """
        employee_id bigint, first_name string, last_name string, age int, gender string, gender_legacy string,
        marital_status string, department string, job_role string, education_level string, job_tenure int,
        distance_from_home int, performance_rating int, last_promotion_year int, training_hours int,
        work_life_balance int, job_satisfaction int,
        exit_records array<struct<attrition: boolean, exit_interview_score: int>>
    """,
    "sensor_readings": """
        sensor_id string, location_name string, date_time timestamp_ntz, vehicle_count int, average_speed int,
        congestion_level string
    """,
    "accidents": """
        accident_id string, date_time timestamp_ntz, location_name string, weather_condition string,
        road_condition string, vehicle_type string, accident_severity string, number_of_vehicles int, casualties int,
        traffic_density string
    """,
    "patients": """
        patient_id bigint, first_name string, last_name string, dob string, gender string, contact_no string,
        address string, chronic_conditions string
    """,
    "admissions": """
        admission_id bigint, patient_id bigint, doctor_id bigint, doctor_name string, specialization string,
        admission_date timestamp_ntz, discharge_date timestamp_ntz, diagnosis string, room_no string,
        treatments array<struct<
            treatment_id: bigint, treatment_date: timestamp_ntz, procedure_name: string, medication: string,
            dosage: string
        >>
    """,
    "vitals": """
        vital_id bigint, admission_id bigint, recorded_time timestamp_ntz, heart_rate double, blood_pressure string,
        oxygen_level double, temperature double
    """,
    "orders": "o_orderkey bigint, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_extendedprice double",
}

# Rows with equal values in these columns are duplicates. Unlisted tables have no deduplication key.
RECORD_KEYS = {
    "order_lines": ["sale_id"],
    "buyers": ["buyer_id", "extract_date"],
    "products": ["product_id"],
    "shipments": ["shipment_number"],
    "supplier_offers": ["product_id", "supplier_id"],
    "accidents": ["accident_id"],
    "patients": ["patient_id"],
    "admissions": ["admission_id"],
    "vitals": ["vital_id"],
}
