"""Small source tables of edge cases: nulls, ties, bucket boundaries, half cents, quotes and skewed keys.

All names, numbers and texts here are synthetic. Each column is sampled from a short list of values,
with a fixed seed, so that rare combinations occur in a few hundred rows.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.schemas import RECORD_KEYS, SCHEMAS

LARGE_INT = 2**53 + 1
NAN = float("nan")
TEXTS = [
    None,
    "",
    " ",
    "None",
    "NA",
    " Ana  ",
    'Quill, "Q"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "ケルヴォ",
    "Åsa 🚚",
]
TERRITORIES = [None, "North", "North", "north", "Île, Sud", 'The "Flats"']
PRODUCTS = [f"P{number}" for number in range(12)]
PRODUCT_CODES = [None, "", "p1", "P1\n", "P99", *["P1"] * 6, *PRODUCTS[:10]]
BIRTH_DATES = [
    None,
    "",
    "unknown",
    "1990-02-30",
    "1990-1-2",
    "1990",
    " 1980-05-05",
    "2030-01-01",
    "1850-01-01",
]
BIRTH_DATES += [
    "2014-06-01",
    "1989-12-31",
    "1988-12-30",
    "1979-01-01",
    "1964-12-31",
    "1958-07-07",
    "1944-02-29",
]
LOCATIONS = ["Downtown", "Downtown", "downtown", "Highway", "Suburbs", "Ålder Ring"]


def _to_decimals(*values: str | None) -> list[Decimal | None]:
    return [value and Decimal(value) for value in values]


def write_sources(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source table. The only invariant is that rows sharing a record key are identical."""
    rng = random.Random(seed)

    def generate_rows(count: int, **columns) -> list[dict]:
        return [
            {
                name: spec(index) if callable(spec) else rng.choice(spec)
                for name, spec in columns.items()
            }
            for index in range(count)
        ]

    def make_struct_array_generator(**fields):
        return lambda _: rng.choice(
            [
                None,
                [],
                [None],
                *(generate_rows(size, **fields) for size in (1, 1, 2, 4)),
            ]
        )

    def sample_dates(start: date, span_days: int, count: int) -> list[date | None]:
        return [
            None,
            *(start + timedelta(rng.randrange(span_days)) for _ in range(count)),
        ]

    def sample_timestamps(
        start: datetime, span_days: int, count: int
    ) -> list[datetime]:
        return [
            start + timedelta(rng.randrange(span_days), hours=rng.randrange(24))
            for _ in range(count)
        ]

    ratings = [None, 0, 6, *range(1, 6), *range(1, 6)]
    tables = {
        "order_lines": generate_rows(
            500,
            sale_id=lambda index: LARGE_INT + index,
            order_number=[1] * 40 + list(range(1, 120)),
            line_number=[1, 2, 3, 4, 5],
            sales_channel=["Internet"] * 6 + ["Reseller"] * 3 + ["Phone"],
            order_time=[
                None,
                None,
                datetime(2009, 12, 31, 23, 59, 59, 999999),
                datetime(2016, 5, 31, 0, 0, 0, 500),
            ]
            + [
                datetime(2016, 2, 29),
                datetime(2016, 2, 28, 23),
                datetime(2016, 3, 2),
                datetime(2016, 3, 1, 23),
            ]
            + [
                datetime(2014, 3, 9, 2, 30),
                *sample_timestamps(datetime(2012, 1, 1), 1000, 50),
            ],
            due_date=sample_dates(date(2013, 1, 1), 400, 8),
            ship_date=sample_dates(date(2013, 1, 1), 400, 8),
            order_status=[None, "Open", "open", "Delivered", "Closed", "Cancelled"],
            buyer_id=[None, 999, *[3] * 15, *range(1, 35)],
            store_id=[None, "S1", "S1", "s1", "S2", "S3"],
            territory=TERRITORIES,
            payment_method=[None, "Card", "card", "Cash", ""],
            tracking_number=[None],
            product_id=PRODUCT_CODES,
            quantity=[None, -2, 0, 1, 1, 2, 2, 3, 4, 8, 400],
            unit_price=_to_decimals(
                None, "-4.00", "0", "0.05", "0.25", "12.50", "99.99", "1500.10"
            ),
            sales_amount=_to_decimals(
                None,
                "-20.01",
                "0",
                "0.05",
                "0.07",
                "50",
                "100.01",
                "200",
                "1000",
                "90000.30",
            ),
            discount_rate=_to_decimals(None, "0", "0.1", "0.05", "0.125", "-0.1"),
            discount_amount=_to_decimals(None, "0", "2.50", "900"),
            product_cost=_to_decimals(None, "0", "-3", "40", "70.77", "800", "45000"),
            freight=_to_decimals(None, "1.01", "2", "7.77"),
        ),
        "buyers": generate_rows(
            70,
            buyer_id=list(range(1, 42)),
            extract_date=[date(2015, month, 1) for month in (1, 2, 3)],
            buyer_type=["Customer"] * 4 + ["Reseller"] * 2 + ["Staff"],
            **dict.fromkeys(
                [
                    "first_name",
                    "last_name",
                    "reseller_name",
                    "business_type",
                    "occupation",
                ],
                TEXTS,
            ),
            gender=[None, "", "M", "m", "F", "f", " F", "Male", "female", "X"],
            birth_date=BIRTH_DATES,
            first_purchase_date=[
                None,
                date(2012, 12, 13),
                date(2012, 12, 12),
                date(2009, 12, 1),
                date(2016, 1, 1),
            ],
            ssn=[None, "000-00-0000"],
            marital_status=[None, "M", "s", "D", "Single"],
            yearly_income=_to_decimals(
                None,
                None,
                "-1",
                "0",
                "40000",
                "40000.01",
                "80000",
                "120000.01",
                "2000000000",
            ),
            city=[None, "Oakby", " oakby ", "Saint-luc", "Žužu"],
            country=[None, "Veldia", "VELDIA"],
            territory=TERRITORIES,
        ),
        "products": generate_rows(
            len(PRODUCTS),
            product_id=PRODUCTS.__getitem__,
            product_name=[
                None,
                "",
                "o'neil mk2b",
                ' ÉCLAIR tin, 12" ',
                "Tin_A",
                "Tin A",
                "x-ray_kit",
            ],
            category=[None, "Camp Gear", " CAMP GEAR  ", "music, hobby", " "],
            subcategory=[None, "tent", "Tent "],
            color=[None, "off-white", "NA"],
        ),
        "shipments": generate_rows(
            150,
            shipment_number=lambda index: LARGE_INT + index,
            order_number=[None, 777, *[1] * 20, *range(1, 90)],
            shipment_date=sample_dates(date(2013, 1, 1), 90, 4),
            carrier=[*TEXTS, "<A & B>", "_x0041_"],
            shipment_status=[None, "Delivered", "Delivered", "delivered", "In Transit"],
            shipping_type=[None, "Air", "Sea"],
            delivery_number=[None, None, *range(LARGE_INT, LARGE_INT + 60)],
            delivery_date=sample_dates(date(2013, 1, 1), 120, 6),
            delivery_priority=[None, "Rush"],
            shipped_lines=make_struct_array_generator(
                item_number=[None, 1],
                product_id=PRODUCT_CODES,
                shipped_quantity=[None, -1, 0, 2],
            ),
            delivered_lines=make_struct_array_generator(
                product_id=PRODUCT_CODES,
                delivered_quantity=[None, 1, 9],
                net_price=_to_decimals(None, "2.35"),
            ),
        ),
        "inventory": generate_rows(
            120,
            product_id=PRODUCT_CODES[1:-2],
            store_id=["S1", "S2"],
            warehouse_id=["W1"],
            stock_level=[None, -(2**31), -3, 0, 2, 3, 4, 5, 10, 11, 40, 2**31 - 1],
            reorder_level=[None, -2, 0, 5, 10, 11, 60],
            last_updated=sample_dates(date(2014, 6, 1), 100, 3),
        ),
        "supplier_offers": generate_rows(
            140,
            supplier_id=[f"SUP{number}" for number in range(30)],
            supplier_name=TEXTS,
            product_id=PRODUCT_CODES[1:-1],
            lead_time_days=[None, 1, 1, 3, 7, 7, 8, 20, 20],
            order_frequency=[
                None,
                "Weekly",
                "weekly",
                "Biweekly",
                "Monthly",
                "Monthly",
            ],
            purchase_orders=make_struct_array_generator(
                order_date=sample_dates(date(2014, 1, 1), 3, 3),
                arrival_date=sample_dates(date(2014, 1, 2), 3, 3),
                quantity=[None, 5],
            ),
        ),
        "employees": generate_rows(
            300,
            employee_id=lambda index: LARGE_INT + index,
            **dict.fromkeys(["first_name", "last_name", "job_role"], TEXTS),
            age=[None, 17, 18, 25, 26, 55, 56, 100, 101],
            gender=[
                None,
                "",
                "Male",
                " male ",
                "FEMALE",
                "Female",
                "Male\n",
                "Agender",
            ],
            gender_legacy=[None, "Male", "Female", "Other"],
            department=[None, "Ops", "Ops", "ops", "R&D, East", "Über"],
            education_level=[None, "PhD", "Trade School"],
            job_tenure=[None, -1, 0, 2, 3, 5, 10, 14, 20, 21, 100, 119],
            distance_from_home=[None, 0, 10, 11, 25, 50, 500, 501],
            **dict.fromkeys(
                ["performance_rating", "work_life_balance", "job_satisfaction"], ratings
            ),
            last_promotion_year=[None, 2025, 2024, 2022, 2019, 2016, 2012, 2000],
            training_hours=[None, 0, 8, 40, 200],
            exit_records=make_struct_array_generator(
                attrition=[None, True, False], exit_interview_score=[None, 1, 2, 3, 5]
            ),
        ),
        "sensor_readings": generate_rows(
            250,
            sensor_id=["a", "b", "c"],
            location_name=[*LOCATIONS, "Sensors Only"],
            date_time=[datetime(2024, 3, 10, 2, 15), datetime(2024, 3, 10, 2, 45)]
            + sample_timestamps(datetime(2024, 1, 1), 90, 70),
            vehicle_count=[None, -5, 0, 100, 101, 300, 400, 401],
            average_speed=[None, 0, 19, 20, 59, 60, 80],
            congestion_level=[None, "Low", "Moderate", "High", "HIGH"],
        ),
        "accidents": generate_rows(
            200,
            accident_id=lambda index: f"A{index}",
            date_time=[
                datetime(2023, 10, 1),
                datetime(2023, 9, 1),
                datetime(2024, 5, 1),
                datetime(2024, 4, 30, 23, 59),
            ]
            + sample_timestamps(datetime(2023, 8, 1), 420, 60),
            location_name=[
                *LOCATIONS * 10,
                *(f"Lane {number}" for number in range(12)),
            ],
            weather_condition=[None, "", "Clear", "Fog", "fog", "Storm"],
            road_condition=[None, "Dry", "Icy", "Under Construction"],
            vehicle_type=[None, "Car", "Bus", "Bicycle", "Tram"],
            accident_severity=[None, "Minor", "Moderate", "Severe", "Fatal", "fatal"],
            number_of_vehicles=[None, 0, 1, 2, 9],
            casualties=[None, -2, -1, 0, 1, 7],
            traffic_density=[None],
        ),
        "patients": generate_rows(
            25,
            patient_id=lambda index: index + 1,
            **dict.fromkeys(["first_name", "last_name", "address"], TEXTS),
            dob=BIRTH_DATES,
            gender=[None, "Male", " FEMALE ", "É"],
            chronic_conditions=[None, "", "None", " None ", "none", "Asthma"],
        ),
        "admissions": generate_rows(
            160,
            admission_id=lambda index: LARGE_INT + index,
            patient_id=[99, *[2] * 12, *range(1, 24)],
            doctor_id=[None, 1, 2],
            doctor_name=TEXTS,
            specialization=[None, "Bone Care"],
            admission_date=[
                None,
                datetime(2024, 3, 10, 2, 30),
                datetime(2024, 3, 31),
                datetime(2024, 4, 1),
            ]
            + sample_timestamps(datetime(2024, 1, 1), 200, 25),
            discharge_date=[None] * 6
            + [
                datetime(2024, 3, 1),
                datetime(2024, 3, 1, 0, 0, 0, 1),
                datetime(2024, 3, 31, 0, 0, 0, 1),
            ]
            + sample_timestamps(datetime(2024, 1, 1), 200, 10),
            diagnosis=[None, "", "Flu", " Flu ", "flu", 'Cough, "dry"\n'],
            room_no=[None, "A-1"],
            treatments=make_struct_array_generator(
                treatment_id=[None, 1, 2, 3],
                treatment_date=[None, *sample_timestamps(datetime(2024, 1, 1), 200, 4)],
                procedure_name=[None, "Scan", " Scan ", "scan", "Unknown"],
                medication=[None, "", "Calmex"],
                dosage=[
                    None,
                    "2.5 mg",
                    ".5 mg",
                    "5. mg",
                    "approx. 40 mg",
                    "1.2.5 mg",
                    "2 x 20",
                    "as needed",
                    "٣ mg",
                ],
            ),
        ),
        "vitals": generate_rows(
            300,
            vital_id=lambda index: LARGE_INT + index,
            admission_id=[
                None,
                5,
                *[LARGE_INT] * 50,
                *range(LARGE_INT, LARGE_INT + 120),
            ],
            recorded_time=[
                None,
                None,
                *sample_timestamps(datetime(2024, 1, 1), 200, 8),
            ],
            heart_rate=[
                None,
                NAN,
                -8.0,
                30.0,
                40.0,
                100.0,
                120.0,
                120.5,
                140.0,
                141.0,
                180.0,
                220.0,
                999.0,
            ],
            blood_pressure=[
                None,
                "",
                "120/80",
                "BP 99 /\t60 mmHg",
                "120-80",
                "120/",
                "1/2/3",
                "١٢٠/٨٠",
            ],
            oxygen_level=[None, NAN, 0.0, 70.0, 87.9, 88.0, 90.0, 92.0, 100.0, 100.5],
            temperature=[None, NAN, 91.9, 92.0, 98.6, 100.4, 102.0, 108.0, 120.0],
        ),
        "orders": generate_rows(
            30,
            o_orderkey=lambda index: index,
            o_totalprice=[None, NAN, float("inf"), 1.005, 2.0, 2.675],
        ),
        "lineitem": generate_rows(
            50,
            l_orderkey=list(range(5, 40)),
            l_extendedprice=[None, NAN, -1.005, 0.995, 1.0, 1.015],
        ),
    }

    reextracted_buyers = [
        {**record, "extract_date": date(2015, 4, 1)}
        for record in rng.sample(tables["buyers"], 20)
    ]
    tables["buyers"] += reextracted_buyers
    for name, key_columns in RECORD_KEYS.items():
        tables[name] = list(
            {
                tuple(row[column] for column in key_columns): row
                for row in tables[name]
            }.values()
        )
    for name, rows in tables.items():
        if name not in ("employees", "orders"):
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 5
            rng.shuffle(rows)
    return tables
