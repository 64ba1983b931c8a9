"""Tests for CSV, JSON and Excel feeds using handwritten files. All names and numbers are fictitious."""

from __future__ import annotations

import json
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.ingest import feeds
from starloom.marts.hospital.queries import encounter_bundle_export
from starloom.marts.hospital.tables import HospitalMart
from starloom.marts.supply_chain.queries import reorder_points
from starloom.sources.files import read_csv, write_csv
from starloom.sources.tables import Sources
from starloom.sources.workbooks import read_workbooks
from tests.awkward import LARGE_INT, TEXTS
from tests.comparison import assert_same_rows, rows_of

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def write_workbook(
    path: Path, sheets: dict[str, list[dict]], properties: str = ""
) -> None:
    """Write an XLSX file from {column letters: value} rows, storing text as shared strings split into rich text runs."""
    shared_strings = []

    def render_cell(column: str, row_number: int, value) -> str:
        if isinstance(value, str):
            shared_strings.append(
                f"<si><r><t>{value[:2]}</t></r><r><t>{value[2:]}</t></r></si>"
            )
            return f'<c r="{column}{row_number}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f'<c r="{column}{row_number}"><v>{value}</v></c>'

    with zipfile.ZipFile(path, "w") as archive:
        for name, rows in sheets.items():
            cells = (
                "".join(render_cell(col, n, value) for col, value in row.items())
                for n, row in enumerate(rows, 1)
            )
            content = "".join(f"<row>{row}</row>" for row in cells)
            archive.writestr(
                f"xl/parts/{name}.xml",
                f"<worksheet {MAIN_XMLNS}><sheetData>{content}</sheetData></worksheet>",
            )
        sheets_xml = "".join(
            f'<sheet name="{name}" r:id="id{name}"/>' for name in sheets
        )
        rels_xml = "".join(
            f'<Relationship Id="id{name}" Target="/xl/parts/{name}.xml"/>'
            for name in sheets
        )
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONS_XMLNS}>{properties}{sheets_xml}</workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
        )


def test_csv_round_trip(spark, frame, tmp_path):
    schema = "text string, day date, moment timestamp_ntz, amount decimal(18,2)"
    rows = [
        (text, date(9999, 12, 31), datetime(2024, 3, 10, 2, 30, 0, 7), Decimal("-0.05"))
        for text in TEXTS
    ]
    write_csv(frame(schema, rows), str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), schema),
        [(text or None, *rest) for text, *rest in rows],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_employee_files(warehouse, tmp_path, line_end):
    lines = [
        "Age,Employee_ID, Last Name,gender,Gender,Job_Tenure,Job Role",
        'unknown,1," O""Hara, Jr ",female,Male,12.0,"Two\nLines"',
        "41,2,NA,,None,,Clerk",
    ]
    (tmp_path / "staff.csv").write_text(line_end.join([*lines, ""]), newline="")
    expected = [
        (1, ' O"Hara, Jr ', "female", "Male", "Two\nLines", None, 12, None),
        (2, "NA", None, "None", "Clerk", 41, None, None),
    ]
    assert_same_rows(feeds.load_employee_files(str(tmp_path), warehouse), expected)


def test_employee_headers_and_line_endings_are_detected_per_file(warehouse, tmp_path):
    files = {
        "a.csv": "Employee_ID,Age,Job_Tenure,Job Role\n1,50,5,Analyst\n",
        "b [late] 100%.csv": "Employee_ID,Job_Tenure,Age,Job Role\n2,5,50,Analyst\n",
        "c.csv": "Employee_ID,Age,Job_Tenure,Job Role\r\n3,50,5,Analyst\r\n",
        "d.csv": "\ufeffEmployee_ID,Age,Job_Tenure,Job Role\n4,50,5,Analyst\n",
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content, newline="")
    employees_df = feeds.load_employee_files(str(tmp_path), warehouse).select(
        "employee_id", "age", "job_tenure", "job_role"
    )
    assert_same_rows(
        employees_df, [(employee_id, 50, 5, "Analyst") for employee_id in (1, 2, 3, 4)]
    )


def test_load_customer_documents(warehouse, tmp_path):
    records = [
        {
            "CustomerID": 1,
            "ExtractDate": "2015-02-01",
            "FirstName": "Later",
            "Region": "Alpha",
        },
        {
            "CustomerID": 1,
            "ExtractDate": "2015-01-01",
            "FirstName": "Åsa",
            "Gender": "female",
            "SSN": "000-00-0000",
        },
        {
            "CustomerID": 2,
            "ExtractDate": "2015-01-01",
            "Gender": " M",
            "Region": "West",
        },
        {
            "CustomerID": 3,
            "ExtractDate": "2015-01-01",
            "FirstName": "A",
            "LastName": '"B"',
            "Region": "East",
        },
    ]
    (tmp_path / "customers.json").write_text(json.dumps(records, indent=2))
    expected = [
        (1, "Åsa", "Female", "East"),
        (2, None, "Other", "West"),
        (3, 'A "B"', "Other", "East"),
    ]
    assert_same_rows(
        feeds.load_customer_documents(str(tmp_path), warehouse),
        [(*row, "Unknown") for row in expected],
    )


def test_load_shipment_workbooks(warehouse, tmp_path):
    shipment_header = {
        "A": "Shipment Number",
        "C": " Shipment Date",
        "AA": "CARRIER",
        "AB": "Remarks",
    }
    delivery_header = {
        "A": "Delivery Date",
        "B": "Shipment Number",
        "C": "Delivery Number",
    }
    write_workbook(
        tmp_path / "windows.xlsx",
        {
            "Deliveries": [
                delivery_header,
                {"A": "2024-01-05", "B": str(LARGE_INT), "C": 7.0},
            ],
            "Shipments": [
                shipment_header,
                {"A": str(LARGE_INT), "C": 45292, "AA": "Öl &amp; Co_x000D_"},
                {},
                {"A": 2, "C": "soon"},
            ],
        },
    )
    sheets = {"Shipments": [shipment_header, {"A": 3, "C": 1.5}], "Deliveries": []}
    write_workbook(tmp_path / "old_mac.xlsx", sheets, '<workbookPr date1904="1"/>')
    expected = [
        (LARGE_INT, None, date(2024, 1, 1), "Öl & Co\r", None, 7, date(2024, 1, 5)),
        (2, None, None, None, None, None, None),
        (3, None, date(1904, 1, 2), None, None, None, None),
    ]
    assert_same_rows(feeds.load_shipment_workbooks(str(tmp_path), warehouse), expected)
    counts_df = warehouse.table("sheet_row_counts").drop("object_type")
    assert_same_rows(counts_df, [("stg_shipments", 3), ("stg_deliveries", 1)])


def test_read_workbooks_defaults_to_first_sheet_and_raises_on_missing_sheet(
    spark, tmp_path
):
    write_workbook(tmp_path / "book.xlsx", {"Only": [{"A": "Id"}, {"A": 1}]})
    assert rows_of(read_workbooks(spark, str(tmp_path), "id int")) == [(1,)]
    with pytest.raises(PySparkException, match="book.xlsx has no sheet 'Deliveries'"):
        read_workbooks(spark, str(tmp_path), "id int", "Deliveries").collect()


def test_report_reads_mixed_source_formats(spark, tmp_path):
    (tmp_path / "order_lines.csv").write_text(
        "Product ID,Order Time,Quantity\nP1,2014-12-01 09:30:00,180.0\n"
    )
    offers = [
        {
            "supplier_id": "S1",
            "product_id": "P1",
            "lead_time_days": 10,
            "purchase_orders": [{"quantity": 5}],
        }
    ]
    (tmp_path / "supplier_offers.json").write_text(json.dumps(offers, indent=2))
    stock = [{"A": "Product_ID", "B": "Reorder Level"}, {"A": "P1", "B": 5}]
    write_workbook(tmp_path / "inventory.xlsx", {"Stock": stock})
    assert rows_of(reorder_points(spark, str(tmp_path))) == [
        ("P1", 2, 10, 5, 20, 2, 22, 17, "raise")
    ]


def test_array_columns_are_null_for_csv_sources(spark, tmp_path):
    (tmp_path / "employees.csv").write_text("Employee_ID\n7\n")
    assert rows_of(
        Sources(spark, str(tmp_path))["employees"].select("employee_id", "exit_records")
    ) == [(7, None)]


def test_rerunning_export_overwrites_messages(spark, awkward_dir):
    encounter_bundle_export(spark, awkward_dir)
    messages_df = encounter_bundle_export(spark, awkward_dir).select("message")
    exported_df = spark.read.text(
        HospitalMart.over(spark, awkward_dir)
        .outputs()
        .path("exports/encounter_bundles")
    )
    assert_same_rows(exported_df, rows_of(messages_df))
    assert all(len(json.loads(line)["entry"]) == 2 for (line,) in rows_of(exported_df))
