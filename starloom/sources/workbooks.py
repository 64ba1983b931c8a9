"""Reads a directory of Excel workbooks as a table. Workbooks are not splittable, so parallelism is per file."""

from __future__ import annotations

import datetime
import io
import itertools
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.operators import columns
from starloom.operators.columns import conform_to_schema, normalize_names
from starloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(columns.__name__)

ROWS_PER_BATCH = 10_000
# Epochs (serial day 0) of Excel's two date systems.
EPOCH_1900 = datetime.datetime(1899, 12, 30)
EPOCH_1904 = datetime.datetime(1904, 1, 1)

_MAIN_NAMESPACE = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ROW, _VALUE, _TEXT, _RUN = (
    f"{_MAIN_NAMESPACE}{tag}" for tag in ("row", "v", "t", "r")
)
_RELATION_ID_ATTRIBUTE = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_workbooks(
    spark: SparkSession, folder: str, schema: str, sheet: str | None = None
) -> DataFrame:
    """Read the named sheet (the first if None) of every .xlsx file in `folder` into the declared schema.

    The first row is the header, and columns are matched by normalised name. The read fails if a workbook
    lacks the sheet; missing and unparseable cells become null.
    """
    fields = StructType.fromDDL(schema).fields
    column_names = [field.name for field in fields]
    date_columns = {
        field.name
        for field in fields
        if isinstance(field.dataType, (DateType, TimestampNTZType))
    }

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = pa.schema([(name, pa.string()) for name in column_names])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                records = _iter_sheet_records(
                    path.as_py(), content.as_py(), sheet, date_columns
                )
                while chunk := list(itertools.islice(records, ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    return conform_to_schema(
        files_df.select("path", "content").mapInArrow(parse_workbooks, string_schema),
        schema,
    )


def _iter_sheet_records(
    path: str, content: bytes, sheet: str | None, date_columns: set[str]
) -> Iterator[dict[str, str]]:
    """Yield each row as strings keyed by column name, converting serial dates in `date_columns` to ISO timestamps."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        matching_sheets = [
            entry
            for entry in workbook.iter(f"{_MAIN_NAMESPACE}sheet")
            if sheet in (None, entry.get("name"))
        ]
        if not matching_sheets:
            raise ValueError(f"Workbook {path} has no sheet {sheet!r}")
        uses_1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in workbook.iter(f"{_MAIN_NAMESPACE}workbookPr")
        )
        epoch = EPOCH_1904 if uses_1904 else EPOCH_1900

        rows = _iter_sheet_rows(
            archive,
            _resolve_sheet_path(
                archive, matching_sheets[0].get(_RELATION_ID_ATTRIBUTE)
            ),
        )
        raw_header = {position: text for position, text, _ in next(rows, [])}
        header = dict(zip(raw_header, normalize_names(raw_header.values())))
        for row in rows:
            record = {}
            for position, text, is_number in row:
                name = header.get(position)
                if is_number and name in date_columns:
                    text = str(
                        epoch
                        + datetime.timedelta(
                            milliseconds=round(float(text) * 86_400_000)
                        )
                    )
                record[name] = text
            yield record


def _resolve_sheet_path(archive: zipfile.ZipFile, relation_id: str) -> str:
    relations = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(
        relation.get("Target")
        for relation in relations
        if relation.get("Id") == relation_id
    )
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_path: str
) -> Iterator[list[tuple[int, str, bool]]]:
    """Yield each non-empty row as a list of (column number, text, is_number) tuples for its populated cells."""
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _parse_rich_text(item)
            for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        ]
    for _, element in ElementTree.iterparse(archive.open(sheet_path)):
        if element.tag != _ROW:
            continue
        cells, position = [], 0
        for cell in element:
            position = (
                _parse_column_number(cell.get("r", "").rstrip(string.digits))
                or position + 1
            )
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr" and len(cell):
                cells.append((position, _parse_rich_text(cell[-1]), False))
            elif value := cell.findtext(_VALUE):
                cells.append(
                    (
                        position,
                        shared_strings[int(value)] if cell_type == "s" else value,
                        cell_type == "n",
                    )
                )
        element.clear()
        if cells:
            yield cells


def _parse_rich_text(element: ElementTree.Element) -> str:
    """Return the unescaped text of a string element, stored either as plain text or as rich text runs."""
    text = element.findtext(_TEXT)
    if text is None:
        text = "".join(run.findtext(_TEXT, "") for run in element.findall(_RUN))
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
