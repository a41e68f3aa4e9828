"""Builders for small landing zone files containing synthetic test data."""

import io
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from loadwright.plans.model import EMPLOYEE_FIELDS, SALES_FIELDS
from tests.support import write_file

SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(
    sheets: dict[str, list[list] | str], shared_strings: str = ""
) -> bytes:
    """Build an .xlsx file. Each sheet is raw XML or a list of rows of strings, numbers and None."""
    parts = {"xl/sharedStrings.xml": f"<sst {SHEET_XMLNS}>{shared_strings}</sst>"}
    sheet_entries = ""
    relationships = f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = rows if isinstance(rows, str) else "".join(map(_row, rows))
        part_name = f"xl/{index}.xml"
        parts[part_name] = (
            f"<worksheet {SHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_entries += f'<sheet name="{name}" r:id="r{index}"/>'
        relationships += f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/{part_name}"/>'
    workbook_xml = f'<workbook {SHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    parts["xl/workbook.xml"] = workbook_xml
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="urn:x">{relationships}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _row(values: list) -> str:
    cells = ""
    for letter, value in zip("ABCDEFGHIJ", values):
        if isinstance(value, str):
            cells += (
                f'<c r="{letter}1" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        elif value is not None:
            cells += f'<c r="{letter}1"><v>{value}</v></c>'
    return f"<row>{cells}</row>"


def to_parquet_bytes(rows: list[dict]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows), buffer)
    return buffer.getvalue()


def make_sales_line(**overrides: str) -> str:
    defaults = {
        "order_date": "1/2/2024",
        "ship_date": "2024-02-02",
        "customer_account_number": "C1",
        "customer_country": "XA",
        "sub_total": "10,5",
        "total_cost": "7",
    }
    return ";".join((defaults | overrides).get(name, "") for name in SALES_FIELDS)


def employee(**overrides: str) -> list:
    defaults = {
        "employee_id": "E1",
        "country_code": "XA",
        "birth_date": "3/4/1980",
        "salary": 52000,
    }
    return [(defaults | overrides).get(name) for name in EMPLOYEE_FIELDS]


def write_nightly_files(
    landing_dir: Path,
    batch_name: str,
    sales_lines: list[str],
    employee_rows: list[list],
) -> None:
    site_dir = landing_dir / batch_name / "north site"
    write_file(
        site_dir / "Sales.csv", "\r\n".join(["header", *sales_lines]).encode("cp1252")
    )
    write_file(site_dir / "Geography.txt", "header\r\nXA|Atlantis|Ocean\r\n")
    write_file(
        site_dir / "Employees.xlsx",
        make_workbook({"Employees": [list(EMPLOYEE_FIELDS), *employee_rows]}),
    )
