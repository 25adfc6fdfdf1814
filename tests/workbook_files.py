"""Helpers for building small XLSX files, plus a regex-based reference parser for cross-checking the library."""

import html
import io
import re
import zipfile
from datetime import datetime
from string import ascii_uppercase
from typing import NamedTuple

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]


class RawCell(NamedTuple):
    """A cell defined by its XLSX type code and inner XML."""

    kind: str
    inner: str


def build_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build an XLSX file from text, numeric and ``RawCell`` values. Sheet parts are numbered in reverse tab order."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{html.escape(value)}</t></si>'
            )
            value = RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
        cell_type, inner_xml = (
            value if isinstance(value, RawCell) else RawCell("n", f"<v>{value}</v>")
        )
        return f'<c r="{address}" t="{cell_type}">{inner_xml}</c>'

    def render_row(row_number: int, values: list) -> str:
        cells = [
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(COLUMN_LETTERS, values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = [
            f'<Relationship Id="{target}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        f"/xl/worksheets/sheet{len(sheets) - index}.xml": name
        for index, name in enumerate(sheets)
    }
    sheet_list_xml = "".join(
        f'<sheet name="{name}" r:id="{part}"/>' for part, name in parts.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for part, name in parts.items():
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(sheets[name], 1)
            )
            worksheet_xml = f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
            package.writestr(part[1:], worksheet_xml)
        package.writestr(
            "_rels/.rels", render_relationships(("officeDocument", "xl/workbook.xml"))
        )
        package.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheet_list_xml}</sheets></workbook>',
        )
        package.writestr(
            "xl/_rels/workbook.xml.rels",
            render_relationships(
                ("sharedStrings", "strings.xml"),
                *[("worksheet", part) for part in parts],
            ),
        )
        package.writestr(
            "xl/strings.xml",
            f'<sst xmlns="{SHEET_NAMESPACE}">{"".join(shared_strings)}</sst>',
        )
    return buffer.getvalue()


def make_upload_row(
    file_id: int,
    path: str,
    content: bytes,
    kind: str = "statistics",
    phase: str = "phase2",
    day: int = 1,
) -> dict:
    """Build a row for the ``workbooks`` table."""
    return {
        "file_id": file_id,
        "phase": phase,
        "kind": kind,
        "file_path": path,
        "modified_at": datetime(2025, 3, day),
        "content": content,
    }


def read_workbook_reference(
    content: bytes,
) -> dict[str, dict[int, dict[str, str | float]]]:
    """Parse non-empty rows into ``{sheet name: {row number: {header: value}}}``. Return ``{}`` for a non-ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        parts = {name: package.read(name).decode() for name in package.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    parsers = {
        "s": lambda raw_value: shared_strings[int(raw_value)],
        "": float,
        "e": lambda raw_value: "",
    }
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        headers, rows = {}, sheets.setdefault(name, {})
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
            re.DOTALL,
        )
        for column, row_number, cell_type, inner_xml in cells:
            value = parsers.get(cell_type, str)(extract_text(inner_xml))
            if row_number == "1":
                headers[column] = value
            elif value not in ("", "NA"):
                rows.setdefault(int(row_number), {}).setdefault(
                    headers.get(column), value
                )
    return sheets
