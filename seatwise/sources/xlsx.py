"""Parse an XLSX file into cell values, the only step of reading a workbook that has no Spark built-in.

This code runs on executors. File, sheet and column selection and type casting are handled in ``workbooks``.
"""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator
from decimal import Decimal
from itertools import chain, islice
from string import ascii_uppercase
from typing import Any
from xml.etree import ElementTree
from xml.parsers import expat

from seatwise.functions.headers import make_unique_names

ROWS_PER_BLOCK = 1000
LAST_ROW = 1_048_576
LAST_COLUMN = 16_384

BLOCK_SCHEMA = (
    "problem string, sheet_no int, sheet string, block_no int, headers array<string>, names array<string>, "
    "rows array<struct<sheet_row int, cells array<string>, is_number array<boolean>>>"
)

# Exceptions raised by the ZIP and XML readers for corrupt, encrypted or non-XLSX files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.ExpatError,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

SheetRow = tuple[int, list[str | None], list[bool]]


def unpack(
    content: bytes,
    sheets: Collection[str | None] | None = None,
    headers_only: bool = False,
    keep: Callable[[dict], Any] = dict,
    faults_by_sheet: bool = False,
) -> list:
    """Parse a workbook into blocks of rows, with at least one block per sheet read.

    ``sheets`` names the sheets to parse (all by default), where a None entry means the first sheet. If no sheet
    matches, a single empty block is returned. ``keep`` is applied to each block as it is parsed, so callers can convert
    blocks to a compact format before the whole file is read.

    An unreadable file produces a single block with the error in ``problem``. With ``faults_by_sheet``, an unreadable
    sheet produces one block with its name and ``problem``, and the other sheets are still read.
    """
    results = []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            for sheet_info, blocks in _iter_sheets(package, sheets, headers_only):
                try:
                    results += [keep(sheet_info | block) for block in blocks]
                except _CORRUPT_FILE_ERRORS as error:
                    if not faults_by_sheet:
                        raise
                    results.append(keep(sheet_info | _error_record(error)))
    except _CORRUPT_FILE_ERRORS as error:
        return [keep(_error_record(error))]
    return results or [keep({})]


def _error_record(error: Exception) -> dict:
    return {"problem": f"{type(error).__name__}: {error}"}


def _iter_sheets(
    package: zipfile.ZipFile, sheets: Collection[str | None] | None, headers_only: bool
) -> Iterator[tuple[dict, Iterator[dict]]]:
    """Yield the number and name of each requested sheet, along with a lazy iterator over its blocks."""
    workbook_part = _links(package, "")["officeDocument"]
    rels = _links(package, workbook_part)
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _rich_text(item)
            for item in _parse(package, rels["sharedStrings"]).iterfind("{*}si")
        ]

    def iter_blocks(sheet_attrs: dict[str, str]) -> Iterator[dict]:
        part = rels[sheet_attrs["id"]]
        if headers_only:
            # A parser without handlers detects malformed XML at a fraction of the cost of extracting the cells.
            expat.ParserCreate().ParseFile(package.open(part))
        non_empty_rows = _rows(
            package, part, shared_strings, last=1 if headers_only else math.inf
        )
        peeked_rows = list(islice(non_empty_rows, 1))
        headers = next((cells for row_no, cells, _ in peeked_rows if row_no == 1), [])
        header_info = {"headers": headers, "names": make_unique_names(headers)}
        data_rows = (row for row in chain(peeked_rows, non_empty_rows) if row[0] > 1)
        block_no = 0
        while (rows := list(islice(data_rows, ROWS_PER_BLOCK))) or not block_no:
            yield {**header_info, "block_no": block_no, "rows": rows}
            block_no += 1

    sheet_elements = _parse(package, workbook_part).findall("{*}sheets/{*}sheet")
    if not sheet_elements:
        raise ValueError("the workbook has no sheet")
    for sheet_no, element in enumerate(sheet_elements, start=1):
        sheet_attrs = {
            name.rpartition("}")[2]: value for name, value in element.items()
        }
        if (
            sheets is None
            or sheet_attrs["name"] in sheets
            or (sheet_no == 1 and None in sheets)
        ):
            yield {"sheet_no": sheet_no, "sheet": sheet_attrs["name"]}, iter_blocks(
                sheet_attrs
            )


def _parse(package: zipfile.ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(package.read(part))


def _links(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and relationship type."""
    directory, name = posixpath.split(part)
    targets = {}
    for rel in _parse(package, posixpath.join(directory, "_rels", f"{name}.rels")):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _rows(
    package: zipfile.ZipFile, part: str, shared_strings: list[str | None], last: float
) -> Iterator[SheetRow]:
    """Yield non-empty rows up to row number ``last``. A row or cell without a reference follows the previous one."""
    row_no = 0
    column_no_cache = {"": 0}
    for _, row in ElementTree.iterparse(package.open(part)):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_no = int(row.get("r", row_no + 1))
        if row_no > last:
            return
        values, column_no = {}, 0
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_no_cache:
                column_no_cache[letters] = _column_number(letters)
            column_no = column_no_cache[letters] or column_no + 1
            if (value := _read_cell_value(cell, namespace, shared_strings)) is not None:
                values[column_no] = value
        row.clear()
        if not values:
            continue
        if row_no > LAST_ROW or max(values) > LAST_COLUMN:
            raise ValueError("a cell lies outside the sheet")
        dense_row = [values.get(column_no) for column_no in range(1, max(values) + 1)]
        is_number = [isinstance(value, float) for value in dense_row]
        yield row_no, [
            _format_number(value) if flag else value
            for value, flag in zip(dense_row, is_number)
        ], is_number


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index, e.g. ``A`` to 1 and ``AA`` to 27."""
    return sum(
        (ascii_uppercase.index(letter) + 1) * 26**place
        for place, letter in enumerate(letters.upper()[::-1])
    )


def _read_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str | None]
) -> str | float | None:
    """Return a cell's stored value (the cached result for a formula), or None for empty and error cells."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find(f"{namespace}is")
        return None if inline_string is None else _rich_text(inline_string)
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "n":
        number = float(raw_value)
        return number if math.isfinite(number) else None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    return _unescape(raw_value)


def _rich_text(element: ElementTree.Element) -> str | None:
    """Concatenate all rich text runs, excluding phonetic runs."""
    runs = (
        run
        for part in element
        if not part.tag.endswith("}rPh")
        for run in part.iter()
        if run.tag.endswith("}t")
    )
    return _unescape("".join(run.text or "" for run in runs)) or None


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_number(number: float) -> str:
    text = repr(number + 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")
