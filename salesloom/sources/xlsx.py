"""Decode the sheets of an XLSX file into rows of typed cells."""

from __future__ import annotations

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Cell = tuple[str, str | None]
EMPTY: Cell = ("empty", None)

# Exceptions that unzipping and parsing a corrupt or non-XLSX file can raise.
DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The built-in number formats that ECMA-376 defines as dates or times.
BUILT_IN_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
CHUNK_BYTES = 65_536


class MissingSheet(Exception):
    """Raised when the workbook has no sheet with the requested name."""


class Sheet:
    """A single worksheet, selected by name. Defaults to the workbook's active sheet."""

    def __init__(self, content: bytes, name: str | None = None):
        self._book = Workbook(content)
        if name is not None and name not in self._book.names:
            raise MissingSheet(name)
        self._index = (
            self._book.active if name is None else self._book.names.index(name)
        )
        self.name = self._book.names[self._index]

    def rows(self) -> Iterator[tuple[int, list[Cell]]]:
        return self._book.rows(self._index)


class Workbook:
    """XLSX reader exposing sheet ``names`` in workbook order, the ``active`` sheet index and each sheet's rows."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._parse("xl/workbook.xml")
        relationships = [
            rel.attrib for rel in self._parse("xl/_rels/workbook.xml.rels")
        ]
        parts_by_id = {rel["Id"]: _part_name(rel["Target"]) for rel in relationships}
        parts_by_type = {
            posixpath.basename(rel["Type"]): _part_name(rel["Target"])
            for rel in relationships
        }

        tabs = [
            {key.rpartition("}")[2]: value for key, value in tab.items()}
            for tab in root.iterfind("{*}sheets/*")
        ]
        if not tabs:
            raise ValueError("a workbook has at least one sheet")
        self.names = [tab["name"] for tab in tabs]
        self._parts = [parts_by_id.get(tab.get("id")) for tab in tabs]
        view = root.find("{*}bookViews/{*}workbookView")
        active_index = 0 if view is None else int(view.get("activeTab", 0))
        self.active = active_index if 0 <= active_index < len(tabs) else 0
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        strings_part = parts_by_type.get("sharedStrings")
        styles_part = parts_by_type.get("styles")
        self._strings = (
            [_joined_text(item) for item in self._stream(strings_part, "*")]
            if strings_part
            else []
        )
        self._date_styles = (
            _date_styles(self._parse(styles_part)) if styles_part else set()
        )

    def rows(self, sheet_index: int) -> Iterator[tuple[int, list[Cell]]]:
        """Yield ``(row_no, cells)`` per stored row, padding column gaps. An empty sheet yields one empty row."""
        row_no, column_number = 0, cache(_column_number)
        for row in self._stream(self._parts[sheet_index], "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"no sheet has a row {row_no}")
            namespace = row.tag.removesuffix("row")
            cells: list[Cell] = []
            for cell in row.findall(f"{namespace}c"):
                gap = (
                    column_number(cell.get("r", "").rstrip(string.digits))
                    - 1
                    - len(cells)
                )
                if gap > 0:
                    cells += [EMPTY] * gap
                cells.append(self._read_cell(cell, namespace))
            yield row_no, cells
        if row_no == 0:
            yield 1, []

    def _read_cell(self, cell: Element, namespace: str) -> Cell:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(f"{namespace}is")
            return EMPTY if inline is None else ("text", _joined_text(inline))
        value = cell.findtext(f"{namespace}v")
        if not value:
            return EMPTY
        if cell_type == "s":
            return "text", self._strings[int(value)]
        if cell_type == "n":
            return self._read_number(value, cell.get("s", "0") in self._date_styles)
        if cell_type == "d":
            return "date", datetime.fromisoformat(value).replace(tzinfo=None).isoformat(
                " ", "seconds"
            )
        if cell_type == "b":
            return "text", "TRUE" if value == "1" else "FALSE"
        return "text", value

    def _read_number(self, value: str, as_date: bool) -> Cell:
        number = float(value)
        if as_date:
            with suppress(OverflowError):
                return "date", str(
                    self._day_zero + timedelta(seconds=round(number * 86_400))
                )
        has_exponent = "e" in value.lower()
        return "number", (
            format(Decimal(repr(number)), "f") if has_exponent else value.strip()
        )

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, parent: str) -> Iterator[Element]:
        """Parse a large XML part incrementally, yielding the children of ``parent`` and releasing them after use."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as source:
            while chunk := source.read(CHUNK_BYTES):
                parser.feed(chunk)
                for children in document.findall(parent):
                    # The last child may not be fully parsed yet.
                    yield from children[:-1]
                    del children[:-1]
        parser.close()
        yield from document.findall(f"{parent}/*")


def _column_number(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"no sheet has a column {letters}")
    return reduce(
        lambda acc, letter: acc * 26 + string.ascii_uppercase.index(letter) + 1,
        letters,
        0,
    )


def _part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _joined_text(item: Element) -> str:
    """Concatenate a string's rich text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )
    return (
        ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    custom_formats = {
        fmt.get("numFmtId"): fmt.get("formatCode", "")
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: str) -> bool:
        if format_id in custom_formats:
            return bool(
                re.search(
                    "[dmyhs]",
                    FORMAT_LITERALS.sub("", custom_formats[format_id]),
                    re.IGNORECASE,
                )
            )
        return int(format_id) in BUILT_IN_DATE_FORMATS

    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if is_date_format(style.get("numFmtId", "0"))
    }
