"""Spreadsheet workbooks (``.xlsx``) read in parallel, one workbook per task.

Only cell values are read: shared strings, inline strings, cached formula
results, booleans and numbers (as their stored text).  Styles, dates
formatted as numbers, merged cells and formulas without a cached value are
outside its scope.  The range starts at a top-left cell of one sheet; its
first row is the header and every later row down to the sheet's last row is
data.  Workbooks are binary files, so Spark lists and distributes them and
each task parses its own workbooks with the standard library.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import stage

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL = re.compile(r"^([A-Z]+)(\d+)$")


def parse_address(address: str) -> tuple[str | None, int, int]:
    """``'Sheet'!B3`` -> (sheet, column index from 0, row index from 0); no sheet means the first."""
    sheet, cell = (address.rsplit("!", 1) + [""])[:2] if "!" in address else (None, address)
    if sheet is not None:
        sheet = sheet.strip()
        if len(sheet) >= 2 and sheet[0] == sheet[-1] == "'":
            sheet = sheet[1:-1].replace("''", "'")
    m = _CELL.match(cell.strip().upper() or "A1")
    if not m:
        raise ValueError(f"bad cell address {address!r}")
    col = 0
    for ch in m.group(1):
        col = col * 26 + (ord(ch) - 64)
    return sheet, col - 1, int(m.group(2)) - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"sheet {sheet!r} not found")
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def read_range(content: bytes, address: str, max_rows: int | None = None) -> list[list[str | None]]:
    """Rows of cell texts of one workbook, from the address's top-left cell on.

    With ``max_rows`` the sheet is read only until that many rows are found.
    """
    sheet, col0, row0 = parse_address(address)
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        rows: dict[int, dict[int, str | None]] = {}
        for _, el in ET.iterparse(io.BytesIO(zf.read(_sheet_path(zf, sheet)))):
            if el.tag != f"{{{_NS['m']}}}c":
                continue
            m = _CELL.match(el.get("r", ""))
            if not m:
                continue
            c = 0
            for ch in m.group(1):
                c = c * 26 + (ord(ch) - 64)
            c, r = c - 1, int(m.group(2)) - 1
            if max_rows is not None and r >= row0 + max_rows:
                break
            if r < row0 or c < col0:
                el.clear()
                continue
            kind, v = el.get("t"), el.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = el.find("m:is", _NS)
                value = _text(is_) if is_ is not None else None
            elif kind == "b" and v is not None:
                value = "true" if v.text == "1" else "false"
            else:
                value = v.text if v is not None else None
            rows.setdefault(r, {})[c] = value
            el.clear()
    if not rows:
        return []
    width = max(c for cells in rows.values() for c in cells) - col0 + 1
    last = max(rows)
    return [[rows.get(r, {}).get(col0 + i) for i in range(width)] for r in range(row0, last + 1)]


def _names(header: list) -> list[str]:
    """Column names of a header row; unnamed and repeated ones get their position."""
    out: list[str] = []
    for i, h in enumerate(header):
        name = f"_c{i}" if h is None else str(h)
        out.append(f"{name}_{i}" if name in out else name)
    return out


def scan_excel(
    spark: SparkSession, path: str, data_address: str = "A1", schema: T.StructType | str | None = None
) -> DataFrame:
    """Read one sheet range with a header row from every workbook under ``path``.

    Each workbook's values are named by its own header row, so columns may stand
    in any order and be missing (null) in some.  Without a schema the result has
    the columns of all workbooks as text, those of the first workbook first;
    with one it has the schema's columns, and text that does not fit becomes
    null.  ``workbook`` names the source file.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")

    def parse(batches):
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                rows = read_range(content, data_address)
                names = _names(rows[0]) if rows else []
                cells = [[None if v is None else str(v) for v in r] for r in rows[1:]]
                yield pd.DataFrame({"workbook": [p], "names": [names], "cells": [cells]})

    books = files.mapInPandas(parse, "workbook string, names array<string>, cells array<array<string>>")
    if schema is None:
        books = stage(books)
        listed = books.select("workbook", F.posexplode("names").alias("at", "name")).groupBy("name")
        first = listed.agg(F.min(F.struct("workbook", "at")).alias("first")).orderBy("first").collect()
        if not first:
            raise ValueError(f"no workbooks with a header under {path}")
        schema = T.StructType([T.StructField(r["name"], T.StringType()) for r in first])
    st = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    rows = books.select("workbook", "names", F.explode("cells").alias("cells"))

    def value(name: str) -> Column:
        return F.get("cells", F.array_position("names", name).cast("int") - 1)

    return rows.select(*[value(f.name).try_cast(f.dataType).alias(f.name) for f in st.fields], "workbook")
