"""Distributed decoding of ``.xlsx`` workbooks into raw sheet rows.

Each workbook is decoded in a Python task (``mapInPandas``) with the standard
library's ``zipfile`` and ``xml.etree``: the first sheet in workbook order,
shared and inline strings, sparse cells, date-formatted numbers (rendered as
ISO text, 1900 or 1904 epoch) and booleans. The first row is the header; data
rows are numbered from 1 below it. A legacy ``.xls`` or broken file yields one
marker row with ``error`` set; an empty or header-only sheet one marker row
with NULL ``row_num``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.csv_scan import RAW_ROW_SCHEMA

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_DATE_CODE = re.compile(r"[dmyhs]", re.I)


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = root.find("m:numFmts", _NS)
    if fmts is not None:
        for f in fmts.findall("m:numFmt", _NS):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(_DATE_CODE.search(code))
    xfs = root.find("m:cellXfs", _NS)
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _BUILTIN_DATE_FORMATS or custom.get(fid, False):
                out.add(i)
    return out


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    return (target if target.startswith("xl/") else "xl/" + target), date1904


def _excel_date(value: str, date1904: bool) -> str:
    serial = float(value)
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    ts = base + dt.timedelta(days=serial)
    ts = (ts + dt.timedelta(microseconds=500_000)).replace(microsecond=0)
    return ts.strftime("%Y-%m-%d") if ts.time() == dt.time(0) else ts.strftime("%Y-%m-%d %H:%M:%S")


def read_first_sheet(content: bytes) -> list:
    """Workbook bytes -> list of rows (lists of cell text or None), header first."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        path, date1904 = _first_sheet(z)
        root = ET.fromstring(z.read(path))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", _NS):
            kind, style = c.get("t"), int(c.get("s", "0"))
            v = c.find("m:v", _NS)
            text = v.text if v is not None else None
            if kind == "s" and text is not None:
                text = strings[int(text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind == "b" and text is not None:
                text = "TRUE" if text == "1" else "FALSE"
            elif kind in (None, "n") and text is not None and style in dates:
                text = _excel_date(text, date1904)
            if text is not None and text != "":
                cells[_col_index(c.get("r", "A"))] = text
        idx = int(row.get("r", len(rows) + 1)) - 1
        while len(rows) < idx:
            rows.append([])
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"file_path": [], "row_num": [], "headers": [], "cells": [], "error": []}

        def emit(path, num, headers, cells, error):
            out["file_path"].append(path)
            out["row_num"].append(num)
            out["headers"].append(headers)
            out["cells"].append(cells)
            out["error"].append(error)

        for path, content in zip(pdf["file_path"], pdf["content"]):
            if path.lower().endswith(".xls"):
                emit(path, None, None, None, "unsupported legacy workbook format")
                continue
            # A broken workbook affects only its own rows.
            try:
                rows = read_first_sheet(bytes(content))
            except Exception as exc:
                emit(path, None, None, None, f"file is not a valid workbook: {type(exc).__name__}")
                continue
            if not rows:
                emit(path, None, None, None, None)
                continue
            headers = ["" if h is None else h for h in rows[0]]
            data = [r for r in rows[1:] if any(v is not None for v in r)]
            if not data:
                emit(path, None, headers, None, None)
            for i, r in enumerate(data, start=1):
                emit(path, i, headers, r, None)
        yield pd.DataFrame({**out, "row_num": pd.array(out["row_num"], dtype="Int32")})


def decode_workbooks(files: DataFrame) -> DataFrame:
    """``(file_path, content)`` of workbook files -> raw sheet rows."""
    return files.select("file_path", "content").where(F.col("content").isNotNull()).mapInPandas(_decode, RAW_ROW_SCHEMA)
