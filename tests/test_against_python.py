"""The daily balance of the real tables against a plain-Python implementation.

The Python version decodes CSV with the standard library, applies the parsing
rules cell by cell, sorts by arrival order and keeps first rows with dicts; it
shares no code with the Spark jobs.
"""

import csv
import datetime as dt
import io
import math
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from meterflow import jobs

ROLES = {
    "ts": ("ts", "timestamp", "time", "дата", "время", "date"),
    "building": ("building", "дом", "здание"),
    "itp": ("itp", "итп"),
    "meter": ("meter", "счетчик", "meter_code"),
    "metric": ("metric", "метрика", "тип", "параметр"),
    "value": ("value", "значение", "потребление", "потребление за период", "показания"),
    "unit": ("unit", "ед", "u", "единица"),
}
RULES = [("SUPPLY", ("подач", "supply")), ("RETURN", ("обрат", "return")),
         ("CONSUMPTION", ("расход", "consumption", "за период", "потреблен")), ("T1", ("t1", "т1")),
         ("T2", ("t2", "т2")), ("PUMP_RUNTIME_HOURS", ("pump", "насос", "runtime"))]


def role_index(headers, kws):
    for k in kws:
        for i, h in enumerate(headers):
            if k in (h or "").lower():
                return i
    return None


def number(s):
    if s is None:
        return None
    t = s.strip()
    if t.lower() in ("", "na", "n/a", "#n/a", "null", "nan"):
        return None
    t = t.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t) else None


def timestamp(s):
    if s is None:
        return None
    t = s.strip()
    m = re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?", t)
    if m:
        try:
            v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        except ValueError:
            return None
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", t)
    if m:
        y, mo, d, h, mi, sec = (int(x) if x else 0 for x in m.groups())
        try:
            return dt.datetime(y, mo, d, h, mi, sec)
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{1,2})([./-])(\d{1,2})\2(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", t)
    if m:
        a, _, b, y, h, mi, sec = m.groups()
        a, b, y = int(a), int(b), int(y)
        h, mi, sec = (int(x) if x else 0 for x in (h, mi, sec))
        for mo, d in ((a, b), (b, a)):
            try:
                return dt.datetime(y, mo, d, h, mi, sec)
            except ValueError:
                continue
    return None


def code(s, upper):
    if s is None or not s.strip():
        return None
    n = unicodedata.normalize("NFKC", s.strip())
    out, run = [], False
    for ch in n:
        if unicodedata.category(ch)[0] in "LN" or ch == "_":
            out.append(ch)
            run = False
        elif not run:
            out.append("_")
            run = True
    r = "".join(out)
    return r.upper() if upper else r.lower()


def metric(s):
    if s is None or not s.strip():
        return None
    m = s.strip().lower()
    for name, needles in RULES:
        if any(n in m for n in needles):
            return name
    return re.sub(r"\s+", "_", m).upper()


def decode_csv(content):
    if any(b < 9 for b in content):
        return None
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("cp1251")
    first = text.split("\n", 1)[0]
    recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";" if ";" in first else ",") if r]
    if not recs:
        return None
    return recs[0], [[c if c != "" else None for c in r] for r in recs[1:]]


def eligible(path):
    m = re.fullmatch(r"/data/raw/[^/]+/([^/]+)", path)
    return bool(m) and path.lower().endswith((".xlsx", ".xls", ".csv")) and not m.group(1).startswith("~$")


def python_daily_balance(data_dir):
    sheets = pq.read_table(os.path.join(data_dir, "meter_sheets.parquet")).to_pylist()
    drops = pq.read_table(os.path.join(data_dir, "drop_files.parquet")).to_pylist()
    raw = [(r["file_path"], r["row_num"], r["headers"] or [], r["cells"] or []) for r in sheets
           if r["row_num"] is not None and eligible(r["file_path"])
           and r["file_path"].lower().endswith((".xlsx", ".xls"))]
    for d in drops:
        p = d["file_path"]
        if eligible(p) and p.lower().endswith(".csv") and d["content"]:
            dec = decode_csv(d["content"])
            if dec:
                # A record may be longer or shorter than the header row.
                for i, cells in enumerate(dec[1], start=1):
                    raw.append((p, i, dec[0], cells))
    staged = []
    for path, row_num, headers, cells in raw:
        name = path.rsplit("/", 1)[1]

        def cell(role):
            i = role_index(headers, ROLES[role])
            return cells[i] if i is not None and i < len(cells) else None

        ts, value = timestamp(cell("ts")), number(cell("value"))
        if ts is None or value is None:
            continue
        low = name.lower()
        b = code(cell("building"), True) or ("BUILDING_XVS" if "хвс" in low else "BUILDING_GVS" if "гвс" in low else "UNKNOWN")
        i = code(cell("itp"), True) or b + "_ITP"
        m = code(cell("meter"), False) or name.replace(".xlsx", "").replace(".xls", "")
        staged.append(((path, row_num), b, i, m, metric(cell("metric")) or "CONSUMPTION", ts, value))
    staged.sort(key=lambda r: r[0])
    itp_building, meter_attr, facts = {}, {}, {}
    for _, b, i, m, met, ts, v in staged:
        itp_building.setdefault(i, b)
        meter_attr.setdefault(m, (i, met))
        facts.setdefault((m, ts), v)
    daily = {}
    for (m, ts), v in facts.items():
        i, met = meter_attr[m]
        key = (itp_building[i], dt.datetime(ts.year, ts.month, ts.day))
        acc = daily.setdefault(key, [0.0, 0.0, 0.0])
        if met in ("SUPPLY", "RETURN", "CONSUMPTION"):
            acc[("SUPPLY", "RETURN", "CONSUMPTION").index(met)] += v
    return daily


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_balance_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = python_daily_balance(data_dir)
    got = {(r["building_code"], r["day"]): (r["supply"], r["return"], r["consumption"], r["loss"])
           for r in jobs.daily_balance(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, (s, r, c) in expected.items():
        gs, gr, gc, gl = got[k]
        for a, b in ((gs, s), (gr, r), (gc, c), (gl, s - r)):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, a, b)
