"""Workbooks written to a folder are listed and decoded like stored sheet rows."""

import datetime as dt
import os
import tempfile
import zipfile

from meterflow.plans.pipeline import Pipeline
from meterflow.sources.files import read_drop, read_sheets

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Лист1" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<numFmts count="1"><numFmt numFmtId="164" formatCode="dd.mm.yyyy hh:mm"/></numFmts>
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>"""
STRINGS = ["Дата", "Дом", "Счетчик", "Метрика", "Значение", "Дом №5", "M-1", "Подача"]
SST = ('<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
       + "".join(f"<si><t>{s}</t></si>" for s in STRINGS) + "</sst>")


def sheet(rows):
    out = []
    for r, cells in enumerate(rows, start=1):
        cs = "".join(f'<c r="{col}{r}"{attrs}>{body}</c>' for col, attrs, body in cells)
        out.append(f'<row r="{r}">{cs}</row>')
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            "<sheetData>" + "".join(out) + "</sheetData></worksheet>")


def write_xlsx(path, rows):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", SST)
        z.writestr("xl/worksheets/sheet1.xml", sheet(rows))


def test_decode_and_parse_folder(spark):
    root = tempfile.mkdtemp(prefix="drop-")
    day = os.path.join(root, "2025-04-04")
    os.makedirs(day)

    def s(i):
        return ' t="s"', f"<v>{i}</v>"

    header = [("A", *s(0)), ("B", *s(1)), ("C", *s(2)), ("D", *s(3)), ("E", *s(4))]
    # 45751.4270833 is 2025-04-04 10:15 in the 1900 date system; column D is empty (sparse row)
    row1 = [("A", ' s="1"', "<v>45751.427083333336</v>"), ("B", *s(5)), ("C", *s(6)), ("E", "", "<v>10.5</v>")]
    write_xlsx(os.path.join(day, "a_гвс.xlsx"), [header, row1])
    with open(os.path.join(day, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip")
    listing = read_drop(spark, root)
    sheets = read_sheets(listing)
    got = {r["file_path"].rsplit("/", 1)[1]: r for r in sheets.collect()}
    assert got["broken.xlsx"]["error"] is not None and got["broken.xlsx"]["row_num"] is None
    good = got["a_гвс.xlsx"]
    assert good["headers"] == STRINGS[:5]
    assert good["cells"] == ["2025-04-04 10:15:00", "Дом №5", "M-1", None, "10.5"]
    p = Pipeline(sheets, listing, root=root)
    rows = p.staged.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["building_code"], r["meter_code"], r["metric"], r["value"], r["ts"]) == (
        "ДОМ_NO5", "m_1", "CONSUMPTION", 10.5, dt.datetime(2025, 4, 4, 10, 15))
