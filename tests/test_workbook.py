"""Workbook reading from hand-built .xlsx files (made up for the test)."""

import io
import zipfile

from tidewater.sources.workbook import parse_address, read_range, scan_excel

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(sheet_rows: str, shared: list[str]) -> bytes:
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        '<sheet name="封面" sheetId="1" r:id="rId1"/><sheet name="数据" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
        'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">'
        + "".join(f"<si><t>{s}</t></si>" for s in shared[:1])
        + "".join(f"<si><r><t>{s[:1]}</t></r><r><t>{s[1:]}</t></r></si>" for s in shared[1:])
        + "</sst>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    return buf.getvalue()


ROWS = (
    '<row r="1"><c r="A1" t="inlineStr"><is><t>title</t></is></c></row>'
    '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="C3" t="inlineStr"><is><t>qty</t></is></c>'
    '<c r="D3" t="inlineStr"><is><t>ok</t></is></c></row>'
    '<row r="4"><c r="B4" t="s"><v>1</v></c><c r="C4"><v>12.5</v></c><c r="D4" t="b"><v>1</v></c></row>'
    '<row r="5"><c r="C5"><v>3</v></c></row>'
    '<row r="7"><c r="B7" t="str"><v>formula text</v></c></row>'
)


def test_parse_address():
    assert parse_address("'数据'!B3") == ("数据", 1, 2)
    assert parse_address("C10") == (None, 2, 9)
    assert parse_address("'it''s'!A1") == ("it's", 0, 0)


def test_read_range_handles_shared_inline_blank_and_offset():
    rows = read_range(_xlsx(ROWS, ["name", "苹果"]), "'数据'!B3")
    assert rows == [["name", "qty", "ok"], ["苹果", "12.5", "true"], [None, "3", None], [None, None, None],
                    ["formula text", None, None]]
    assert read_range(_xlsx(ROWS, ["name", "苹果"]), "'数据'!B3", max_rows=1) == [["name", "qty", "ok"]]


def test_scan_excel_reads_every_workbook(spark, scratch):
    for i in range(3):
        with open(f"{scratch}/book{i}.xlsx", "wb") as fh:
            fh.write(_xlsx(ROWS, ["name", f"果{i}"]))
    open(f"{scratch}/notes.txt", "w").write("not a workbook")
    df = scan_excel(spark, scratch, "'数据'!B3", "name string, qty double, ok boolean")
    got = sorted((r.name, r.qty, r.ok) for r in df.collect() if r.name is not None and r.name.startswith("果"))
    assert got == [("果0", 12.5, True), ("果1", 12.5, True), ("果2", 12.5, True)]
    assert df.count() == 12
