"""Cells of a small made-up workbook: dates, empty text, empty cells and numbers."""

import io
import zipfile

from qalens.functions.batch import parse_batch_date
from qalens.schemas import TEST_EXPORTS
from qalens.sources.workbooks import PIECE, decode_first_sheet, read_workbooks, workbook_pieces

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(cells: str, last: str = "note") -> bytes:
    head = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{name}</t></is></c>' for c, name in zip("ABCD", ("row_no", "test_id", "batch_id", last)))
    files = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="31"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1">{head}</row>{cells}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return out.getvalue()


CELLS = (
    '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="inlineStr"><is><t></t></is></c><c r="C2" s="1"><v>46204</v></c></row>'
    '<row r="3"><c r="A3"><v>2</v></c><c r="B3" t="inlineStr"><is><t>007</t></is></c><c r="C3" s="2"><v>46204.5</v></c><c r="D3" s="3"><v>2.5</v></c></row>'
)


def test_date_cells_become_date_texts():
    assert list(decode_first_sheet(workbook(CELLS)))[1:] == [["1", "", "2026-07-01", None], ["2", "007", "2026-07-01 12:00:00", "2.5"]]


def test_large_sheets_are_read_in_parts(spark, tmp_path, monkeypatch):
    rows = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in range(2, 25_002))
    (tmp_path / "made-up.xlsx").write_bytes(workbook(rows))
    got = read_workbooks(spark, str(tmp_path), TEST_EXPORTS).select("row_no", "sheet_row").collect()
    assert sorted(tuple(r) for r in got) == [(n + 1, n) for n in range(1, 25_001)]


def test_dates_parse_and_empty_text_stays(spark, tmp_path):
    (tmp_path / "made-up.xlsx").write_bytes(workbook(CELLS))
    rows = read_workbooks(spark, str(tmp_path), TEST_EXPORTS)
    got = rows.select("row_no", "test_id", "note", parse_batch_date("batch_id").cast("string").alias("at")).orderBy("row_no").collect()
    assert [tuple(r) for r in got] == [(1, "", None, "2026-07-01 00:00:00"), (2, "007", "2.5", "2026-07-01 12:00:00")]


def test_workbooks_reach_python_in_small_pieces(spark, tmp_path):
    rows = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in range(2, 300))
    books = {f"made-up-{i}.xlsx": workbook(rows * (i + 1)) for i in range(2)}
    for name, content in books.items():
        (tmp_path / name).write_bytes(content)
    pieces = workbook_pieces(spark, str(tmp_path), "*.xlsx").collect()
    assert max(len(row.piece) for row in pieces) == PIECE
    assert {name: b"".join(row.piece for row in pieces if row.path.endswith(name)) for name in books} == books
