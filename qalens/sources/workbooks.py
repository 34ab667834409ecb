"""Read a folder of spreadsheet workbooks (Office Open XML, .xlsx) in parallel.

Each workbook is one ``binaryFile`` row. It goes to Python in small pieces, which are put together in a
temporary file, so that memory there doesn't grow with the workbook. ``mapInArrow`` decodes this file
with the standard library (zip + XML): shared and inline strings, sparse cells, numbers. The first sheet
is read, its first row is the header, and every data row gets ``source_file`` and ``sheet_row``
(its 1-based position among the data rows). Only empty cells become NULL; empty text stays empty.
Cells formatted as dates come as ``yyyy-MM-dd``, with `` HH:mm:ss`` if they have a time of day.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from itertools import groupby, islice
from operator import itemgetter
from tempfile import TemporaryFile
from typing import BinaryIO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: Built-in number formats that show a date: everywhere, and in East Asian workbooks.
DATE_FORMATS = frozenset((14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 34, 35, 36, 50, 51, 52, 53, 54, 55, 56, 57, 58))
#: Rows that are handed on at once.
ROWS_AT_ONCE = 10_000
#: Bytes of a workbook in one row on its way to Python, which gets up to 10,000 rows at once by default.
PIECE = 4096
#: Parts of a number format that are shown as they are or only set colour and locale.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def unescape_text(s: str) -> str:
    """Undo the workbook escape ``_xHHHH_`` used for characters XML cannot carry."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), s)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """Concatenated text of an <si>/<is> element (plain or rich text runs)."""
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def date_styles(styles: bytes) -> set[int]:
    """Numbers of the cell styles that show a day or a year."""
    root = ET.fromstring(styles)
    own = {int(f.get("numFmtId")): _LITERAL.sub("", f.get("formatCode", "")).lower() for f in root.findall("m:numFmts/m:numFmt", NS)}
    dates = DATE_FORMATS | {number for number, code in own.items() if "d" in code or "y" in code}
    return {i for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)) if int(xf.get("numFmtId", 0)) in dates}


def date_text(when: datetime) -> str:
    return when.strftime("%Y-%m-%d %H:%M:%S").removesuffix(" 00:00:00")


def _elements(stream, tag: str) -> Iterator[ET.Element]:
    """Each ``tag`` element of an XML stream, forgotten once the next one is asked for."""
    events = ET.iterparse(stream, events=("start", "end"))
    parents = []
    for event, el in events:
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == f"{{{NS['m']}}}{tag}":
            yield el
            parents[-1].clear()


def _first_sheet(z: zipfile.ZipFile, workbook: ET.Element) -> str:
    rid = workbook.find("m:sheets/m:sheet", NS).get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", NS) if r.get("Id") == rid).lstrip("/")
    return target if target.startswith("xl/") else "xl/" + target


def decode_first_sheet(content: bytes | BinaryIO) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (None for empty cells), header first.

    The sheet is parsed row by row, so memory holds one row and the workbook's table of shared texts.
    Rows are at least as long as the header.
    """
    with zipfile.ZipFile(BytesIO(content) if isinstance(content, bytes) else content) as z:
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        settings = workbook.find("m:workbookPr", NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        day_zero = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        dates = date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in z.namelist() else set()
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as texts:
                shared = [_text(si) for si in _elements(texts, "si")]
        width = 0
        with z.open(_first_sheet(z, workbook)) as sheet:
            for row in _elements(sheet, "row"):
                cells: dict[int, str | None] = {}
                for i, c in enumerate(row.findall("m:c", NS)):
                    ref = c.get("r")
                    cells[_col_index(_REF.match(ref).group(1)) if ref else i] = _cell_text(c, shared, dates, day_zero)
                width = width or max(cells, default=-1) + 1
                yield [cells.get(i) for i in range(max(width, max(cells, default=-1) + 1))]


def _cell_text(c: ET.Element, shared: list[str], dates: set[int], day_zero: datetime) -> str | None:
    """Text of a cell; None if it is empty."""
    kind = c.get("t", "n")
    if kind == "inlineStr":
        text = c.find("m:is", NS)
        return None if text is None else unescape_text(_text(text))
    v = c.find("m:v", NS)
    if v is None:
        return None
    if kind == "s":
        return unescape_text(shared[int(v.text)])
    if kind == "str":
        return unescape_text(v.text or "")
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind == "d":
        return date_text(datetime.fromisoformat(v.text))
    if kind == "n" and v.text and int(c.get("s", 0)) in dates:
        return date_text(day_zero + timedelta(seconds=round(float(v.text) * 86400)))
    return v.text


def _convert(value: str | None, dtype: T.DataType):
    if value is None or isinstance(dtype, T.StringType):
        return value
    if not value:
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(float(value)) if ("." in value or "E" in value or "e" in value) else int(value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def workbook_pieces(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The workbooks' bytes in rows (path, piece) of at most PIECE bytes, in order and file by file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    starts = F.sequence(F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(PIECE))
    return files.select("path", "content", F.explode(starts).alias("start")).select("path", F.substring("content", F.col("start"), PIECE).alias("piece"))


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.xlsx") -> DataFrame:
    """All data rows of the workbooks in ``folder``, columns matched to ``schema`` by header name."""
    out_schema = T.StructType(list(schema.fields) + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("sheet_row", T.LongType(), False),
    ])
    fields = [(f.name, f.dataType) for f in schema.fields]
    arrow_schema = to_arrow_schema(out_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((path.as_py(), piece.as_buffer()) for batch in batches for path, piece in zip(batch["path"], batch["piece"]))
        for path, own in groupby(pieces, key=itemgetter(0)):
            with TemporaryFile() as workbook:
                for _, piece in own:
                    workbook.write(piece)
                rows = decode_first_sheet(workbook)
                header = [h or "" for h in next(rows, [])]
                pos = {name: header.index(name) for name, _ in fields if name in header}
                numbered = enumerate(rows, start=1)
                while part := list(islice(numbered, ROWS_AT_ONCE)):
                    yield pa.RecordBatch.from_pydict({
                        **{name: [_convert(r[pos[name]], dt) if name in pos else None for _, r in part] for name, dt in fields},
                        "source_file": [path] * len(part),
                        "sheet_row": [n for n, _ in part],
                    }, schema=arrow_schema)

    return workbook_pieces(spark, folder, pattern).mapInArrow(decode, out_schema)
