"""Plan workbooks on storage → the cell table ``(file, sheet, row, col, text, number)``.

Spark has no spreadsheet source, so each ``.xlsx`` file is read as one binary
row and parsed inside ``mapInArrow`` with ``zipfile`` and ``xml.etree``: the
workbook part names the sheets, the relationship part maps them to their XML
parts, and each cell's cached value is kept (formulas are not evaluated; shared
strings and inline strings become text, everything numeric becomes a number).
Files are parsed in parallel, one task per batch of files; a workbook is a
bounded unit, so no file is split.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_DDL = "file string, sheet string, row int, col int, text string, number double"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")

_ARROW_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("sheet", pa.string()),
        ("row", pa.int32()),
        ("col", pa.int32()),
        ("text", pa.string()),
        ("number", pa.float64()),
    ]
)


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number: A → 1, Z → 26, AA → 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def parse_workbook(name: str, content: bytes) -> Iterator[tuple]:
    """Yield (file, sheet, row, col, text, number) for every non-empty cell of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.iter(f"{_MAIN}si")]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.iter(f"{_MAIN}sheet"):
            part = target.get(sheet.get(f"{_DOC_REL}id"), "")
            part = part.lstrip("/") if part.startswith("/") else f"xl/{part}"
            if part not in names:
                continue
            for c in ET.fromstring(z.read(part)).iter(f"{_MAIN}c"):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                text = number = None
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = _text_of(c)
                elif kind in ("str", "e") and v is not None:
                    text = v.text
                elif v is not None and v.text is not None:
                    try:
                        number = float(v.text)
                    except ValueError:
                        text = v.text
                if text is None and number is None:
                    continue
                yield (name, sheet.get("name"), int(m.group(2)), column_number(m.group(1)), text, number)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.column("file").to_pylist()
        contents = batch.column("content").to_pylist()
        rows = [cell for f, c in zip(files, contents) for cell in parse_workbook(f, c)]
        cols = list(zip(*rows)) if rows else [[] for _ in _ARROW_SCHEMA]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), type=t.type) for c, t in zip(cols, _ARROW_SCHEMA)],
                                         schema=_ARROW_SCHEMA)


def scan_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cached cell values of every workbook in ``folder`` matching ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    )
    return files.mapInArrow(_parse_batches, CELL_DDL)
