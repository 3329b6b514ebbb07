"""Contact workbooks (.xlsx): the first sheet of each file as raw contact rows.

Workbooks arrive through Spark's ``binaryFile`` source and are decoded on the
executors with ``mapInPandas``; an .xlsx file is a zip archive that cannot be
split, so files are the unit of parallelism. Decoding uses only the standard
library (zipfile and ElementTree): shared strings, inline strings, numbers and
booleans, and sparse rows and cells. The first row is the header; empty cells are
NULL; every cell is read as text. Columns absent from a sheet are NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from dispatchlens import schemas

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

REQUIRED_COLUMNS = ["company_name", "hr_email"]
SHEET_COLUMNS = [f.split()[0] for f in schemas.RAW_CONTACTS.split(", ")][2:]


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_REL_NS}}}id") if first is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in zf.namelist():
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("r:Relationship", _PKG_REL_NS):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return "xl/worksheets/sheet1.xml"


def _number_text(raw: str) -> str:
    """Numbers as a sheet shows them: integral values without '.0'."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    return str(int(value)) if value.is_integer() and abs(value) < 2**53 else raw


def decode_workbook(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(sheet row number, cell texts) of every non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows = []
    for r_el in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        row_no = int(r_el.get("r")) if r_el.get("r") else len(rows) + 1
        for pos, c in enumerate(r_el.findall("m:c", _NS)):
            ref = _CELL_REF.match(c.get("r") or "")
            col = _column_index(ref.group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "True" if v.text == "1" else "False"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = _number_text(v.text)
            cells[col] = value
        if cells:
            width = max(cells) + 1
            rows.append((row_no, [cells.get(i) for i in range(width)]))
    return rows


def _sheet_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = {c: [] for c in ["src_file", "src_row", *SHEET_COLUMNS]}
            rows = decode_workbook(bytes(content))
            if not rows:
                continue
            header = [(h or "").strip() for h in rows[0][1]]
            index = {name: i for i, name in enumerate(header) if name}
            missing = [c for c in REQUIRED_COLUMNS if c not in index]
            if missing:
                raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
            for row_no, values in rows[1:]:
                out["src_file"].append(path)
                out["src_row"].append(row_no)
                for col in SHEET_COLUMNS:
                    i = index.get(col)
                    cell = values[i] if i is not None and i < len(values) else None
                    out[col].append(None if cell == "" else cell)
            yield pd.DataFrame(out)


def read_contact_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Raw contact rows of every workbook under ``path`` matching ``glob``.

    A sheet whose header lacks company_name or hr_email fails the read with an error
    that names the file and the column. An empty sheet has no rows.
    """
    # Ship this module's decoding functions with the task, so executors need not have
    # the package installed; they only use the standard library and pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # binaryFile never splits a file and packs whole files into partitions of at most
    # spark.sql.files.maxPartitionBytes, which bounds the bytes a task decodes at once.
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    rows = files.mapInPandas(_sheet_rows, schemas.RAW_CONTACTS)
    return rows
