"""Workbook decoding on a small sheet built here from made-up contacts."""

from __future__ import annotations

import os
import uuid
import zipfile

from dispatchlens.operators import contacts
from dispatchlens.session import shared_folder
from dispatchlens.sources.workbooks import read_contact_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _write_xlsx(path: str, shared: list[str], rows_xml: str) -> None:
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                       f'<sheet name="Contacts" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                                                  f'Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')


def test_first_sheet_rows_with_sparse_cells(spark):
    folder = f"{shared_folder(spark)}/tests/xlsx-{uuid.uuid4().hex[:8]}"
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    shared = ["company_name", "hr_email", "founded_year", "Acme Ltd", " HR@Example.com\t", "location"]
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>5</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>1999</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>Beta &amp; Co</t></is></c><c r="B4" t="inlineStr"><is><t>b@example.com'
        '</t></is></c><c r="C4"><v>1999.5</v></c><c r="D4" t="inlineStr"><is><t>Pune</t></is></c></row>'
        '<row r="5"><c r="B5" t="inlineStr"><is><t>nobody@example.com</t></is></c></row>'
    )
    _write_xlsx(os.path.join(local, "contacts.xlsx"), shared, rows)
    raw = read_contact_workbooks(spark, folder)
    got = sorted((r.src_row, r.company_name, r.hr_email, r.founded_year, r.location) for r in raw.collect())
    assert got == [(2, "Acme Ltd", " HR@Example.com\t", "1999", None), (4, "Beta & Co", "b@example.com", "1999.5", "Pune"),
                   (5, None, "nobody@example.com", None, None)]
    loaded = {r.company_name: r for r in contacts.load_contacts(raw).collect()}
    assert loaded["Acme Ltd"].hr_email == "hr@example.com" and loaded["Beta & Co"].founded_year == 1999
    assert set(loaded) == {"Acme Ltd", "Beta & Co"}


def test_contacts_load_straight_from_workbooks(spark):
    from dispatchlens import jobs

    folder = f"{shared_folder(spark)}/tests/xlsx-{uuid.uuid4().hex[:8]}"
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    rows = ('<row r="1"><c r="A1" t="inlineStr"><is><t>company_name</t></is></c>'
            '<c r="B1" t="inlineStr"><is><t>hr_email</t></is></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t>Gamma</t></is></c>'
            '<c r="B2" t="inlineStr"><is><t> G@Example.org</t></is></c></row>')
    _write_xlsx(os.path.join(local, "one.xlsx"), [], rows)
    loaded = jobs.load_contact_workbooks(spark, folder)
    assert [(r.id, r.company_name, r.hr_email) for r in loaded.collect()] == [(1, "Gamma", "g@example.org")]


def test_several_workbooks_with_other_column_orders(spark):
    folder = f"{shared_folder(spark)}/tests/xlsx-{uuid.uuid4().hex[:8]}"
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)

    def cell(ref, text):
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'

    _write_xlsx(os.path.join(local, "a.xlsx"), [],
                '<row r="1">' + cell("A1", "hr_email") + cell("B1", "notes") + cell("C1", "company_name") + '</row>'
                '<row r="2">' + cell("A2", "x@example.com") + cell("B2", "ignored") + cell("C2", "Xeno") + '</row>')
    _write_xlsx(os.path.join(local, "b.xlsx"), [],
                '<row r="1">' + cell("A1", "company_name") + cell("B1", "hr_email") + cell("C1", "position") + '</row>'
                '<row r="2">' + cell("A2", "Yotta") + cell("B2", "y@example.com") + cell("C2", "Analyst") + '</row>')
    raw = read_contact_workbooks(spark, folder)
    got = sorted((os.path.basename(r.src_file), r.src_row, r.company_name, r.hr_email, r.position) for r in raw.collect())
    assert got == [("a.xlsx", 2, "Xeno", "x@example.com", None), ("b.xlsx", 2, "Yotta", "y@example.com", "Analyst")]
