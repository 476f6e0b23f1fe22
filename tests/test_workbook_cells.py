"""Workbook cells in less common forms. The workbook is made up for the test."""

import datetime as dt
import io
import zipfile

from pyspark.sql import types as T

from cryoledger.sources import workbooks
from cryoledger.sources.workbooks import parse_workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book(properties: str) -> bytes:
    """One sheet with a day number and a text that holds an escaped carriage return."""
    text = lambda ref, value: f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    rows = f'<row r="1">{text("A1", "day")}{text("B1", "note")}</row><row r="2"><c r="A2"><v>42369.5</v></c>{text("B2", "a_x000D_b")}</row>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        sheets = '<sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets>'
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{OFFICE}">{properties}{sheets}</workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_dates_count_from_the_workbooks_epoch_and_escapes_are_decoded():
    schema = T.StructType().add("day", T.TimestampNTZType()).add("note", "string").add("sheet", "string")
    read = lambda properties: list(parse_workbook(_book(properties), schema, "sheet", "status"))
    assert read('<workbookPr date1904="1"/>') == [{"sheet": "s", "day": dt.datetime(2020, 1, 1, 12), "note": "a\rb"}]
    assert read("")[0]["day"] == dt.datetime(2015, 12, 31, 12)


def test_plain_sheets_are_read_without_building_elements(monkeypatch):
    """A comment makes the XML parser take over, which must find the same rows."""
    cells = '<c r="A1" t="str"><v>day</v></c><c r="B1" t="str"><v>n</v></c></row><row r="2"><c r="A2"><v>42369.5</v></c><c r="B2"><v>7</v></c><c r="C2" s="0"/>'
    plain = zipfile.ZipFile(io.BytesIO(_book("")))
    parts = {name: plain.read(name).decode() for name in plain.namelist()}
    schema = T.StructType().add("day", T.TimestampNTZType()).add("n", "long").add("sheet", "string")

    def book(note: str) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as made:
            for name, text in parts.items():
                sheet = f'<worksheet {MAIN}><sheetData><row r="1">{cells}</row>{note}</sheetData></worksheet>'
                made.writestr(name, sheet if "sheet1" in name else text)
        return out.getvalue()

    expected = [{"sheet": "s", "day": dt.datetime(2015, 12, 31, 12), "n": 7}]
    assert list(parse_workbook(book("<!-- made up -->"), schema, "sheet", "status")) == expected
    monkeypatch.setattr(workbooks.ET, "iterparse", None)
    assert list(parse_workbook(book(""), schema, "sheet", "status")) == expected


def test_small_sheets_are_taken_together(monkeypatch):
    """Made-up sheets: one without cells, and two whose headers stand in other columns and whose cells leave gaps."""
    cell = lambda ref, value, kind="str": f'<c r="{ref}" t="{kind}"><v>{value}</v></c>'
    sheets = {
        "a": f'<row r="1">{cell("A1", "n")}{cell("B1", "note")}</row><row r="2">{cell("B2", "x")}</row><row r="3"></row><row r="4">{cell("A4", 7, "n")}{cell("C4", "late")}</row>',
        "b": "",
        "c": f'<row r="1"/><row r="2">{cell("A2", "note")}{cell("B2", "n")}</row><row r="3">{cell("A3", 1.5, "n")}{cell("B3", 8, "n")}</row>',
    }
    schema = T.StructType().add("n", "long").add("note", "string").add("status", "string").add("sheet", "string")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        listed = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>' for i, name in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/{name}.xml"/>' for i, name in enumerate(sheets))
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">{links}</Relationships>')
        for name, rows in sheets.items():
            book.writestr(f"xl/worksheets/{name}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    expected = [{"sheet": "a", "note": "x"}, {"sheet": "a", "n": 7, "status": "late"}, {"sheet": "c", "note": "1.5", "n": 8}]
    assert len(list(workbooks.workbook_batches(out.getvalue(), schema, "sheet", "status"))) == 1
    assert list(parse_workbook(out.getvalue(), schema, "sheet", "status")) == expected
    monkeypatch.setattr(workbooks, "_PLAIN_BYTES", -1)
    assert list(parse_workbook(out.getvalue(), schema, "sheet", "status")) == expected
