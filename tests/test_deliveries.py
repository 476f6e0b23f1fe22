"""Curated tables built from exported files. All patients and values are made up."""

import os
import zipfile

from pyspark.sql import types as T

from cryoledger import jobs
from cryoledger.sources.sinks import read_table
from cryoledger.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(column, row, value):
    ref = f"{chr(65 + column)}{row}"
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def write_book(path, sheets):
    """A workbook with the given rows on each sheet."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as book:
        listed = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>' for i, name in enumerate(sheets, 1))
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{listed}</sheets></workbook>')
        parts = "".join(f'<Relationship Id="r{i}" Type="{REL}/worksheet" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">{parts}</Relationships>')
        for i, rows in enumerate(sheets.values(), 1):
            body = "".join(f'<row r="{r}">{"".join(_cell(c, r, v) for c, v in enumerate(row))}</row>' for r, row in enumerate(rows, 1))
            book.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def write_delivery(folder):
    for feed in "prbt":
        write_text(f"{folder}/identity/{feed}.csv", "MRN,PID,LastName,FirstName\n" + ("007,1,Lee,Ann\n,2,Poe,Bo\n" if feed == "r" else ""))
        write_text(f"{folder}/draws/{feed}.csv", "PID,VID,SpID,CollectionDate,ProcType\n" + ("1.0,V1,S1,1/5/2020,PBMCs\n1,V1,S2,,Serum\n" if feed == "b" else ""))
    for name in "pdvs":
        write_text(f"{folder}/extracts/{name}.csv", "pid,when\n1,2020-01-02\n2,\n")
        write_text(f"{folder}/dictionaries/{name}.csv", "Field,dtype\nwhen,str\npid,int64\nwhen,datetime64[ns]\nspare,bool\n")
    head = ["PID", "FirstName", "LastName", "InitialVisit", "CancerType", "ConsentToBiorepository", "Notes"]
    write_book(f"{folder}/tracker/crt.xlsx", {"North": [head, [1, "Ann", "Lee", 43831, 2, 1, "x"], [None] * 7], "South": [head, [3, "Cy", "Doe", None, 9, 0]]})
    head = ["PID", "SpecimenID", "Volume(mL)", "Position", "Comment:", None]
    write_book(f"{folder}/aliquots/a.xlsm", {f"Box {k}": [head, [1, f"S{k}", 0.5, k, "ok", "Not Available"], [None, "S9", None, 9]] for k in range(5)})


def test_refresh_from_delivered_files(spark, scratch):
    write_delivery(f"{scratch}/in")
    found = jobs.refresh_from_files(spark, f"{scratch}/in", f"{scratch}/tables").collect()
    filled = {(r.table_name, r.column_name): (r.row_count, r.filled_count) for r in found}
    assert (filled["identity", "mrn"], filled["identity", "db"], filled["draws", "visit_id"]) == ((2, 1), (2, 2), (1, 1))
    assert (filled["aliquots", "status"], filled["extract_d", "when"]) == ((5, 5), (2, 1))
    table = lambda name: read_table(spark, f"{scratch}/tables", name)
    assert table("extract_v").schema["when"].dataType == T.TimestampNTZType()
    rows = table("enrolment").select("pid", "mrn", "cancer_type", "consent_biobank", "clinic").collect()
    assert sorted(map(tuple, rows)) == [(1, "007", "Renal", "Yes", "North"), (3, None, "9", "No", "South")]
    assert {(r.box, r.last_name) for r in table("aliquots").collect()} == {(f"Box {k}", "Lee") for k in range(5)}
    assert sorted(jobs.refresh_from_files(spark, f"{scratch}/in", f"{scratch}/tables").collect()) == sorted(found)


def test_a_large_workbook_is_read_by_several_tasks(spark, scratch):
    write_book(f"{scratch}/in/odd [name] {{1}}.xlsx", {f"s{k}": [["pid"], [k]] for k in range(7)})
    write_book(f"{scratch}/in/other.xlsx", {"s7": [["pid"], [7]]})
    schema = T.StructType([T.StructField("pid", T.LongType()), T.StructField("sheet", T.StringType())])
    rows = read_workbooks(spark, f"{scratch}/in", schema, share_bytes=1)
    assert rows.rdd.getNumPartitions() >= 7
    assert sorted(map(tuple, rows.collect())) == [(k, f"s{k}") for k in range(8)]
    assert read_workbooks(spark, f"{scratch}/in", schema, sheets=["none"]).count() == 0
