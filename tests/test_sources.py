"""Round trips through the CSV, workbook, table and JDBC-option code paths."""

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import types as T
from cryoledger.sources.jdbc import jdbc_options
from cryoledger.sources.sinks import committed_versions, read_table, write_table
from cryoledger.sources.workbooks import read_workbooks


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _sheet(rows):
    body = "".join(f'<row r="{i}">{cells}</row>' for i, cells in rows)
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            f'spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')


def _book(path):
    """A hand-written two-sheet workbook: shared and inline strings, a date cell, a skipped
    cell, a blank header and an empty row. The values are made up."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Box A" sheetId="1" r:id="rId1"/><sheet name="Box B" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                   "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>pid</t></si><si><t>when</t></si>'
                   '<si><t>kind</t></si><si><r><t>Plas</t></r><r><t>ma </t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet([
            (1, '<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'),
            (2, '<c r="A2"><v>7</v></c><c r="B2" s="1"><v>43831</v></c><c r="C2" t="s"><v>3</v></c>'
                '<c r="D2" t="inlineStr"><is><t>Not Available</t></is></c>'),
            (3, ""),
            (4, '<c r="A4"><v>8</v></c><c r="D4" t="inlineStr"><is><t> Available</t></is></c>'),
        ]))
        z.writestr("xl/worksheets/sheet2.xml", _sheet([
            (1, '<c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c>'),
            (2, '<c r="A2"><v>9</v></c><c r="C2" t="str"><v>Serum</v></c>'),
        ]))


SCHEMA = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("when", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("box", T.StringType()),
])


def test_workbook_reads_every_sheet(spark, scratch):
    _book(os.path.join(scratch, "inventory.xlsx"))
    rows = sorted(tuple(r) for r in read_workbooks(spark, scratch, SCHEMA, sheet_column="box").collect())
    assert rows == [
        (7, dt.datetime(2020, 1, 1), "Plasma ", "Not Available", "Box A"),
        (8, None, None, " Available", "Box A"),
        (9, None, "Serum", None, "Box B"),
    ]


def test_workbook_reads_only_listed_sheets(spark, scratch):
    _book(os.path.join(scratch, "inventory.xlsx"))
    rows = read_workbooks(spark, scratch, SCHEMA, sheets=["Box B"], sheet_column="box").collect()
    assert [(r.pid, r.box) for r in rows] == [(9, "Box B")]


def test_versioned_table_reads_the_latest_commit(spark, scratch):
    root = f"file://{scratch}"
    write_table(spark.createDataFrame([(1,)], "x long"), root, "t")
    write_table(spark.createDataFrame([(2,), (3,)], "x long"), root, "t")
    assert len(committed_versions(spark, f"{root}/t")) == 2
    assert sorted(r.x for r in read_table(spark, root, "t").collect()) == [2, 3]
    os.makedirs(os.path.join(scratch, "t", "v=99999999999999999999-unfinished"))
    assert sorted(r.x for r in read_table(spark, root, "t").collect()) == [2, 3]


def test_jdbc_options():
    plain = jdbc_options("jdbc:x://host/db", "select 1 as a")
    assert plain["query"] == "select 1 as a" and "dbtable" not in plain
    split = jdbc_options("jdbc:x://host/db", "select id from t", partition_column="id",
                         lower_bound=0, upper_bound=100, num_partitions=4)
    assert split["dbtable"] == "(select id from t) q" and split["numPartitions"] == "4"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://host/db", "q", partition_column="id")
