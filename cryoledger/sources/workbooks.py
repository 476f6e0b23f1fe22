"""Spreadsheet workbooks (``.xlsx``/``.xlsm``) read as rows, one sheet per table partition.

PySpark has no Excel reader, so the job lists workbook files with the ``binaryFile`` source
and parses them inside executor tasks (``mapInArrow``): cell values are read from the workbook's
XML with the standard library. A first pass lists the sheets and their sizes. A large workbook is
then read by several tasks, each of which unpacks only its own share of the sheets.

Supported: shared and inline strings, numbers, booleans, formula results, skipped cells, blank
headers, and dates stored as serial numbers under a date number format. Not supported:
formulas' recomputation, merged cells and styling.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, reduce
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_MAIN = "{%s}" % _NS["m"]
# Built-in number formats that show dates or times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48)) | set(range(27, 37)) | set(range(50, 59))
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# A cell as most programs write it, after its start: where it is, its style, its kind and a value without escapes.
_CELL_START = '<c r="'
_PLAIN_CELL = r'^(?P<column>[A-Z]+)[0-9]+"(?: s="(?P<style>[0-9]+)")?(?: t="(?P<kind>n|s|b|str|e)")?(?:/>|><v>(?P<text>[^<&\r]*)</v></c>)'
_PLAIN_BYTES = 8 << 20  # larger sheets are not unpacked as a whole

_ARROW = {
    T.StringType: pa.string(),
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.DoubleType: pa.float64(),
    T.BooleanType: pa.bool_(),
    T.TimestampNTZType: pa.timestamp("us"),
    T.DateType: pa.date32(),
}


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    text = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return text != "general" and any(ch in text for ch in "dmyhs")


def _text(node) -> str:
    """The text of a string item, with escapes such as ``_x000D_`` decoded."""
    raw = "".join(t.text or "" for t in node.iter(_MAIN + "t"))
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), raw)


def _epoch(book: zipfile.ZipFile) -> dt.datetime:
    """Day zero of the workbook's dates; workbooks can count from 1904."""
    properties = ET.fromstring(book.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    late = properties is not None and properties.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if late else _EXCEL_EPOCH


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text(si) for si in root.findall("m:si", _NS)]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find("m:numFmts", _NS)
    if fmts is not None:
        for f in fmts.findall("m:numFmt", _NS):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    styles = set()
    xfs = root.find("m:cellXfs", _NS)
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                styles.add(i)
    return styles


def _sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    parts = []
    for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[sheet.get("{%s}id" % _NS["r"])]
        target = target.lstrip("/")
        if not target.startswith("xl/"):
            target = "xl/" + target
        parts.append((sheet.get("name"), target))
    return parts


def _value(kind: str, text: str | None, style: str, strings: list[str], date_styles: set[int], epoch: dt.datetime):
    """A cell's text as str, float, bool or datetime (or None when empty)."""
    if text is None or text == "":
        return None
    if kind == "s":
        return strings[int(text)]
    if kind in ("str", "e"):
        return text
    if kind == "b":
        return text == "1"
    number = float(text)
    if style and int(style) in date_styles:
        return epoch + dt.timedelta(microseconds=round(number * 86_400_000_000))
    return number


def _cell_value(cell, strings: list[str], date_styles: set[int], epoch: dt.datetime = _EXCEL_EPOCH):
    """The value of a cell's XML element."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return _text(node) if node is not None else None
    v = cell.find("m:v", _NS)
    return _value(kind, None if v is None else v.text, cell.get("s", "0"), strings, date_styles, epoch)


def _plain_text(book: zipfile.ZipFile, part: str) -> str | None:
    """The XML of a sheet's rows, if it is small and has no comments or the like."""
    if book.getinfo(part).file_size > _PLAIN_BYTES:
        return None
    data = book.read(part)
    start, end = data.find(b"<sheetData>"), data.rfind(b"</sheetData>")
    if start < 0 or end < 0 or b"<!" in data or b"encoding" in data[:100] and b"utf-8" not in data[:100].lower():
        return None
    text = data[start + len(b"<sheetData>") : end].decode()
    return text if text.count("<c") == text.count(_CELL_START) else None


def _typed(written: np.ndarray, text: pa.Array, shared: pa.Array, dated: np.ndarray, kind: T.DataType, epoch: dt.datetime) -> pa.Array:
    """Filled cells of one column as values of its type, each as ``_value`` and ``_convert`` would give it."""
    number = (written == "") | (written == "n")
    if isinstance(kind, T.StringType) and (written == "s").all():
        return shared.take(text.cast(pa.int64()))
    if isinstance(kind, (T.LongType, T.IntegerType, T.DoubleType)) and (number & ~dated).all():
        return text.cast(pa.float64()).cast(_ARROW[type(kind)])
    if isinstance(kind, T.TimestampNTZType) and number.all():
        micros = np.rint(text.cast(pa.float64()).to_numpy() * 86_400_000_000).astype(np.int64)
        return pa.array(micros + (epoch - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)).cast(pa.timestamp("us"))
    strings, dates = shared.to_pylist() if (written == "s").any() else [], {1}
    values = zip(written.tolist(), text.to_pylist(), dated.tolist(), strict=True)
    return pa.array([_convert(_value(k, t, str(int(d)), strings, dates, epoch), kind, epoch) for k, t, d in values], _ARROW[type(kind)])


def _plain_rows(
    texts: dict[str, str], schema: T.StructType, sheet_column: str, named: Callable[[dict[int, object]], Callable[[int], str]],
    shared: pa.Array, date_styles: set[int], epoch: dt.datetime,
) -> pa.RecordBatch | None:
    """The rows of several sheets, made column by column; None if some cell is written in another way.

    ``texts`` holds the XML of each sheet's rows. Sheets are often small, so they are taken together.
    """
    pieces = pc.split_pattern(pa.array(list(texts.values()), pa.string()), _CELL_START)
    sheet = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy())
    pieces = pc.list_flatten(pieces)
    # What stands before a sheet's first cell is no cell, but may end a row.
    ends = pc.match_substring(pieces, "</row>").to_numpy(zero_copy_only=False)
    is_cell = np.append(False, sheet[1:] == sheet[:-1])
    row = (np.cumsum(ends | ~is_cell) - ends)[is_cell]
    cells, sheet = pc.extract_regex(pieces.filter(pa.array(is_cell)), _PLAIN_CELL), sheet[is_cell]
    if cells.null_count:
        return None
    column, style, kind, text = (cells.field(c) for c in ("column", "style", "kind", "text"))
    kind = kind.to_numpy(zero_copy_only=False)
    filled = pc.not_equal(text, "").to_numpy(zero_copy_only=False).copy()
    at = np.flatnonzero((kind == "s") & filled)
    filled[at] = pc.not_equal(shared.take(text.take(pa.array(at)).cast(pa.int64())), "").to_numpy(zero_copy_only=False)

    at = pa.array(np.flatnonzero(filled))
    kind, sheet, text = kind[filled], sheet[filled], text.take(at)
    _, first, place = np.unique(row[filled], return_index=True, return_inverse=True)
    letters = column.take(at).dictionary_encode()
    index = np.array([_column_index(c) for c in letters.dictionary.to_pylist()], np.int64)[letters.indices.to_numpy()]
    dated = np.isin(style.take(at).to_numpy(zero_copy_only=False), [str(s) for s in date_styles])
    sheet_of = sheet[first]
    is_header = np.append(True, sheet_of[1:] != sheet_of[:-1])[: len(sheet_of)]
    heads: dict[int, dict[int, object]] = {}
    for i in np.flatnonzero(is_header[place]).tolist():
        value = text[i].as_py()
        value = shared[int(value)].as_py() if kind[i] == "s" else _value(kind[i], value, str(int(dated[i])), [], {1}, epoch)
        heads.setdefault(int(sheet[i]), {})[int(index[i])] = value

    width = int(index.max(initial=0)) + 1
    known = {f.name: i for i, f in enumerate(schema.fields) if f.name != sheet_column}
    fields = np.full((len(texts), width), -1)
    for n, head in heads.items():
        name_of = named(head)
        fields[n] = [known.get(name_of(i), -1) for i in range(width)]
    field_of = np.where(is_header[place], -1, fields[sheet, index])
    target = np.cumsum(~is_header) - 1  # a row's place in the result
    n_rows, columns = int((~is_header).sum()), []
    for i, field in enumerate(schema.fields):
        if field.name == sheet_column:
            columns.append(pa.array(list(texts), pa.string()).take(pa.array(sheet_of[~is_header])))
            continue
        own = np.flatnonzero(field_of == i)
        source = np.full(n_rows, -1)
        source[target[place[own]]] = np.arange(len(own))
        values = _typed(kind[own], text.take(pa.array(own)), shared, dated[own], field.dataType, epoch)
        columns.append(values.take(pa.array(source, mask=source < 0)))
    return pa.RecordBatch.from_arrays(columns, schema=_arrow_schema(schema))


def _sheet_rows(book: zipfile.ZipFile, part: str, strings: list[str], date_styles: set[int], epoch: dt.datetime) -> Iterator[dict]:
    """The filled cells of each row of a sheet, by column number."""
    with book.open(part) as stream:
        for _, row in ET.iterparse(stream):
            if row.tag != _MAIN + "row":
                continue
            cells = {}
            for position, cell in enumerate(row.findall("m:c", _NS)):
                ref = cell.get("r")
                index = _column_index(_CELL_REF.match(ref).group(1)) if ref else position
                value = _cell_value(cell, strings, date_styles, epoch)
                if value is not None and value != "":
                    cells[index] = value
            row.clear()
            yield cells


def _convert(value, spark_type: T.DataType, epoch: dt.datetime = _EXCEL_EPOCH):
    if value is None:
        return None
    if isinstance(spark_type, T.StringType):
        if isinstance(value, str):
            return value
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        if isinstance(value, dt.datetime):
            return value.isoformat(sep=" ")
        if isinstance(value, bool):
            return "TRUE" if value else "FALSE"
        return value
    if isinstance(spark_type, (T.LongType, T.IntegerType)):
        number = float(value)
        if not number.is_integer():
            raise ValueError(f"not a whole number: {value!r}")
        return int(number)
    if isinstance(spark_type, T.DoubleType):
        return float(value)
    if isinstance(spark_type, T.BooleanType):
        return bool(value) if not isinstance(value, str) else value.strip().lower() in ("true", "1")
    if isinstance(spark_type, T.TimestampNTZType):
        if isinstance(value, dt.datetime):
            return value
        if isinstance(value, float):
            return epoch + dt.timedelta(microseconds=round(value * 86_400_000_000))
        return dt.datetime.fromisoformat(value)
    if isinstance(spark_type, T.DateType):
        return _convert(value, T.TimestampNTZType(), epoch).date()
    raise TypeError(f"unsupported column type {spark_type}")


def _shares(book: zipfile.ZipFile, sheets: Sequence[str] | None, share_bytes: int) -> list[tuple[int, str, str]]:
    """``(share, sheet name, part path)``: the chosen sheets in order, a new share once one is full."""
    out, share, size = [], 0, 0
    for name, part in _sheet_parts(book):
        if sheets is None or name in sheets:
            own = book.getinfo(part).file_size
            if size and size + own > share_bytes:
                share, size = share + 1, 0
            size += own
            out.append((share, name, part))
    return out


def workbook_batches(
    content: bytes,
    schema: T.StructType,
    sheet_column: str,
    blank_header: str,
    sheets: Sequence[str] | None = None,
    headers: Mapping[str, str] | None = None,
    share: int = 0,
    share_bytes: int = 1 << 62,
    batch_rows: int = 8192,
) -> Iterator[pa.RecordBatch]:
    """Rows of the chosen sheets of one workbook, with the columns of ``schema``.

    The first non-empty row of a sheet is its header; ``headers`` maps its texts to column names where
    they differ. A blank header cell, or a column past the last header cell, is named
    ``blank_header``. Rows whose cells are all empty give nothing.
    """
    headers = headers or {}
    declared = {f.name: f.dataType for f in schema.fields if f.name != sheet_column}

    def named(cells: dict[int, object]) -> Callable[[int], str]:
        texts = [str(cells[i]) if i in cells else blank_header for i in range(max(cells, default=-1) + 1)]
        return lambda index: headers.get(texts[index], texts[index]) if index < len(texts) else blank_header

    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        shared = pa.array(strings, pa.string())
        date_styles = _date_styles(book)
        epoch = _epoch(book)
        chosen = [(name, part) for own, name, part in _shares(book, sheets, share_bytes) if own == share]
        while chosen:
            texts, size = {}, 0
            for name, part in chosen:
                size += book.getinfo(part).file_size
                text = _plain_text(book, part) if not texts or size <= _PLAIN_BYTES else None
                if text is None:
                    break
                texts[name] = text
            found = _plain_rows(texts, schema, sheet_column, named, shared, date_styles, epoch) if texts else None
            if found is not None:
                yield found
                chosen = chosen[len(texts) :]
                continue
            for name, part in chosen[: max(len(texts), 1)]:
                name_of, rows = None, []
                for cells in filter(None, _sheet_rows(book, part, strings, date_styles, epoch)):
                    if name_of is None:
                        name_of = named(cells)
                        continue
                    values = {name_of(index): value for index, value in cells.items()}
                    rows.append({sheet_column: name} | {c: _convert(v, declared[c], epoch) for c, v in values.items() if c in declared})
                    if len(rows) >= batch_rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(schema))
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema(schema))
            chosen = chosen[max(len(texts), 1) :]


def parse_workbook(content: bytes, schema: T.StructType, sheet_column: str, blank_header: str, **options) -> Iterator[dict]:
    """The filled cells of each row of ``workbook_batches``, by column name."""
    for batch in workbook_batches(content, schema, sheet_column, blank_header, **options):
        for row in batch.to_pylist():
            yield {name: value for name, value in row.items() if value is not None}


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW[type(f.dataType)]) for f in schema.fields])


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sheets: Sequence[str] | None = None,
    sheet_column: str = "sheet",
    blank_header: str = "status",
    pattern: str = "*.xls[xm]",
    headers: Mapping[str, str] | None = None,
    batch_rows: int = 8192,
    share_bytes: int = 32 << 20,
) -> DataFrame:
    """Rows of every workbook under ``path`` (recursively), typed by ``schema``.

    ``schema`` names the columns to keep, with their Spark types, plus ``sheet_column`` (string), which
    receives the sheet name. ``headers`` maps header texts to these names where they differ. ``sheets``
    limits the read to the listed sheet names; by default every sheet is read. Other columns are
    skipped. One task reads about ``share_bytes`` of unpacked sheets of a workbook, or one larger sheet.
    """
    if sheet_column not in schema.fieldNames():
        raise ValueError(f"schema must include the sheet column {sheet_column!r}")
    names = schema.fieldNames()
    sheet_list = list(sheets) if sheets is not None else None

    def count_shares(batches):
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                with zipfile.ZipFile(io.BytesIO(content)) as book:
                    found = _shares(book, sheet_list, share_bytes)
                yield pa.RecordBatch.from_pydict({"path": [file], "shares": [found[-1][0] + 1 if found else 0]})

    def parse(batches):
        for batch in batches:
            for share, content in zip(batch.column("share").to_pylist(), batch.column("content").to_pylist(), strict=True):
                yield from workbook_batches(content, schema, sheet_column, blank_header, sheet_list, headers, share, share_bytes, batch_rows)

    reader = spark.read.format("binaryFile")
    found = reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path).select("path", "content")
    # Every workbook's first share is read from the folder; only the few with more are named one by one.
    large = found.mapInArrow(count_shares, "path string, shares long").where("shares > 1").collect()
    as_glob = lambda file: re.sub(r"([\[\]{}*?\\])", r"\\\1", file)
    parts = [found.select(F.lit(0).alias("share"), "content")]
    for share in range(1, max((r.shares for r in large), default=1)):
        files = [as_glob(r.path) for r in large if r.shares > share]
        parts.append(spark.read.format("binaryFile").load(files).select(F.lit(share).alias("share"), "content"))
    return reduce(DataFrame.union, parts).mapInArrow(parse, schema).select(*names)
