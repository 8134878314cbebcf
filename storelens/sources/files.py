"""Bulk readers for file formats Spark has no reader for: spreadsheet workbooks and
embedded database files; plus folders of binary files.

Each file is one row of Spark's ``binaryFile`` source.  Such files cannot be split,
so every file is decoded whole inside one task (``mapInPandas``), and many files are
spread over many tasks.  The caller declares the output schema; cells arrive as text
and are typed by Spark casts, so a bad cell becomes NULL instead of failing the job.
"""

from __future__ import annotations

import re
import sqlite3
import zipfile
from io import BytesIO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text; blank cells are None.  Handles shared strings,
    inline strings and numbers (numbers keep their stored text)."""
    with zipfile.ZipFile(BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            col = _col_index(_CELL_REF.match(c.get("r")).group(1))
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = strings[int(value)]
            cells[col] = value if value != "" else None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _base_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType,
                   file_glob: str = "*.xlsx") -> DataFrame:
    """First sheet of every workbook in ``folder``: header row, then one output row per
    data row with ``file_name`` and ``record_no`` (from 1 per file), typed by ``schema``."""
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField("file_name", T.StringType()),
                                T.StructField("record_no", T.IntegerType())] +
                               [T.StructField(n, T.StringType()) for n in names])

    def decode(batches):
        for pdf in batches:
            for file_name, content in zip(pdf["file_name"], pdf["content"]):
                out = []
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [h for h in rows[0]]
                pos = {h: i for i, h in enumerate(header) if h is not None}
                for i, r in enumerate(rows[1:], start=1):
                    out.append([file_name, i] + [r[pos[n]] if n in pos and pos[n] < len(r) else None
                                                 for n in names])
                yield pd.DataFrame(out, columns=text_schema.names)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
             .select(_base_name(F.col("path")).alias("file_name"), "content"))
    text = files.mapInPandas(decode, text_schema)
    return text.select("file_name", "record_no",
                       *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_ROWS_AT_ONCE = 10_000    # rows of a database file that a task holds as Python objects


def _one_file_per_task(files: DataFrame) -> DataFrame:
    """Deal rows of the ``binaryFile`` source, which packs small files together, to a task each."""
    paths = [r.path for r in files.select("path").collect()]
    numbers = files.sparkSession.createDataFrame(list(zip(paths, range(len(paths)))), "path string, _task int")
    return files.join(F.broadcast(numbers), "path").repartitionById(max(1, len(paths)), F.col("_task")).drop("_task")


def read_sqlite_table(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                      file_glob: str = "*.db") -> DataFrame:
    """Rows of ``table`` from every embedded database file in ``folder``, with the file
    each came from.  Each file is opened in memory inside a task of its own, and its rows are
    passed on in parts; values are typed by ``schema`` (timestamps stored as ISO text)."""
    if not _IDENTIFIER.match(table):
        raise ValueError(f"not a table name: {table!r}")
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField("file_name", T.StringType())] +
                               [T.StructField(n, T.StringType()) for n in names])

    def decode(batches):
        for pdf in batches:
            for file_name, content in zip(pdf["file_name"], pdf["content"]):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(bytes(content))
                    cols = ", ".join(f'"{n}"' for n in names)
                    found = con.execute(f'SELECT {cols} FROM "{table}"')
                    while rows := found.fetchmany(_ROWS_AT_ONCE):
                        frame = pd.DataFrame(rows, columns=names, dtype=object)
                        frame = frame.map(lambda v: None if v is None else str(v))
                        frame.insert(0, "file_name", file_name)
                        yield frame
                finally:
                    con.close()

    files = _one_file_per_task(spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder))
    text = files.select(_base_name(F.col("path")).alias("file_name"), "content").mapInPandas(decode, text_schema)
    return text.select("file_name", *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_binary_files(spark: SparkSession, folder: str, file_glob: str = "*.png") -> DataFrame:
    """One row per matching file: id (the file name without extension, as a number),
    length in bytes and the content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    stem = F.regexp_extract(_base_name(F.col("path")), r"^(.*)\.[^.]+$", 1)
    return files.select(stem.try_cast("bigint").alias("id"), F.col("length").cast("bigint"), "content")
