"""Reading the flat export from UTF-8 CSV files with a header.

Columns bind by their header names, not by position, and are cast to the
declared export types.  Fields may hold commas, quotes (doubled inside a
quoted field) and line breaks; an empty field is null, ``NaN`` is NaN.
Nothing is trimmed or re-encoded, so padded, accented and mis-decoded
names come back byte for byte.  Files of one folder may order their columns
differently or lack some: each layout is read with its own header.  A value
that isn't of its column's type becomes null, which the row rules reject.

Large files are read in parts by many tasks.  A first pass over the lines
finds the files in which a quoted field goes on in the next line; there, the
lines of a record are put together again before they are parsed.  Only files
whose lines end in a lone carriage return are parsed whole, by one task each,
and have to fit in its memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from placestat.sources.tables import EXPORT_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
}

# A line, read from the start of a field, whose last field is quoted and not
# closed.  A quote inside a field that doesn't start with one is plain text.
OPEN_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
OPEN_LINE = rf'\A(?:(?:{OPEN_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{OPEN_QUOTED}\z'

# How the records of a file are found.
BY_LINE, ACROSS_LINES, WHOLE = "by line", "across lines", "whole"

# The part of a file that one task reads: the file's path and the part's first byte.
Part = tuple[str, int]


class Layout(NamedTuple):
    """Files with the same first line, whose records are found in the same way."""

    files: list[str]
    records: str
    line_end: str


def _leaves_open(line: Column) -> Column:
    return F.contains(line, F.lit('"')) & line.rlike(OPEN_LINE)


def find_layouts(spark: SparkSession, path: str) -> list[Layout]:
    """The files below ``path`` by layout, from one pass over their lines."""
    line, is_first = F.col("value"), F.col("_metadata.file_block_start") == 0
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.when(is_first, F.monotonically_increasing_id()).alias("place"),
        F.xxhash64(line).alias("line"),
        # 1: a carriage return at the end only, 2: one inside the line.
        F.when(F.instr(line, "\r") == 0, 0).when(F.instr(line, "\r") == F.length(line), 1).otherwise(2).alias("returns"),
        _leaves_open(line).alias("open"),
    )
    files = lines.groupBy("file").agg(
        F.min_by("line", "place").alias("header"),
        F.min_by("returns", "place").alias("header_returns"),
        F.max("returns").alias("returns"),
        F.max("open").alias("open"),
    )
    ends_in_both = F.col("header_returns") == 1
    # Where lines end in both characters, the reader would take a return alone as a line end, too.
    joined = F.col("open") | (ends_in_both & (F.col("returns") == 2))
    records = F.when(F.col("header_returns") == 2, WHOLE).when(joined, ACROSS_LINES).otherwise(BY_LINE)
    line_end = F.when(ends_in_both, "\r\n").otherwise("\n")
    layouts = files.groupBy("header", records.alias("records"), line_end.alias("line_end")).agg(F.collect_list("file").alias("files"))
    # Paths come back as URLs; the reader takes plain ones.
    return [Layout([unquote(file) for file in found.files], found.records, found.line_end) for found in layouts.collect()]


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The export with every column under its name and declared type.

    Columns missing from the files (such as the optional population-group
    pair) come back as nulls of their type.
    """
    layouts = find_layouts(spark, path)
    if not layouts:
        return _typed(spark.read.options(**CSV_OPTIONS).csv(path))
    return reduce(DataFrame.unionByName, (_typed(_read_layout(spark, layout)) for layout in layouts))


def _read_layout(spark: SparkSession, layout: Layout) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS)
    if layout.records == WHOLE:
        return reader.csv(layout.files)
    if layout.records == BY_LINE:
        # Without a line end of its own the reader takes any, "\r\n" too.
        return reader.csv(layout.files, multiLine=False, lineSep="\n" if layout.line_end == "\n" else None)
    schema = reader.csv(layout.files).schema
    return reader.csv(_joined_records(spark, layout), schema=schema, header=False, multiLine=False, lineSep="\n")


def _typed(raw: DataFrame) -> DataFrame:
    present = set(raw.columns)
    cols = []
    for field in EXPORT_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _joined_records(spark: SparkSession, layout: Layout) -> RDD[str]:
    """The records of the files without the headers, each with all its lines."""
    line = F.col("value")
    if layout.line_end == "\r\n":
        line = F.regexp_replace(line, r"\r\z", "")
    lines = spark.read.option("lineSep", "\n").text(layout.files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), line.alias("line")
    )
    # Both passes go over one RDD, as its parts stay the same.
    lines = lines.withColumns(
        {"opens": _leaves_open(F.col("line")), "stays_open": _leaves_open(F.concat(F.lit('"'), "line"))}
    ).rdd
    begun, cut = _open_records(lines.mapPartitions(_part_ends).collect())
    found = lines.mapPartitions(lambda part: _records(part, begun))
    records = found.filter(lambda record: record[0] is None).map(lambda record: record[1][1])
    if not cut:
        return records
    pieces = found.filter(lambda record: record[0] is not None).groupByKey()
    return records.union(pieces.map(lambda record: "\n".join(text for _, text in sorted(record[1]))))


def _part_ends(lines: Iterable[Row]) -> Iterator[tuple[Part, tuple[bool, bool, bool]]]:
    """For each part: whether a quoted field is open at its end if none was at
    its start, the same if one was, and whether that one is closed in the part."""
    ends: dict[Part, tuple[bool, bool, bool]] = {}
    for line in lines:
        outside, inside, closed = ends.get((line.file, line.start), (False, True, False))
        outside = line.stays_open if outside else line.opens
        inside = line.stays_open if inside else line.opens
        ends[line.file, line.start] = outside, inside, closed or not inside
    yield from ends.items()


def _open_records(ends: Iterable[tuple[Part, tuple[bool, bool, bool]]]) -> tuple[dict[Part, int | None], bool]:
    """For each part, where the part starts in which the record still open at
    its start began, if one is; and whether any part ends within a record."""
    begun: dict[Part, int | None] = {}
    cut = False
    for _, parts in groupby(sorted(ends), key=lambda end: end[0][0]):
        first = None
        for (file, start), (outside, inside, closed) in parts:
            begun[file, start] = first
            if first is None:
                first = start if outside else None
            elif closed:
                first = start if inside else None
            cut = cut or first is not None
    return begun, cut


def _records(lines: Iterable[Row], begun: dict[Part, int | None]) -> Iterator[tuple[Part | None, tuple[int, str]]]:
    """Each record as text, and the pieces of those that cross parts under the
    file and the part in which they began."""
    for (file, start), part in groupby(lines, key=lambda line: (line.file, line.start)):
        first = begun[file, start]
        is_open, is_header = first is not None, start == 0
        text: list[str] = []
        for line in part:
            text.append(line.line)
            is_open = line.stays_open if is_open else line.opens
            if is_open:
                continue
            record, text = "\n".join(text), []
            if first is not None:
                yield (file, first), (start, record)
                first = None
            elif is_header:
                is_header = not record.strip()
            else:
                yield None, (start, record)
        if text:
            yield (file, start if first is None else first), (start, "\n".join(text))
