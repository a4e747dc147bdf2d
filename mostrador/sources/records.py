"""Records of delimited files whose quoted fields hold line breaks, read in parallel.

Spark cuts a text file at line ends, and such an end may lie inside a quoted field.  A
first pass finds out for each part of the file whether it begins inside one; the second
joins the lines of each record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import SparkSession

HADOOP_TEXT = (
    "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
    "org.apache.hadoop.io.LongWritable",
    "org.apache.hadoop.io.Text",
)


def open_field(sep: str) -> re.Pattern:
    """Matches a line that ends inside a quoted field.

    Quotes count only where a field begins with one; text after the closing quote belongs
    to the field.
    """
    s = re.escape(sep)
    field = rf'"(?:[^"]|"")*+"(?:(?!{s}).)*+|(?!"|{s}).(?:(?!{s}).)*+'
    return re.compile(rf'(?:(?:{field})?+{s})*+"(?:[^"]|"")*+\Z', re.DOTALL)


def whole_records(spark: SparkSession, path: str, sep: str = ",") -> RDD[str] | None:
    """Each record of the file or folder of files as one string, headers left out.

    None if a file ends inside a quoted field, since its last record has no end to look for,
    or if its lines end in a carriage return alone.
    """
    # Only \n ends a line here, so that fields keep their \r.
    lines = spark.sparkContext.newAPIHadoopFile(path, *HADOOP_TEXT, conf={"textinputformat.record.delimiter": "\n"})
    pattern = open_field(sep)

    # Defined here, so that tasks get it without this package being installed where they run.
    def ends_open(line: str, begins_open: bool) -> bool:
        """Whether a quoted field goes on after ``line``, given whether one goes on into it."""
        if '"' not in line:
            return begins_open
        return pattern.match('"_' + line if begins_open else line) is not None

    def outcomes(part: Iterable[tuple[int, str]]) -> Iterator[tuple[bool, bool, bool, bool]]:
        starts_file, bare_returns, outside, inside = False, False, False, True
        for position, line in part:
            if position == 0:
                starts_file, bare_returns = True, "\r" in line[:-1]
            outside, inside = ends_open(line, outside), ends_open(line, inside)
        yield starts_file, bare_returns, outside, inside

    begins_open, is_open = [], False
    for starts_file, bare_returns, outside, inside in lines.mapPartitions(outcomes).collect():
        if bare_returns or (starts_file and is_open):
            return None
        begins_open.append(is_open)
        is_open = inside if is_open else outside
    if is_open:
        return None

    def first_lines(part: Iterable[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
        taken, is_open = [], True
        for _, line in part:
            taken.append(line)
            is_open = ends_open(line, is_open)
            if not is_open:
                break
        yield taken, is_open

    # What is left of one record where a part begins: a few lines for each part.
    cut = [i for i, is_open in enumerate(begins_open) if is_open]
    begun = dict(zip(cut, spark.sparkContext.runJob(lines, first_lines, cut))) if cut else {}
    rest: dict[int, list[str]] = {}
    for i in reversed(cut):
        taken, goes_on = begun[i]
        rest[i - 1] = taken + (rest[i] if goes_on else [])

    def records(i: int, part: Iterable[tuple[int, str]]) -> Iterator[str]:
        # The part before gives the record that it began; a file's first record is its header,
        # which blank lines may precede.
        is_open = skipped = begins_open[i]
        record: list[str] = []
        for position, line in part:
            skipped = skipped or position == 0
            record.append(line)
            is_open = ends_open(line, is_open)
            if not is_open:
                if not skipped:
                    yield "\n".join(record).removesuffix("\r")
                record, skipped = [], skipped and not "".join(record).strip()
        if record and not skipped:
            yield "\n".join(record + rest[i]).removesuffix("\r")

    return lines.mapPartitionsWithIndex(records)
