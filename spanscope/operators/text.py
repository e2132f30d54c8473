"""Text-file jobs: line lengths, total length, and people records from JSON or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.functions.json import is_single_json_value, parse_objects
from spanscope.sources.text import CSV_LINE_BREAK, PEOPLE_JSON, split_lines, utf16_length


def with_lengths(lines: DataFrame) -> DataFrame:
    """path, line_no and the length of each line in UTF-16 code units."""
    return lines.select("path", "line_no", utf16_length("line").alias("length"))


def line_lengths(files: DataFrame) -> DataFrame:
    """One row per line: path, line_no and its length in UTF-16 code units."""
    return with_lengths(split_lines(files))


def total_length(files: DataFrame) -> DataFrame:
    """Sum of the UTF-16 lengths of all lines of all files (64-bit), 0 without lines.

    Line terminators are the only characters not in a line, so the total is each
    file's length with CR and LF removed; no per-line rows are produced.
    """
    per_file = utf16_length(F.regexp_replace(F.col("content"), r"[\r\n]", ""))
    return files.agg(F.coalesce(F.sum(per_file), F.lit(0)).cast("bigint").alias("total_length"))


def people_from_json(files: DataFrame) -> DataFrame:
    """One row per element of each file's JSON array: path, position, name, age.

    A file whose content is not a JSON array of objects gives no rows.
    """
    parsed = F.when(
        is_single_json_value(F.col("content")) & F.col("content").rlike(r"^\s*\["),
        parse_objects(F.col("content"), PEOPLE_JSON),
    )
    return (
        files.select("path", F.posexplode(parsed).alias("position", "p"))
        .select("path", "position", F.col("p.name").alias("name"), F.col("p.age").alias("age"))
    )


_INT = r"^\s*[+-]?[0-9]+\s*$"


def people_from_csv(files: DataFrame) -> DataFrame:
    """One row per non-empty data line of each CSV file: path, line_no, name, age.

    Lines end at CR LF or LF.  The first line is the header.  A double-quoted field may hold commas; the quotes
    are removed, everything else is kept as written (an empty name is '').  age is a 32-bit integer, null
    when empty or not an integer.
    """
    lines = split_lines(files, line_break=CSV_LINE_BREAK).where((F.col("line_no") > 1) & (F.col("line") != ""))
    fields = F.from_csv(F.col("line"), "name STRING, age STRING", {"quote": '"', "escape": '"'})
    age = F.when(F.col("f.age").rlike(_INT), F.expr("try_cast(trim(f.age) AS INT)"))
    return (
        lines.select("path", "line_no", fields.alias("f"))
        .select("path", "line_no", F.coalesce(F.col("f.name"), F.lit("")).alias("name"), age.alias("age"))
    )


def merge_people(json_files: DataFrame, csv_files: DataFrame) -> DataFrame:
    """One row per person named in JSON or CSV files: records, files, and the age last written.

    Names are compared exactly; records without a name are left out.  The last age is that of the file modified
    last, of equally old files that of the greater path, and within a file the one furthest down.
    """
    rows = people_from_json(json_files).select("path", F.col("position").cast("bigint").alias("place"), "name", "age")
    rows = rows.unionByName(people_from_csv(csv_files).select("path", F.col("line_no").alias("place"), "name", F.col("age").cast("bigint").alias("age")))
    times = json_files.unionByName(csv_files).select("path", "modified_at")
    known = F.when(F.col("age").isNotNull(), F.struct("modified_at", "path", "place"))
    return (
        rows.where(F.col("name") != "")
        .join(times, "path")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("path").alias("files"), F.max_by("age", known).alias("age"))
    )


#: Date and time, level, service in brackets, message.
LOG_ENTRY = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) (\S+) \[([^\]]*)\] "


def log_entries(files: DataFrame) -> DataFrame:
    """The entries of log files: at (timestamp, written in UTC), level and service; other lines are left out."""
    found = split_lines(files).where(F.col("line").rlike(LOG_ENTRY))
    level, service = (F.regexp_extract("line", LOG_ENTRY, i) for i in (2, 3))
    at = F.concat(F.substring("line", 1, 23), F.lit("Z")).try_cast("timestamp")
    return found.select(at.alias("at"), level.alias("level"), service.alias("service")).where(F.col("at").isNotNull())
