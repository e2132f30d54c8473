"""Text-file jobs over the text_files table (whole files, one row each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanscope.operators import text
from spanscope.plans.inputs import text_files
from spanscope.sources.text import files_of_format, read_folder, read_lines, split_lines


def _files(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    return files_of_format(text_files(spark, data_dir), fmt)


def _lines(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    return split_lines(_files(spark, data_dir, "log")) if folder is None else read_lines(spark, folder)


# The same result in SQL (DuckDB dialect, table text_files); tests compare the job with it.
TEXT_LINE_LENGTHS_SQL = r"""
WITH bodies AS (
    SELECT path, regexp_replace(content, '(\r\n|\r|\n)$', '') AS body
    FROM text_files
    WHERE file_format = 'log' AND content <> ''
), lines AS (
    SELECT path,
           unnest(string_split_regex(body, '\r\n|\r|\n')) AS line,
           generate_subscripts(string_split_regex(body, '\r\n|\r|\n'), 1) AS line_no
    FROM bodies
)
SELECT path,
       CAST(line_no AS BIGINT) AS line_no,
       CAST(length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS BIGINT) AS length
FROM lines
"""


def text_line_lengths(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each line of the service log files, or of the text files in ``folder``, with its UTF-16 length."""
    return text.with_lengths(_lines(spark, data_dir, folder))


# The same result in SQL (DuckDB dialect, table text_files); tests compare the job with it.
# UTF-16 length = code points + code points beyond U+FFFF; terminators are the CR and LF characters.
TEXT_TOTAL_LENGTH_SQL = r"""
SELECT CAST(coalesce(sum(length(regexp_replace(content, '[\r\n]', '', 'g'))
                         + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))), 0) AS BIGINT)
       AS total_length
FROM text_files
WHERE file_format = 'log'
"""


def text_total_length(spark: SparkSession, data_dir: str, show: bool = False) -> DataFrame:
    """Total UTF-16 length of all lines of the service log files; printed when ``show``."""
    out = text.total_length(_files(spark, data_dir, "log"))
    if show:
        out.show()
    return out


# The same result in SQL (DuckDB dialect, table text_files); tests compare the job with it.
PEOPLE_JSON_SQL = """
WITH arrays AS (
    SELECT path, CAST(content AS JSON[]) AS elements
    FROM text_files
    WHERE file_format = 'json' AND json_valid(content) AND json_type(content) = 'ARRAY'
), valid AS (
    SELECT path, elements
    FROM arrays
    WHERE NOT list_contains(list_transform(elements, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL')), true)
), people AS (
    SELECT path, unnest(elements) AS e, generate_subscripts(elements, 1) - 1 AS position
    FROM valid
)
SELECT path,
       CAST(position AS INTEGER) AS position,
       e ->> '$.name' AS name,
       CASE WHEN json_type(e, '$.age') IN ('UBIGINT', 'BIGINT') THEN CAST(e ->> '$.age' AS BIGINT) END AS age
FROM people
"""


def json_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rows from pretty-printed JSON array files."""
    return text.people_from_json(_files(spark, data_dir, "json"))


# The same result in SQL (DuckDB dialect, table text_files).
PEOPLE_CSV_SQL = r"""
WITH bodies AS (
    SELECT path, regexp_replace(content, '(\r?\n)$', '') AS body
    FROM text_files
    WHERE file_format = 'csv' AND content <> ''
), lines AS (
    SELECT path,
           unnest(string_split_regex(body, '\r?\n')) AS line,
           generate_subscripts(string_split_regex(body, '\r?\n'), 1) AS line_no
    FROM bodies
), fields AS (
    SELECT path, line_no,
           CASE WHEN starts_with(line, '"')
                THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
                ELSE split_part(line, ',', 1) END AS name,
           CASE WHEN starts_with(line, '"')
                THEN split_part(regexp_replace(line, '^"(?:[^"]|"")*"[^,]*,?', ''), ',', 1)
                ELSE CASE WHEN contains(line, ',') THEN split_part(line, ',', 2) END END AS age_text
    FROM lines
    WHERE line_no > 1 AND line <> ''
)
SELECT path, CAST(line_no AS BIGINT) AS line_no, name,
       CASE WHEN regexp_full_match(age_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(age_text) AS INTEGER) END AS age
FROM fields
"""


def csv_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rows from CSV files with a header line and CRLF line ends."""
    return text.people_from_csv(_files(spark, data_dir, "csv"))


def text_scan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The service log files, or the text files in ``folder``, as lines: path, line_no and the line without its terminator."""
    return _lines(spark, data_dir, folder)


def people_file_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One people table from all JSON and CSV files, or from those in ``folder``, with each person's latest known age."""
    files = text_files(spark, data_dir) if folder is None else read_folder(spark, folder)
    return text.merge_people(files_of_format(files, "json"), files_of_format(files, "csv"))
