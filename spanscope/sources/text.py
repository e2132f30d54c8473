"""Text inputs: files held whole in a table (path, content), or plain text files on disk.

Lines end at LF, CR LF or a lone CR; terminators are not part of a line, a final
terminator adds no empty line and an empty file has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

LINE_BREAK = r"\r\n|\r|\n"
# CSV records end at CR LF or LF only; a lone CR stays part of a value.
CSV_LINE_BREAK = r"\r?\n"

PEOPLE_JSON = StructType([StructField("name", StringType()), StructField("age", LongType())])
PEOPLE_CSV = StructType([StructField("name", StringType()), StructField("age", IntegerType())])


def files_of_format(files: DataFrame, file_format: str) -> DataFrame:
    return files.where(F.col("file_format") == file_format)


def split_lines(files: DataFrame, content: str = "content", keep=("path",), line_break: str = LINE_BREAK) -> DataFrame:
    """One row per line of each file: the ``keep`` columns, line_no (1-based) and line.

    One final terminator is cut off before splitting, so it adds no empty line; an
    empty file gives no split at all.  The split is the generator's only input, so it
    runs once per file (a size() beside it would be re-evaluated for every line).
    """
    body = F.regexp_replace(F.col(content), f"({line_break})\\z", "")
    pieces = F.when(F.col(content) != "", F.split(body, line_break, -1))
    return files.select(*keep, F.posexplode(pieces).alias("_pos", "line")).select(
        *keep, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def utf16_length(col) -> F.Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("bigint")


def _file_path() -> F.Column:
    """The path of the file that a row is from. Spark gives it in URL form, in which a plus is itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder and of those inside it as a table of whole text files: path, file_format, content, modified_at.

    The format is the file's extension in lower case, with ``log`` for ``txt`` and for none. Each file is read as one value, so this is for JSON and CSV
    files of moderate size; lines of large files come from :func:`read_lines`. Empty files hold an empty text or are left out.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    extension = F.lower(F.regexp_extract("_metadata.file_name", r"\.([^.]+)$", 1))
    return files.select(
        _file_path(),
        F.when(extension.isin("", "txt"), "log").otherwise(extension).alias("file_format"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files in a folder: path, line_no (1-based within the file) and line.

    Files may be of any size: Spark reads them in splits, and the lines of a split are numbered on from those of the splits before it.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        _file_path(),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    # Rows of a split follow each other. There is one row for each split here.
    splits = lines.groupBy("path", "start").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("path", "start", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "start"]).select("path", (F.col("row") + F.col("shift")).alias("line_no"), "line")
