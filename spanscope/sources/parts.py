"""Tables that grow by whole parts, each counted once and only when it is complete.

A part covers a range of numbers, such as micro-batches or loads, and is a folder of its own. It
counts when Spark has marked it as written, so an attempt that died half-way is never read, and a part
that is there is not written again. Parts can be merged into one for their whole range; the wider part then
takes their place. Nothing is deleted: ``replaced`` lists the folders that are no longer read, for whoever
cleans the storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NAME = re.compile(r"(\d+)-(\d+)-[0-9a-f]+$")


@dataclass(frozen=True, order=True)
class Part:
    first: int
    last: int
    path: str


class Parts:
    """The parts of one table below ``folder``, whose rows have ``schema``, by default that of the first part."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _complete(self) -> list[Part]:
        """All parts marked as written, those for the widest ranges first."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/_SUCCESS")
        files = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        paths = [status.getPath().getParent().toString() for status in files.globStatus(found) or ()]
        parts = [Part(int(m[1]), int(m[2]), path) for path in paths if (m := _NAME.search(path))]
        return sorted(parts, key=lambda p: (p.first - p.last, p))

    def live(self) -> list[Part]:
        """The parts to read, in order: of those whose ranges overlap, the widest one."""
        kept: list[Part] = []
        for part in self._complete():
            if all(part.last < other.first or other.last < part.first for other in kept):
                kept.append(part)
        return sorted(kept)

    def replaced(self) -> list[str]:
        """Folders of complete parts that wider ones have taken the place of."""
        live = {part.path for part in self.live()}
        return sorted(part.path for part in self._complete() if part.path not in live)

    def holds(self, number: int) -> bool:
        return any(part.first <= number <= part.last for part in self.live())

    def write(self, rows: DataFrame, first: int, last: int | None = None, partition_by: Sequence[str] = ()) -> None:
        """Add ``rows`` as the part for ``first`` to ``last``, unless one part covers this range."""
        last = first if last is None else last
        if not any(part.first <= first and last <= part.last for part in self.live()):
            writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
            writer.parquet(f"{self.folder}/part={first:012d}-{last:012d}-{uuid.uuid4().hex}")

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """The rows of ``parts``, by default of all that are live."""
        paths = [part.path for part in (self.live() if parts is None else parts)]
        schema = self.schema or self.spark.read.parquet(paths[0]).schema
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Named like a partition, a part can hold folders for partition columns of its own.
        rows = self.spark.read.schema(schema).option("basePath", self.folder).parquet(*paths)
        return rows.select(*(F.col(f"`{name}`") for name in schema.names))

    def merge(self, combine: Callable[[DataFrame], DataFrame], width: int = 8) -> None:
        """Whenever ``width`` neighbouring parts are about as wide as each other, write ``combine`` of their rows in their place.

        So each row is rewritten a number of times that grows with the logarithm of the number of parts, and so does the number
        of live parts.
        """
        while True:
            live = self.live()
            # Parts of one level cover fewer numbers than width times the smallest of them.
            for start in range(len(live) - width + 1):
                run = live[start : start + width]
                sizes = [part.last - part.first + 1 for part in run]
                if max(sizes) < width * min(sizes):
                    self.write(combine(self.read(run)), run[0].first, run[-1].last)
                    break
            else:
                return
