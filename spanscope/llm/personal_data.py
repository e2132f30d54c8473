"""Personal data in texts: fixed formats first, then identifiers that stand where such data usually stands.

Formats find e-mail addresses, IP addresses, card numbers and phone numbers. These are the seeds. The two words before a
seed are a pattern, and what else follows the same words is a candidate: a number or address that no
format accepts. Patterns and the texts after them form a graph, which Spark scores in turns: a pattern is as
good as what follows it, and a candidate is as good as its best pattern. A candidate that is good enough counts for the other patterns
that it follows, so they can become good without any seed and lead to further ones. All good candidates are added wherever they stand.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.store import stored

KINDS = ("email", "ip", "card", "phone")
#: How many different known values a pattern must have before them, the score it needs, and how often scores are passed on.
SUPPORT, LEAST_SCORE, TURNS = 5, 0.7, 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match can only begin where a run of digits does, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Taken whole, and only then tested for what follows, so that a long row of numbers is read once.
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}[0-9])++([A-Za-z]?)")
_WORD = re.compile(r"\S+")
_ADDRESS = re.compile(r"@[^\s@]+")
_EDGES = ".,;:!?\"'()[]{}<>="


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment cards."""
    doubled = [d if i % 2 else int("0246813579"[d]) for i, d in enumerate(map(int, digits), len(digits) % 2)]
    return sum(doubled) % 10 == 0


def _with_local_part(text: str, hosts: re.Pattern[str]) -> Iterator[tuple[int, int]]:
    """Spans of hosts with the longest local part before them that does not reach into the last span."""
    last = 0
    for host in hosts.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            last = host.end()
            yield start, last


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind number, start, end) of data in a known format, ordered."""
    found = [(0, *span) for span in _with_local_part(text, _HOST)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text) if "." in text else ():
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def find_candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans outside ``taken`` that might be data of a kind, but are in no known format."""
    found = [(0, *span) for span in _with_local_part(text, _ADDRESS)] if "@" in text else []
    for m in _NUMBER.finditer(text) if _DIGIT.search(text) else ():
        digits, dots = sum(map(str.isdigit, m[0])), m[0].count(".")
        if digits >= 7 and not m[1]:
            found.append((1 if dots >= 3 and digits <= 12 else 2 if digits >= 13 else 3, *m.span()))
    # With the furthest end so far at each start, one look tells whether anything reaches into a span.
    starts = sorted((start, end) for _, start, end in taken)
    ends = list(itertools.accumulate((end for _, end in starts), max))
    return [(k, a, b) for k, a, b in found if not (i := bisect.bisect_left(starts, (b,))) or ends[i - 1] <= a]


def patterns_before(text: str, starts: list[int]) -> list[str | None]:
    """For each position the two words before it, in lower case; None if there are fewer, or one of them is but punctuation."""
    words = [m.span() for m in _WORD.finditer(text)] if starts else []
    found: list[str | None] = []
    for start in starts:
        last = bisect.bisect_left(words, (start,))
        pair = [text[a : min(b, start)].strip(_EDGES).lower() for a, b in words[max(0, last - 2) : last]]
        found.append(" ".join(pair) if len(pair) == 2 and all(pair) else None)
    return found


def _good_patterns(contexts: DataFrame) -> DataFrame:
    """Patterns (before, kind) that are good enough; ``contexts`` has before, kind, value and seed, one row for each span."""
    # Copies of a text add nothing: each value counts once for a pattern.
    edges = contexts.groupBy("before", "kind", "value").agg(F.max("seed").alias("seed"))
    total = edges.groupBy("before").agg(F.count_distinct("value").alias("total"))
    enough = edges.groupBy("before", "kind").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= SUPPORT).drop("n")
    edges = stored(edges.join(enough, ["before", "kind"]).join(total, "before"), "patterns")
    known = edges.withColumn("worth", F.col("seed").cast("double"))
    score = F.sum("worth") / (F.max("total") + 1)
    for turn in range(TURNS):
        patterns = known.groupBy("before", "kind").agg(score.alias("score"), F.count_if(F.col("worth") >= LEAST_SCORE).alias("known"))
        patterns = patterns.where((F.col("score") >= LEAST_SCORE) & (F.col("known") >= SUPPORT)).drop("known")
        if turn < TURNS - 1:
            best = edges.join(patterns, ["before", "kind"]).groupBy("value", "kind").agg(F.max("score").alias("best"))
            worth = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
            known = stored(edges.join(best, ["value", "kind"], "left").withColumn("worth", worth).drop("best"), "pattern-scores")
    return patterns.select("before", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document's whole text.

    Returns doc_id, formats (spans in a known format) and learned (further spans, whose text
    follows good patterns somewhere in ``docs``), one row for each input row. A span is a struct of kind (its number in KINDS), start and end, in characters with
    the end excluded; spans are ordered by kind and start. A null text counts as empty and has no spans. Rows that repeat
    a doc_id are searched one by one. Other columns are ignored.
    """
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    context = pa.struct([*span, ("before", pa.string()), ("value", pa.string()), ("seed", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formats, contexts = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = find_formats(text)
                formats.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
                own = []
                for seed, spans in ((True, found), (False, find_candidates(text, found))):
                    before = patterns_before(text, [a for _, a, _ in spans])
                    own += [dict(kind=k, start=a, end=b, before=p, value=text[a:b], seed=seed) for (k, a, b), p in zip(spans, before, strict=True)]
                contexts.append([c for c in own if c["before"] or not c["seed"]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(formats, pa.list_(span)), pa.array(contexts, pa.list_(context))], ["doc_id", "formats", "contexts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:int,start:int,end:int>>"
    schema = f"doc_id {kind}, formats {spans}, contexts array<struct<kind:int,start:int,end:int,before:string,value:string,seed:boolean>>"
    found = docs.select("doc_id", "text").mapInArrow(search, schema).withColumn("row", F.monotonically_increasing_id())
    found = stored(found, "personal-data")

    contexts = found.select("row", F.inline("contexts"))
    good = _good_patterns(contexts.where(F.col("before").isNotNull()).select("before", "kind", "value", "seed"))
    candidates = contexts.where(~F.col("seed"))
    values = candidates.join(good, ["before", "kind"]).select("value", "kind").distinct()
    learned = candidates.join(values, ["value", "kind"]).groupBy("row")
    learned = learned.agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    return found.join(learned, "row", "left").select("doc_id", "formats", F.coalesce("learned", F.array().cast(spans)).alias("learned"))
