"""The corpus jobs over whole tables: digests and counts compared with plain versions over the same documents."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from spanscope.llm import queries
from tests.llm.corpus import UPPER, joined, shingle_set

BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]


def test_exact_copies(spark, case):
    data_dir, docs = case
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text].append(doc_id)
    want = Counter((d, max(groups[t]), len(groups[t]), d == max(groups[t]), sha(t)) for d, t in docs)
    assert Counter(tuple(r) for r in queries.exact_copies(spark, data_dir).collect()) == want


def test_shared_lines(spark, case):
    data_dir, docs = case
    holders = defaultdict(list)
    for i, (doc_id, text) in enumerate(docs):
        for key in {line.strip(BLANKS).translate(UPPER) for line in text.split("\n")}:
            holders[key].append(doc_id)
    want = Counter()
    for doc_id, text in docs:
        lines = text.split("\n")
        keys = [line.strip(BLANKS).translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id]
        want[doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert Counter(tuple(r) for r in queries.shared_lines(spark, data_dir).collect()) == want


def test_near_copies(spark, case):
    data_dir, docs = case
    sets = {doc_id: shingle_set(text, 3) for doc_id, text in docs}
    by_shingle, pairs = defaultdict(list), Counter()
    for doc_id, found in sets.items():
        for shingle in found:
            by_shingle[shingle].append(doc_id)
    for ids in by_shingle.values():
        pairs.update((a, b) for a in ids for b in ids if a < b)
    links = [(a, b) for (a, b), n in pairs.items() if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    least = joined(sets, links)
    found = {tuple(r) for r in queries.near_copies(spark, data_dir).collect()}
    assert found == {(d, len(s), least[d], least[d] == d) for d, s in sets.items()}


def test_packed_sequences(spark, case):
    data_dir, docs = case
    rows = queries.packed_sequences(spark, data_dir).collect()
    ends = defaultdict(list)
    for r in rows:
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    for parts in ends.values():
        parts.sort()
        assert parts[0][0] == 0 and parts[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(parts, parts[1:], strict=False))
    assert {r.doc_id for r in rows} == {d for d, _ in docs}
    # An empty text is its end alone: one id, 0.
    empty = {d for d, t in docs if not t}
    assert {r.ids_crc32 for r in rows if r.doc_id in empty} <= {zlib.crc32(b"\0" * 4)}


def test_personal_spans(spark, case):
    data_dir, docs = case
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rows = queries.personal_spans(spark, data_dir).collect()
    assert Counter((r.doc_id, r.n_email) for r in rows) == Counter((d, len(list(address.finditer(t)))) for d, t in docs)
    texts = dict(docs)
    for r in rows:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        emails = {(int(a), int(b)) for kind, a, b in spans if kind == "email"}
        assert {m.span() for m in address.finditer(texts[r.doc_id])} <= emails
        if len(spans) == r.n_email + r.n_ip + r.n_card + r.n_phone:
            assert r.base_sha256 == sha(r.spans)


def test_benchmark_passages(spark, case):
    data_dir, docs = case
    rows = queries.benchmark_passages(spark, data_dir).collect()
    assert len(rows) == len(docs) and all(r.contaminated == (r.n_hit > 0) for r in rows)
    assert {r.items_sha256 for r in rows if not r.n_items} == {sha("")} and any(r.n_items for r in rows)


def test_source_mixture(spark, case):
    data_dir, docs = case
    texts = dict(docs)
    rows = queries.source_mixture(spark, data_dir).collect()
    assert all(r.tokens == len(re.findall(r"[^\s\x1c-\x1f\x85\xa0]+", texts[r.doc_id], re.A)) and r.epoch in (0, 1) for r in rows)
    assert sum(r.tokens for r in rows) > 0
