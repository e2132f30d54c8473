import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanscope.llm import embedding_dedup, minhash
from spanscope.llm.components import components
from spanscope.llm.embedding_dedup import near_vectors
from spanscope.llm.exact_dedup import copy_groups, drop_copies
from spanscope.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import BLANKS, SCHEMA, UPPER, joined, rows, shingle_set


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def test_exact_groups(docs):
    ids = defaultdict(list)
    for row in rows():
        ids[row[1] or ""].append(row[0])
    want = Counter((r[0], max(ids[r[1] or ""]), len(ids[r[1] or ""]), hashlib.sha256((r[1] or "").encode()).digest()) for r in rows())
    found = copy_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_texts_with_equal_digests_stay_apart(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (None, "b")], "doc_id long, text string")
    found = copy_groups(docs, digest=lambda text: F.lit(b"same")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(1, 3, 2), (3, 3, 2), (2, 2, 2), (None, 2, 2)}


def test_dropping_copies_keeps_whole_rows(docs):
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    best = {}
    for row in rows():
        best[row[1] or ""] = max(best.get(row[1] or "", row), row, key=lambda r: r[0])
    assert Counter(map(tuple, kept.collect())) == Counter(best.values())


@pytest.mark.parametrize("bits", [1 << 16, 1 << 20])
def test_shared_lines(docs, bits):
    def key(line):
        return line.strip(BLANKS).translate(UPPER)

    held = defaultdict(list)
    for row in rows():
        for line in {key(line) for line in (row[1] or "").split("\n")}:
            held[line].append(row[0])
    want = Counter()
    for row in rows():
        lines = (row[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or row[0] == max(held[key(x)])]
        want[row[0], "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = drop_shared_lines(docs, filter_bits=bits)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == want
    assert any(n for _, _, _, n in want)


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 512), (5, 80, 4)])
def test_near_duplicates(docs, monkeypatch, words, percent, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    sets = {row[0]: shingle_set(row[1], words) for row in rows()}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = joined(sets, pairs)
    found = minhash.near_duplicates(docs, words, percent).collect()
    assert len(found) == len(rows()) and pairs
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_links_in_a_block_join_each_component_once():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 40, 4)] + [np.arange(500, 600, dtype=np.uint64)]
    found = minhash.linked_in_block(sets, list(range(len(sets))), 85)
    assert len(found) == 9 and set(joined(range(11), found).values()) == {0, 10}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {i: found.get(i, i) for i in [*range(61), 100, 101]} == {i: 0 if i < 61 else 100 for i in [*range(61), 100, 101]}


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 8)) * 0.12, base[:5], base[:5] * 3]).tolist()
    vectors += [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node string")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:100])}
    links = [(a, b) for a in usable for b in usable if a != b and usable[a] @ usable[b] >= 0.95]
    least, count = joined(range(len(vectors)), links), Counter(a for a, _ in links)
    found = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert found == {(i, count[i], least[i], least[i] == i) for i in range(len(vectors))}


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [3.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


@pytest.mark.parametrize("run", [copy_groups, drop_copies, drop_shared_lines, minhash.near_duplicates])
def test_empty_tables(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_near_vectors_in_many_blocks_and_turns(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RESIDENTS", 7)
    monkeypatch.setattr(embedding_dedup, "VISITORS", 11)
    monkeypatch.setattr(embedding_dedup, "PIVOTS", (3, 5))
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(40, 4)), 5, axis=0) + rng.normal(size=(200, 4)) * 0.15
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    least = joined(range(200), np.argwhere(near).tolist())
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (int(near[i].sum()) - 1, least[i]) for i in range(200)}
