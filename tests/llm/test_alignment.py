"""Token alignment compared with a plain version over byte ranges, and with the tokenizer libraries."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanscope.llm import alignment
from tests.llm.corpus import SCHEMA, rows

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
BYTES.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
BLANK = chr(0x2581)


def plain_links(a, b):
    """Pairs of tokens with a common byte, and the common ends, one token and byte after another."""
    ranges = [[*zip([0, *ends], ends, strict=False)] for ends in (a, b)]
    found = [(i, j) for i, (x, y) in enumerate(ranges[0]) for j, (u, v) in enumerate(ranges[1]) if x < v and u < y]
    return found, sorted(set(a) & set(b))


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_alignment_equals_overlapping_ranges(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    cuts_a, cuts_b, left, right = alignment.align(a, b)
    want, ends = plain_links(a, b)
    single_a, single_b, _ = alignment.matches(cuts_a, cuts_b)
    assert sorted([*zip(single_a.tolist(), single_b.tolist(), strict=True), *zip(left, right, strict=True)]) == want
    text = alignment.groups_text(np.array(list(map(str, a)), object), np.array(list(map(str, b)), object), cuts_a, cuts_b)
    groups = [[[x for x in some if first < x <= end] for some in (a, b)] for first, end in zip([0, *ends], ends, strict=False)]
    assert text == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def _plain(texts):
    """The rows that align_tokens returns, without doc_id, from the libraries' tokens and plain loops."""
    decoded = {c: b for b, c in zip(range(256), _byte_letters(), strict=True)}
    found = []
    for text in texts:
        whole = f" {text}".encode()
        a = BYTES.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = PIECES.encode(text) if text else []
        bytes_a = [bytes(decoded[c] for c in BYTES.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(BLANK, " ").encode() for p in map(PIECES.id_to_piece, b)]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(([], [], [], []))
            continue
        ends = [[sum(map(len, some[: i + 1])) for i in range(len(some))] for some in (bytes_a, bytes_b)]
        found.append((a, b, *plain_links(*ends), *ends))
    counts = Counter(pair for a, b, links, *_ in found for pair in {(a[i], b[j]) for i, j in links})
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    for a, b, links, ends, *at in found:
        own = [(counts[a[i], b[j]], most[a[i]]) for i, j in links]
        groups = ";".join("|".join(",".join(str(x) for x, e in zip(ids, of, strict=True) if first < e <= end) for ids, of in zip((a, b), at, strict=True)) for first, end in zip([0, *ends], ends, strict=False))
        yield len(a), len(b), len(ends), len(links), sum(n == m for n, m in own), sum(n for n, _ in own), hashlib.sha256(groups.encode()).hexdigest() if a else ""


def _byte_letters():
    """The letters that stand for bytes in the byte-level vocabulary: printable ones for themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def test_rows_equal_a_plain_version(spark, monkeypatch):
    # A made-up sign for a blank and special tokens stand in some texts.
    given_rows = [r for r in rows(30) if len(r[1] or "") < 5000] + [(9000 + i, t, *[None] * 4) for i, t in enumerate((f"a{BLANK}b", "<|endoftext|> </s>", "a  b \n\n c ", "\x00"))]
    docs = spark.createDataFrame(given_rows, SCHEMA)
    want = Counter(zip([r[0] for r in given_rows], _plain([r[1] for r in given_rows]), strict=True))
    for share in (0, 0.001, 1):
        monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
        assert Counter((r[0], tuple(r)[1:]) for r in alignment.align_tokens(docs).collect()) == want


@pytest.mark.parametrize("flush", [1, 50])
def test_rows_stay_in_order_when_tasks_hand_on_parts(spark, monkeypatch, flush):
    monkeypatch.setattr(alignment, "FLUSH", flush)
    docs = spark.createDataFrame([(i, "word " * i) for i in range(40)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.n_a for r in alignment.align_tokens(docs).collect()}
    assert found == {i: i + (i > 0) for i in range(40)}
    assert alignment.align_tokens(docs.limit(0)).count() == 0
