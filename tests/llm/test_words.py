"""Word hashes compared with splitting the text."""

from hypothesis import given
from hypothesis import strategies as st

from spanscope.llm.words import BLOCK, word_hashes

TEXTS = st.text(st.sampled_from("aAbz \n\t\r\x0b\x0c\x1c\x00\x85é漢0"))


@given(TEXTS, TEXTS)
def test_words_have_equal_hashes_if_equal(one, other):
    found = {}
    for text in (one, other, f"{other} {one}"):
        words = text.encode().lower().split()
        hashes, lengths = word_hashes(text)
        assert lengths.tolist() == [len(word) for word in words]
        assert all(found.setdefault(word, value) == value for word, value in zip(words, hashes.tolist(), strict=True))
    assert len(set(found.values())) == len(found)


def test_words_across_blocks():
    long = "x" * (2 * BLOCK + 5)
    hashes = word_hashes(f"ab cd {long} ab " + "ab " * BLOCK + long)[0].tolist()
    assert len(hashes) == BLOCK + 5 and len(set(hashes)) == 3
    assert hashes[0] == hashes[3] == hashes[-2] and hashes[2] == hashes[-1]
