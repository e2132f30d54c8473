"""Small corpora made up for the tests, with odd rows, and brute-force versions to compare with."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, score string, `a.b` int"
BLANKS = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(count=60, seed=3):
    """Documents of invented words: copies, near copies, shared lines, nulls, empty texts and a repeated row."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilmnorstÉü", k=rng.randint(2, 7))) for _ in range(400)]
    texts = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(30, 120))
        if i % 3 == 1:
            text = texts[-1].split(" ")[:]
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
        if i % 5 == 0:
            text.insert(len(text) // 2, "\nA Line that many documents share \n")
        texts.append(" ".join(text))
    texts += [None, None, "", " \n ", "two words", "Two WORDS", "x" * 50_000, "Ж 語 🙂", texts[0]]
    found = [(i * 7 % 1000, t, "en" if i % 2 else None, None if i % 4 else "s", "clash", i) for i, t in enumerate(texts)]
    return found + [found[3]]


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def joined(ids, links):
    """For each id the smallest id that the links reach."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least
