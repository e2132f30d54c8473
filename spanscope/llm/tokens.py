"""Public tokenizers as functions from a text to ids, safe for texts of any length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import sentencepiece
import tiktoken

VOCABULARY, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: A text that is one token wherever it stands; the file of ranks does not list it.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: How texts are split into words before byte pairs are merged. The vocabulary's own pattern leaves the last blank of a run to
#: the word after it by looking ahead, which fails on very long runs; here the text is cut there first.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
#: The characters that the pattern takes as blanks.
_BLANK = "[\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))) + "]"
_LAST_BLANK = re.compile(f"(?<={_BLANK})(?={_BLANK}(?!{_BLANK})(?s:.))")


def byte_ranks(folder: str) -> dict[bytes, int]:
    """The ids of the byte-level vocabulary by their bytes."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_byte_tokenizer(folder: str, special: bool = True) -> Callable[[str], list[int]]:
    """The byte-level tokenizer in ``folder``; with ``special``, the end-of-text token in a text gets its own id."""
    words = tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=byte_ranks(folder), special_tokens={})

    def ordinary(text: str) -> list[int]:
        parts = _LAST_BLANK.split(text)
        return words.encode_ordinary(text) if len(parts) == 1 else [i for part in parts for i in words.encode_ordinary(part)]

    def encode(text: str) -> list[int]:
        if not special or END_OF_TEXT not in text:
            return ordinary(text)
        first, *others = text.split(END_OF_TEXT)
        ids = ordinary(first)
        for part in others:
            ids += [END_OF_TEXT_ID, *ordinary(part)]
        return ids

    return encode


def load_piece_tokenizer(folder: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The piece tokenizer in ``folder``, which puts a blank before a text, and what each id stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return model.encode, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(chr(0x2581), " ").encode() for i, p in enumerate(pieces)]
