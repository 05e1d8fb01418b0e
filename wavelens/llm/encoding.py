"""Token ids of whole texts for tokenizers that drop white space."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Unicode white space; str.split() also splits at the separators 1C-1F, which are ordinary
# characters to a tokenizer.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
CONTROL_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself where it is
    printable, else the next unused character from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes a text word by word, remembering the ids of words already seen.

    For byte-level tokenizers that lower-case, split by a pattern, drop white space and mark word
    ends: no token spans white space, so the ids of a text are the ids of its words in order.  New
    words of a text are merged together in one call of tiktoken, whose ranks are the file's merges,
    with a NUL byte for the word end.  At most ``max_words`` words are remembered, then the memory
    starts afresh, so it does not grow with the input.
    """

    def __init__(self, path: str, max_words: int = 340_000) -> None:
        self._path = path
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        kinds = ([x["type"] for x in steps["normalizer"]["normalizers"]]
                 + [x["type"] for x in steps["pre_tokenizer"]["pretokenizers"]])
        end = steps["model"]["end_of_word_suffix"]
        if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or not end:
            raise ValueError(f"{path}: not a lower-casing byte-level word tokenizer")
        pattern = steps["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(pattern).findall
        self._specials = [t["content"] for t in steps["added_tokens"]]
        self._max_words = max_words
        self._words: dict[str, bytes] = {}

        byte_of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        vocabulary = steps["model"]["vocab"]

        def plain(token: str) -> bytes:
            letters = token.removesuffix(end)
            return b"".join(byte_of[c] for c in letters) + b"\0" * (letters != token)

        ranks = {bytes([b]): b for b in range(256)}
        ranks |= {bytes([b, 0]): 256 + b for b in range(256)}
        known = {plain(t): i for t, i in vocabulary.items() if t not in self._specials}
        for left, right in steps["model"]["merges"]:
            ranks.setdefault(plain(left + right), len(ranks))
        self._ids = np.array([known.get(t, 0) for t in ranks], "<u4")
        self._ends = np.array([len(t) > 1 and t[-1] == 0 for t in ranks])
        self._merge = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The tokenizer itself, which only words with special tokens or NUL bytes need."""
        return Tokenizer.from_file(self._path)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; none for a null or blank text."""
        if not text:
            return b""
        if any(c in text for c in CONTROL_SEPARATORS):
            words = [w for w in WHITE_SPACE.split(text) if w]
        else:
            words = text.split()
        ids = list(map(self._words.get, words))
        if None in ids:
            self._learn({w for w, known in zip(words, ids, strict=True) if known is None})
            ids = map(self._words.__getitem__, words)
        encoded = b"".join(ids)
        if len(self._words) > self._max_words:
            self._words.clear()
        return encoded

    def _learn(self, words: set[str]) -> None:
        parts, counts, plain = [], [], []
        for word in words:
            if "\0" in word or any([s in word for s in self._specials]):
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
                self._words[word] = np.array(ids, "<u4").tobytes()
                continue
            if word.isascii():
                lower = word.lower()
            else:  # letter by letter: a final sigma is lower-cased like any other
                lower = "".join([c.lower() for c in unicodedata.normalize("NFC", word)])
            found = self._split(lower)
            parts += found
            counts.append(len(found))
            plain.append(word)
        if not parts:
            self._words.update(dict.fromkeys(plain, b""))
            return
        tokens = np.array(self._merge("\0".join(parts) + "\0"))
        ids = self._ids[tokens].tobytes()
        ends = np.concatenate([[0], 4 * (np.flatnonzero(self._ends[tokens]) + 1)])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
        for word, start, stop in zip(plain, bounds, bounds[1:], strict=False):
            self._words[word] = ids[start:stop]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file, kept between tasks."""
    return WordEncoder(path)
