"""Exact tokenizer output from per-word results, since neither tokenizer merges across words."""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np

TOKENIZER_DIR = "TOKENIZER_DIR"
ID = np.dtype("<u4")
MOST_WORDS = 250_000  # words a Python worker remembers, some 50 MB, before it forgets them
# Words of composed Latin-1 letters pass normalisers and split patterns unchanged.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as its Latin-1 character, or a spare one where that is not printable."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that the environment names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class _WordIds(dict):
    """word -> its ids as little-endian 32-bit numbers; missing words are encoded once."""

    def __init__(self, path: str, prefix: str, known: dict[str, bytes] | None = None) -> None:
        super().__init__(known or {})
        self.tokenizer = load_tokenizer(path)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.prefix = prefix  # the space that belongs to a word, if the tokenizer keeps spaces
        self.marks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain or self.lowers and word != word.lower():  # the model alone does not lower-case
            ids = self.encode(self.prefix + word)
        elif plain[2]:  # a word and a mark never share a token
            ids = self[plain[1]] + self.mark(plain[2])
        else:
            letters = (self.prefix + word).encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], ID).tobytes()
        self[word] = ids
        return ids

    def mark(self, mark: str) -> bytes:
        if mark not in self.marks:
            self.marks[mark] = self.encode(mark)
        return self.marks[mark]

    def trim(self) -> None:
        if len(self) > MOST_WORDS:
            self.clear()


class SpacelessEncoder:
    """Encodes with a lower-casing tokenizer that drops white space, so words between spaces are independent."""

    def __init__(self, path: str) -> None:
        self.words = _WordIds(path, "")

    def __call__(self, text: str) -> bytes:
        self.words.trim()
        try:
            # In Latin-1 text lower case is settled per letter; it makes more words equal.
            # Special tokens are matched before lower-casing, so texts that may hold one stay as they are.
            text.encode("latin-1")
            text = text if "<|" in text else text.lower()
        except UnicodeEncodeError:
            if not unicodedata.is_normalized("NFC", text) or len(text.lower()) != len(text):
                return self.words.encode(text)  # normalising shifts letters across the text
        return b"".join(map(self.words.__getitem__, filter(None, text.replace("\n", " ").split(" "))))


class SpacedEncoder:
    """Encodes with a byte-level tokenizer that gives each word the space before it."""

    _inner_space = re.compile(r"\s \s")

    def __init__(self, path: str, known: dict[str, bytes] | None = None) -> None:
        self.words = _WordIds(path, " ", known)
        self.known = len(self.words)

    def __call__(self, text: str) -> bytes:
        if len(self.words) > MOST_WORDS // 2 + self.known:
            while len(self.words) > self.known:
                self.words.popitem()  # the newest one, so the known words stay
        if self._inner_space.search(text):
            # A cut inside a run of white space would change its tokens: cut only before a word.
            return b"".join(map(self.words.encode, re.split(r"(?= \S)", text)))
        first, *rest = text.split(" ")
        return self.words.encode(first) + b"".join(map(self.words.__getitem__, rest))
