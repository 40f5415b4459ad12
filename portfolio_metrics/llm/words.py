"""Token ids of whole texts, computed once for each different word.

White space always ends a token and is dropped, so a text's ids are the ids of
its words in a row.  Words repeat a lot; a cache of their ids saves most of the
tokenizer's work.
"""

from __future__ import annotations

import unicodedata
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
MARKS = b".,;:!?*%$#&|()\"-"  # ASCII marks that can follow a word and form tokens of their own


class WordTokenizer(dict):
    """Ids of words by a lower-casing tokenizer that ends tokens at white space; a dict from word to its number."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        self.ids.extend(self.word_ids(word))
        self.ends.append(len(self.ids))
        self[word] = number = len(self.ends) - 2
        return number

    def known_ids(self, word: bytes) -> array:
        number = self[word]
        return self.ids[self.ends[number] : self.ends[number + 1]]

    def word_ids(self, word: bytes) -> array | list[int]:
        """Ids of one word without white space."""
        body = word.rstrip(MARKS)
        text = body.decode()
        # Letters alone are one token for the merge rules, and so is a run of marks after them.
        if text.isalpha() and text.lower() == text and unicodedata.is_normalized("NFC", text):
            if len(body) < len(word):
                return self.known_ids(body) + self.known_ids(word[len(body) :])
            return [t.id for t in self.model.tokenize(body.decode("latin-1").translate(self.byte_letters))]
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole text (UTF-8), as unsigned 32-bit integers."""
        # Special tokens are the only words whose case matters.
        words = (text if b"<|" in text else text.lower()).split()
        if len(self) > CACHED_WORDS:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        ids, ends = np.frombuffer(self.ids, dtype=np.uint32), np.frombuffer(self.ends, dtype=np.int64)
        starts = ends[numbers]
        sizes = ends[numbers + 1] - starts
        before = np.cumsum(sizes) - sizes
        found = ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))] if len(words) else ids[:0].copy()
        del ids, ends  # arrays cannot grow while a view of them exists
        return found


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once in each worker process."""
    return WordTokenizer(path)
