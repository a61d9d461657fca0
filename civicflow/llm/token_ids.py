"""Fast token ids for whole texts, by encoding each distinct word once.

Tokenizers of the supported kinds never merge across a word's leading white space, so a text's ids are those of its
words, each taken with the white space before it. Natural text repeats its words, and joining cached ids is many
times faster than running the merges again.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import numpy as np

# Code points of Unicode white space, as tokenizers split it (Python's own class has four more).
_SPACES = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE = "".join(map(chr, _SPACES))
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_MARKS = ".,;:!?#$%&*<>|)]}\""
_RUNS = ("  ", " \n", "\n ", "\n\n")


def _needs_pattern(text: str) -> bool:
    """Whether white space comes in runs, or in other forms than blanks and line feeds."""
    return any(run in text for run in _RUNS) or not text.replace("\n", "").isprintable()


class _Learned(dict):
    """Packed ids by word, filled as words turn up. Half full, it starts afresh, but keeps the last half at hand."""

    def __init__(self, encode, limit: int):
        self._encode, self._limit, self._last = encode, limit, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._limit // 2:
            self._last = dict(self)
            self.clear()
        ids = self._last.get(word)
        if ids is None:
            ids = self._encode(word)
        self[word] = ids
        return ids


class WordCachingTokenizer:
    """Ids of texts by the ``tokenizers`` file at ``path``, without special tokens.

    At most ``max_cached`` words are remembered.
    """

    def __init__(self, path: str, max_cached: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Texts that hold the string of a special token are rare, and left to the tokenizer as a whole.
        self._special = re.compile("|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        # How the tokenizer hands " ab" to its merges, and whether it lowers capitals.
        seen = self._tokenizer.pre_tokenizer.pre_tokenize_str(" ab")
        self._blank = seen[0][0].removesuffix("ab") if len(seen) == 1 else None
        self._lowers = self._ids("AB") == self._ids("ab")
        self._merge = self._tokenizer.model.tokenize
        self._letters = {} if self._blank is None else self._plain_letters()
        self._only_letters = re.compile(f"[{''.join(map(chr, self._letters))}]+" if self._letters else "(?!)").fullmatch
        # Whether a line feed leaves the word after it as it is.
        self._feed = self._ids("\n") if self._ids("\nab") == self._ids("\n") + self._ids("ab") else None
        self._spaced = _Learned(self._after_blank, max_cached)
        self._plain = _Learned(self._at_start, max_cached // 4)

    def _ids(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _plain_letters(self) -> dict[int, str]:
        """Latin letters that stay one letter when normalised, with what the merges see of each."""
        normalizer, found = self._tokenizer.normalizer, {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            shown = normalizer.normalize_str(letter) if normalizer else letter
            pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(f" {shown}")
            if len(shown) == 1 and shown.isalpha() and len(pieces) == 1:
                found[ord(letter)] = pieces[0][0].removeprefix(self._blank)
        return found

    def _merged(self, letters: str, blank: str) -> bytes:
        """Ids of a word of plain letters, which need neither normalising nor splitting."""
        return self._pack([t.id for t in self._merge(blank + letters.translate(self._letters))])

    def _at_start(self, word: str) -> bytes:
        """Ids of a word with nothing before it, or with white space of its own."""
        return self._merged(word, "") if self._only_letters(word) else self._ids(word)

    def _after_blank(self, word: str) -> bytes:
        """Ids of a word that follows one blank, or of a line feed and the word after it."""
        if word[:1] == "\n":
            return self._ids(word) if self._feed is None or not word[1:2].isalpha() else self._feed + self._plain[word[1:]]
        # Marks after a plain letter are always tokens of their own, so "word." needs only "word". Other letters may be
        # taken apart first, and end in a mark that joins the full stop.
        letters = word.rstrip(_MARKS)
        if letters != word and self._only_letters(letters[-1:]):
            return self._spaced[letters] + self._plain[word[len(letters) :]]
        if self._only_letters(word):
            lower = word.lower() if self._lowers else word
            return self._merged(word, self._blank) if lower == word else self._spaced[lower]
        return self._ids(" " + word)

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed as little-endian integers of ``dtype``."""
        if self._special.search(text):
            return self._ids(text)
        if _needs_pattern(text):
            return b"".join(map(self._plain.__getitem__, _PIECE.findall(text)))
        # A line feed stays with the word after it.
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._plain[first] + b"".join(map(self._spaced.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def tokenizer_at(path: str) -> WordCachingTokenizer:
    """The tokenizer of a file, kept with its learned words for all tasks of a Python worker."""
    return WordCachingTokenizer(path)
