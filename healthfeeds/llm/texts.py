"""Vectorised tokenisation and character operations on batches of text within a task."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from healthfeeds.llm.arrays import RaggedArray, hash_spans, lengths_to_offsets

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = r"[\x20\x09-\x0D]"

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")
_SEPARATOR, _JOINING, _ALONE = range(3)


@dataclass(frozen=True)
class WordSpans:
    """The start and end offsets of each word in ``texts``, and each text's first word index."""

    texts: RaggedArray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Split a column of UTF-8 bytes into words on `WHITESPACE`."""
        texts = RaggedArray.of(column)
        data = texts.values
        return cls.marked(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def marked(
        cls, texts: RaggedArray, in_word: np.ndarray, can_join: np.ndarray | None = None
    ) -> Self:
        """Build word spans from the maximal runs of the ``in_word`` mask within each text.

        If ``can_join`` is given, word characters where it is false become single-character words.
        """
        can_join = in_word if can_join is None else can_join
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = can_join[:-1] & can_join[1:]
        continues_word[texts.offsets] = False
        begins = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, begins, ends, np.searchsorted(begins, texts.offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> RaggedArray:
        """Return each text's 64-bit word hashes. Only the low byte of a code point is hashed."""
        data = self.texts.values.astype(np.uint8, copy=False)
        return RaggedArray(hash_spans(data, self.begins, self.ends), self.offsets)

    def spelled(self, start: int, count: int) -> list[bytes]:
        """Return the raw bytes of ``count`` words, beginning at word index ``start``."""
        word_slice = slice(start, start + count)
        bounds = zip(
            self.begins[word_slice].tolist(),
            self.ends[word_slice].tolist(),
            strict=True,
        )
        return [self.texts.values[begin:end].tobytes() for begin, end in bounds]


def code_points(
    column: pa.Array, preprocess: Callable[[str], str] = str
) -> RaggedArray:
    """Decode a column of UTF-8 bytes to code points, applying ``preprocess`` to each text."""
    texts = [preprocess(text.decode(errors="replace")) for text in column.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray(points, lengths_to_offsets([len(text) for text in texts]))


def map_code_points(
    points: np.ndarray, func: Callable[[str], object], dtype: DTypeLike
) -> np.ndarray:
    """Map ``func`` over all code points, calling it only once per distinct character."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup_table.take(points)


def tokenise_words(column: pa.Array) -> WordSpans:
    """NFKC-normalise and case-fold UTF-8 texts, then split into runs of letters, marks and digits.

    In scripts that are written without spaces, each character counts as a word.
    """
    texts = code_points(
        column, lambda text: unicodedata.normalize("NFKC", text).casefold()
    )
    roles = map_code_points(texts.values, _role_in_word, np.uint8)
    return WordSpans.marked(texts, roles != _SEPARATOR, roles == _JOINING)


def _role_in_word(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return (
        _ALONE
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else _JOINING
    )
