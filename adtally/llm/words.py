"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.batches import sizes_to_bounds, to_string_array, utf8_bytes


@dataclass(frozen=True)
class Words:
    """A batch's dictionary-encoded words in order; text i has words ``bounds[i]:bounds[i + 1]``.

    ``codes`` holds each word's index into ``vocabulary``. ``starts`` and ``ends`` hold its byte
    offsets into ``data``, the concatenated bytes of all texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of the ``first`` words and end offsets of the ``last`` words.

        Offsets are in code points, relative to the start of the containing text.
        """
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_code_points(
            self.text_bounds[np.searchsorted(self.bounds, first, "right") - 1]
        )
        return (
            to_code_points(self.starts[first]) - text_starts,
            to_code_points(self.ends[last]) - text_starts,
        )


def split_at_spaces(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    data, bounds = utf8_bytes(texts)
    return _words_from_mask(
        data, bounds, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters and digits.

    All non-ASCII characters count as letters, except Latin-1 symbols (U+0080 to U+00BF) and
    general and CJK punctuation (U+2000 to U+203F, U+3000 to U+303F).
    """
    data, bounds = utf8_bytes(texts)
    word_mask = is_alphanumeric(data) | (data >= 0x80)
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    word_mask[np.add.outer(symbols, [0, 1])] = word_mask[
        np.add.outer(punctuation, [0, 1, 2])
    ] = False
    words = _words_from_mask(data, bounds, word_mask)
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    codes = lowercased.indices.to_numpy()[words.codes]
    return replace(words, vocabulary=lowercased.dictionary, codes=codes)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    return _in_char_range(data | 0x20, "a", "z") | _in_char_range(data, "0", "9")


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _words_from_mask(
    data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    encoded = to_string_array(
        data[word_mask], sizes_to_bounds(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        ends,
        data,
        text_bounds,
    )
