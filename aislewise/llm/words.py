"""Tokenize blocks of texts into dictionary-encoded arrays, so that each distinct word is processed only once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislewise.llm.tasks import to_python_values


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text `i` are `vocabulary[codes[starts[i]:starts[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.starts)

    def text_index(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), self.counts())

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word `values` by one position, filling with zero at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.starts[:-1][self.counts() > 0]] = 0
        return shifted


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercased runs of Unicode letters and combining marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    return _tokenize(normalized, string.ascii_letters)


def tokenize_ascii_folded(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, ASCII digits and non-ASCII characters, lowercasing only A-Z."""
    return _tokenize(texts, string.ascii_letters + string.digits)


def _tokenize(texts: pa.Array, ascii_word_chars: str) -> TokenizedTexts:
    translation_table = bytes(
        byte if byte > 0x7F or chr(byte) in ascii_word_chars else 0x20
        for byte in range(256)
    ).lower()
    normalized = pa.array(
        [
            text.translate(translation_table)
            for text in to_python_values(texts.cast(pa.binary()))
        ],
        pa.binary(),
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    # Splitting produces an empty token when a text starts or ends with a separator.
    is_non_empty = pc.not_equal(tokens.values, "")
    empty_indices = np.flatnonzero(~is_non_empty.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy()
    encoded = tokens.values.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_values(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )
