"""Vectorized word tokenization and hashing for batches of texts, with no Python object per word."""

from collections.abc import Sequence

import numpy as np

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


class TokenizedTexts:
    """The words of ``texts``, indexed consecutively across the whole batch.

    ``translation_table`` is a ``bytes.translate`` table that maps separators to spaces.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first_words = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first_words)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. Distinct words can collide."""
        byte_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (self.ends - self.starts).astype(np.uint64)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        prefixes = byte_windows[self.starts] << excess_bits
        suffixes = byte_windows[np.maximum(self.ends - 8, self.starts)] << excess_bits
        return mix64(mix64(prefixes + lengths) + suffixes)

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash every n-gram of ``ngram_size`` words, including those that cross text boundaries."""
        ngram_hashes = np.zeros(max(len(self.hashes) - ngram_size + 1, 0), np.uint64)
        for offset in range(ngram_size):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes += self.hashes[offset : offset + len(ngram_hashes)]
        return ngram_hashes

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))
