"""Text signals for the quality classifier: measures for its rules and features for its scorer."""

import numpy as np

from playtally.llm.words import TokenizedTexts, mix64

MEASURES_SCHEMA = """words double, letters double, capitals double, symbols double, digits double,
    wordlike double, shouted double, decorated double, short double, stops double,
    stutters double, repeats double, echoes double"""

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_REPEAT_NGRAM_SIZE = 4
_MAX_SHAPE_LENGTH = 12


def _classify_char(char: str) -> int:
    """Return the character class. Non-ASCII bytes count as lowercase, so no script is penalized."""
    class_checks = {
        _SPACE: char == " ",
        _LOWER: not char.isascii() or char.islower(),
        _UPPER: char.isupper(),
        _DIGIT: char.isdigit(),
        _STOP: char in ".?!",
        _PAUSE: char in ",;:'\"()-",
    }
    return next(
        (char_class for char_class, matches in class_checks.items() if matches), _SYMBOL
    )


_CHAR_CLASS_TABLE = bytes(_classify_char(chr(code)) for code in range(256))


class TextSignals:
    """Quality signals for a batch of full texts, vectorized over all their words.

    Lines are deduplicated within each text first: repeated lines can be fixed by removing them,
    and the rest of the text may still be good.
    """

    def __init__(self, texts: list[bytes]) -> None:
        texts = [b"\n".join(dict.fromkeys(text.split(b"\n"))) for text in texts]
        self.words = words = TokenizedTexts(texts, _WHITESPACE_TABLE)
        self._kinds = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)
        self._lengths = words.ends - words.starts
        self._first, self._second = (
            self._kinds[words.starts],
            self._kinds[words.starts + 1],
        )
        self._last, self._second_last = (
            self._kinds[words.ends - 1],
            self._kinds[words.ends - 2],
        )

    def measures(self) -> list[np.ndarray]:
        """Return the ``MEASURES_SCHEMA`` columns: word count, byte fractions and word fractions."""
        words, char_classes = self.words, self._kinds
        byte_flags = [
            (char_classes == _LOWER) | (char_classes == _UPPER),
            char_classes == _UPPER,
            char_classes == _SYMBOL,
            char_classes == _DIGIT,
        ]
        word_flags = [
            (self._first <= _UPPER)
            | ((self._second >= _LOWER) & (self._second <= _UPPER)),
            (self._first == _UPPER) & (self._second == _UPPER),
            (self._last >= _STOP) & (self._second_last >= _STOP),
            (self._lengths <= 3) & (self._last == _LOWER),
            (self._last == _STOP) & (self._second_last < _STOP),
            self._pairs() == 0,
            self._seen_before(words.hashes),
            self._echoes(),
        ]
        num_bytes = np.maximum(words.totals(self._lengths), 1)
        num_words = np.maximum(words.counts, 1)
        starts = words.text_starts[:-1]
        return [
            words.counts.astype(float),
            *(
                np.add.reduceat(flags, starts, dtype=np.uint32) / num_bytes
                for flags in byte_flags
            ),
            *(words.totals(flags) / num_words for flags in word_flags),
        ]

    def features(self, hash_bits: int) -> list[np.ndarray]:
        """Return per-word hashed feature arrays: unigram, bigram, shape, ending and repetition."""
        shape = np.minimum(self._lengths, _MAX_SHAPE_LENGTH)
        for char_classes in (self._first, self._second, self._second_last, self._last):
            shape = shape * 8 + char_classes
        ending = -1 - (self._second_last * 8 + self._last).astype(np.int64)
        repetition = 1 + self._echoes()
        derived_hashes = [
            mix64(values.astype(np.uint64)) for values in (shape, ending, repetition)
        ]
        hashes = [self.words.hashes, self._pairs(), *derived_hashes]
        return [
            (values >> np.uint64(64 - hash_bits)).view(np.int64) for values in hashes
        ]

    def _pairs(self) -> np.ndarray:
        """Return the bigram hash of each word and its predecessor, which is 0 if they are equal."""
        previous_hashes = np.roll(self.words.hashes, 1)
        previous_hashes[self.words.first_words[:-1][self.words.counts > 0]] = 0
        return self.words.hashes ^ previous_hashes

    def _echoes(self) -> np.ndarray:
        """Return flags with one set for each repeat of a word n-gram within a text."""
        text_indices = self.words.owners
        ngram_hashes = self.words.gram_hashes(_REPEAT_NGRAM_SIZE)
        keys = mix64(np.arange(len(text_indices), dtype=np.uint64))
        in_same_text = (
            text_indices[: len(ngram_hashes)] == text_indices[_REPEAT_NGRAM_SIZE - 1 :]
        )
        np.copyto(keys[: len(ngram_hashes)], ngram_hashes, where=in_same_text)
        return self._seen_before(keys)

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        """Flag duplicate hashes within each text. Flags are grouped by text, not in word order."""
        keys = np.sort(
            (self.words.owners << 44) | (hashes >> np.uint64(20)).view(np.int64)
        )
        return np.diff(keys, prepend=-1) == 0
