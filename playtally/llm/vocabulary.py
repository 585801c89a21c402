"""A byte-level BPE vocabulary that is loaded on the driver and broadcast to executors."""

import base64
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tiktoken import Encoding

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization regex applied before BPE merges. Whitespace is matched in bounded chunks
# because very long runs overflow the regex engine's stack.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s{1,4096}(?!\S)|\s"


class Vocabulary:
    """The tokens of a ``.tiktoken`` rank file, followed by ``END_OF_TEXT`` and ``special_tokens``.

    The file defaults to ``DEFAULT_RANKS_FILE`` in the directory set by the ``TOKENIZER_DIR``
    environment variable.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str | None = None,
        special_tokens: Sequence[str] = (),
    ) -> None:
        ranks_path = Path(
            ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = map(bytes.split, ranks_path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.special_ids = {
            token: token_id
            for token_id, token in enumerate([END_OF_TEXT, *special_tokens], len(ranks))
        }
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._loaded: tuple[Encoding, np.ndarray] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_loaded": None}

    def encode_plain(self, text: str) -> list[int]:
        """Encode text to token ids, treating special token strings as ordinary text."""
        return self._load()[0].encode_ordinary(text)

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode text, allowing special tokens, and return the token ids and byte offsets.

        The offsets mark the start of each token, followed by the end of the text.
        """
        encoding, token_lengths = self._load()
        token_ids = encoding.encode_to_numpy(text, allowed_special="all")
        return token_ids.view(np.int32), np.append(0, token_lengths[token_ids].cumsum())

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids to text. Raises an error if they do not form valid UTF-8."""
        return self._load()[0].decode(token_ids.tolist(), errors="strict")

    def _load(self) -> tuple[Encoding, np.ndarray]:
        if self._loaded is None:
            ranks = self._ranks.value
            special_ids = self.special_ids
            encoding = Encoding(
                "",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_ids,
            )
            tokens = [*sorted(ranks, key=ranks.get), *map(str.encode, special_ids)]
            self._loaded = encoding, np.fromiter(map(len, tokens), np.int64)
        return self._loaded
