"""Tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import tiktoken

# Pre-tokenization pattern for GPT-2-style vocabularies. The group allows everything
# except the lookahead to be matched without backtracking.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Chunks end just before whitespace, which is always a token boundary. Longer runs without whitespace are
# split at the limit, because BPE merging is quadratic in the run length.
_CHUNK_PATTERN = re.compile(r".{1,10000}(?:\Z|(?<=\S)(?=[ \n]))|.{10000}", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to ids. The end-of-text id is the highest id plus one."""

    ranks: dict[bytes, int]

    @classmethod
    def parse(cls, text: str) -> "Vocabulary":
        """Parse the contents of a ``.tiktoken`` file, which has one Base64-encoded token and its id per line."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, text.splitlines())
            }
        )

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class Tokenizer:
    def __init__(self, vocabulary: Vocabulary):
        self._encode = vocabulary.encoding().encode_ordinary
        self._end = vocabulary.end_of_text
        self._id_type = vocabulary.id_type

    def document(self, text: str) -> bytes:
        """Tokenize ``text``, append the end-of-text id and return the ids packed as bytes."""
        encoded_chunks = chain(
            map(self._encode, _CHUNK_PATTERN.findall(text)), [[self._end]]
        )
        return b"".join(
            np.array(ids, self._id_type).tobytes() for ids in encoded_chunks
        )
