"""Token ids of texts, with a cache of word encodings.

The byte-level vocabularies never join a word with the space after it, so a
text can be encoded piece by piece between single spaces.  Most pieces repeat,
and a repeated piece is one dictionary look-up.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

from clickloom._tasks import ship_with_tasks

ship_with_tasks(__name__)

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The one text that is a token of its own; its id follows those of the vocabulary.
END_OF_TEXT = "<|endoftext|>"
KEPT_WORDS = 600_000
KEPT_LENGTH = 40


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the default vocabulary in ``folder`` (default: the folder that
    ``TOKENIZER_DIR`` names).  Every executor must find it under this path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class _Inseparable(Exception):
    """White space next to a space: the text has to be encoded as a whole."""


class WordIds(dict):
    """Ids, as little-endian 32-bit bytes, of words that follow a space."""

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encoding = Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = (self.encoding.max_token_value + 1).to_bytes(4, "little")

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` without special tokens; their names are plain text."""
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return self._whole(text)
        if len(self) > KEPT_WORDS:
            self.clear()
        try:
            return self._whole(first) + b"".join(map(self.__getitem__, words))
        except _Inseparable:
            return self._whole(text)

    def encode_document(self, text: str) -> bytes:
        """Ids of ``text``, in which ``END_OF_TEXT`` is a token."""
        return self.end_of_text.join(map(self.encode, text.split(END_OF_TEXT)))

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Inseparable
        ids = self._whole(" " + word)
        if len(word) <= KEPT_LENGTH:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder of a vocabulary file, one for each Python worker."""
    return WordIds(path)
