"""Token ids of texts under a word-level BPE vocabulary that drops white space.

White space always separates the tokens of such a vocabulary, so the ids of a
text are the ids of its white-space separated chunks in order. Chunks repeat,
so each worker encodes a chunk once and keeps its ids.
"""

from __future__ import annotations

import os
import re
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

#: chunks a worker remembers, at about 200 bytes each; later ones are encoded whenever they occur
MAX_CACHED = 300_000

#: str.split() also cuts at these control characters, which the vocabulary treats as symbols
SEPARATORS = re.compile("[\x1c-\x1f]")
OTHER_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


_kept: dict[str, object] = {}


def kept_by_worker(job: str, make):
    """What ``make()`` returned for this job in this worker, so that later tasks find its cache warm."""
    if job not in _kept:
        _kept.clear()
        _kept[job] = make()
    return _kept[job]


def forget_kept() -> None:
    """Free what earlier jobs left in this worker, which Spark reuses for later ones."""
    _kept.clear()


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def chunks(text: str) -> list[str]:
    """The white-space separated chunks of a text."""
    if SEPARATORS.search(text):
        return [chunk for chunk in OTHER_SPACE.split(text) if chunk]
    return text.split()


#: how byte-level vocabularies write the 256 bytes: visible characters as themselves, others from 256 on
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class ChunkIds(dict):
    """chunk -> its token ids as little-endian unsigned 32-bit integers.

    A word of letters goes straight to the vocabulary's merges in lower case,
    and a full stop or comma after it is looked up by itself.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(".,")
        lower = word.lower()
        # a sigma's lower case depends on its place in Python, but not in the vocabulary
        if word.isalpha() and lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
            if chunk != lower:
                ids = self[lower] + (self[chunk[len(word):]] if chunk != word else b"")
            else:
                letters = chunk.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(letters))
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < MAX_CACHED and len(chunk) < 100:
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, chunks(text or "")))
