"""Statistics of texts, computed once for each text from whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vitrine.llm.words import WHITE, TextSlice, text_slices, window_hashes

#: characters that carry markup or noise rather than prose
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
              "n_echo_words", "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_marks",
              "n_sentence_ends", "n_wide_chars")


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: statistics that count the bytes of one class
CLASSES = {
    "n_symbols": _table(SYMBOLS),
    "word_chars": ~WHITE & ((np.arange(256) & 0xC0) != 0x80),  # first bytes of characters
    "n_upper": _table(bytes(range(65, 91))),
    "n_lower": _table(bytes(range(97, 123))),
    "n_digits": _table(b"0123456789"),
    "n_marks": _table(b"!?\"'()[]{}=+/\\_~^@`"),
    "n_sentence_ends": _table(b"."),
    "n_wide_chars": np.arange(256) >= 0xC0,
}


def _covered(repeated: np.ndarray, size: int) -> int:
    """Words that lie in at least one repeated window."""
    inside = np.zeros(len(repeated) + size - 1, bool)
    for k in range(size):
        inside[k:k + len(repeated)] |= repeated
    return int(inside.sum())


def _of_slice(part: TextSlice) -> dict[str, np.ndarray]:
    out = {name: np.zeros(part.count, np.int64) for name in STATISTICS}
    out["n_words"] = np.diff(part.of)
    for name, table in CLASSES.items():
        found = np.concatenate([[0], np.cumsum(table[part.data])])
        out[name] = found[part.at[1:]] - found[part.at[:-1]]
    hashes = part.hashes()
    for row in range(part.count):
        words = hashes[part.of[row]:part.of[row + 1]]
        if not len(words):
            continue
        out["n_distinct_words"][row] = len(np.unique(words))
        out["n_echo_words"][row] = np.count_nonzero(words[1:] == words[:-1])
        if len(words) > 3:
            _, which, seen = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
            if len(seen) < len(which):
                out["n_repeat_words"][row] = _covered(seen[which] > 1, 3)
        lines = [line for line in part.data[part.at[row]:part.at[row + 1]].tobytes().split(b"\n")
                 if line.strip(b" \t\r\v\f")]
        out["n_lines"][row] = len(lines)
        out["n_dup_lines"][row] = len(lines) - len(set(lines))
    return out


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """One int64 array for each name in STATISTICS; a null text has the statistics of an empty one.

    ``word_chars`` counts the characters inside words; ``n_dup_lines`` the lines with a word that
    equal an earlier line; ``n_repeat_words`` the words inside three-word windows that occur at
    least twice in the text; ``n_echo_words`` the words equal to the word before.
    """
    parts = [_of_slice(part) for part in text_slices(texts)]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, np.int64)
            for name in STATISTICS}
