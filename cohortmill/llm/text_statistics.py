"""Language-independent statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa

from cohortmill.llm.arrays import matrix_to_lists

_PROSE_PUNCTUATION = ".,;:'\"()-"
# Each class yields one statistic: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION.encode())
    ),
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
    *_BYTE_CLASSES,
)


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute :data:`STATISTICS` over each full UTF-8 text. All are 0 for null or blank text."""
    values = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(values, texts):
        content = text.as_py() or b""
        if words := content.lower().split():
            row[:] = _compute_statistics(content, words)
    return matrix_to_lists(values)


def _compute_statistics(text: bytes, words: list[bytes]) -> list[float]:
    """Return two log-scaled statistics followed by the ratios, in :data:`STATISTICS` order."""
    word_counts = Counter(words)
    trigrams = set(zip(words, islice(words, 1, None), islice(words, 2, None)))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        math.log1p(len(words)),
        math.log(len(text) / len(words)),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, islice(words, 1, None))) / len(words),
        1 - len(trigrams) / (len(words) - 2) if trigrams else 0,
        1 - len(set(lines)) / len(lines),
        sum(line[-1] not in b'.!?"' for line in lines) / len(lines),
        *(byte_counts @ _BYTE_CLASS_MATRIX / len(text)),
    ]
