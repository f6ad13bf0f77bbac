"""Apply a ``tokenizers`` tokenizer to Arrow arrays, caching the encoding of each word.

Common BPE tokenizers never merge across certain boundaries, such as the start of a word. Texts are
split there, each distinct piece is encoded by the library once per worker, and the cached ids are
concatenated. A probe text checks whether splitting is safe and the tokenizer is case-insensitive.
A text is encoded unsplit if splitting is unsafe or if it contains an added token.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortmill.llm.arrays import to_list_array, flatten_bytes
from cohortmill.llm.piece_cache import PieceCache

# Bytes of text a task encodes at once.
BATCH_BYTES = 1 << 20

_LETTER = 1
_PUNCTUATION = 2
_VISIBLE = 4
_BLANK = 8
_STARTS_VISIBLE = 16
_VISIBLE_ASCII = string.ascii_letters + string.digits + string.punctuation
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's  A\tTest,\n\n of  Cuts \r\nWE'LL See É. J̌ 12 x1 " + "".join(
    f"Ab{mark}cD {mark}{mark} z{mark}\n" for mark in string.punctuation
)


def broadcast_tokenizer(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """Broadcast a tokenizer file's contents so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """Return the codec for a tokenizer definition, cached per worker and reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)


class Codec:
    """Encodes without special tokens, truncation or padding, and decodes keeping every token."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self.added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spellings = pa.array(
            map(tokenizer.id_to_token, range(self.vocabulary_size))
        )
        self._known = PieceCache(self._encode_each)
        probe = pa.array([_PROBE_TEXT])
        expected = [self.encode_one(_PROBE_TEXT)]
        self._may_cut = (
            self._encode_pieces(probe, fold_case=False).to_pylist() == expected
        )
        self._may_fold = (
            self._encode_pieces(probe, fold_case=True).to_pylist() == expected
        )

    def encode_one(self, text: str) -> list[int]:
        """Encode a single text, bypassing the cache."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of 32-bit token ids. Nulls are treated as empty."""
        needs_fallback = self._spell_added_tokens(texts) | (not self._may_cut)
        if not needs_fallback.any():
            return self._encode_pieces(texts, self._may_fold)
        fallback_ids = self._encode_each(
            texts.filter(needs_fallback).fill_null("").to_pylist()
        )
        ids = pa.concat_arrays(
            [
                self._encode_pieces(texts.filter(~needs_fallback), self._may_fold),
                fallback_ids,
            ]
        )
        return ids.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of in-vocabulary token ids to text."""
        if self._tokenizer.decoder is not None:
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        # Without a decoder, the library just joins the tokens with spaces.
        offsets = ids.offsets.to_numpy()
        tokens = self._spellings.take(ids.flatten())
        return pc.binary_join(to_list_array(tokens, offsets - offsets[0]), " ")

    def _spell_added_tokens(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that may contain an added token, ignoring ASCII case."""
        content, offsets = flatten_bytes(texts)
        lowered = content.tobytes().lower()
        has_added_token = np.zeros(len(texts), bool)
        for token in (token.encode().lower() for token in self.added_tokens):
            position = lowered.find(token)
            while position >= 0:
                row = np.searchsorted(offsets, position, side="right") - 1
                has_added_token[row] = True
                position = lowered.find(token, offsets[row + 1])
        return has_added_token

    def _encode_pieces(self, texts: pa.Array, fold_case: bool) -> pa.Array:
        content, offsets = flatten_bytes(texts)
        split_points = _find_split_points(content, offsets)
        ids = self._known.ids_of(
            _lowercase_ascii(content) if fold_case else content, split_points
        )
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        """Encode texts without the cache, in small batches because the encodings are large."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids, offsets = [], [0]
        for start in range(0, len(texts), 128):
            for encoding in encode(texts[start : start + 128]):
                ids += encoding.ids
                offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))


def _build_byte_classes() -> bytes:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(string.ascii_letters.encode())] |= _LETTER
    byte_classes[list(string.punctuation.encode())] |= _PUNCTUATION
    byte_classes[list(_VISIBLE_ASCII.encode())] |= _VISIBLE | _STARTS_VISIBLE
    byte_classes[list(string.whitespace.encode())] |= _BLANK
    byte_classes[
        [lead for lead in range(0xC2, 0xF5) if lead not in _WHITESPACE_LEAD_BYTES]
    ] |= _STARTS_VISIBLE
    return byte_classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def _find_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, letter-to-punctuation transitions, word ends and leading spaces."""
    byte_classes = np.frombuffer(content.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = (prev_class & _LETTER != 0) & (next_class & _PUNCTUATION != 0)
    is_split[1:-1] |= (prev_class & _VISIBLE != 0) & (next_class & _BLANK != 0)
    is_split[:-2] |= (content[:-1] == ord(" ")) & (next_class & _STARTS_VISIBLE != 0)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _lowercase_ascii(content: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, except where the next character might be a combining mark."""
    should_lower = (content >= ord("A")) & (content <= ord("Z"))
    # Combining marks start at U+0300, whose UTF-8 lead byte is 0xCC.
    should_lower[:-1] &= content[1:] < 0xCC
    return content | should_lower.view(np.uint8) << 5
