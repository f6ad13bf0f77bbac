"""Token id compression with an adaptive context-mixing range coder.

Three predictors are mixed linearly: the frequencies of all ids so far (order 0), the id that
usually follows the previous id (order 1), and the id that followed the previous two (order 2). The
weights are learned online, separately for each predictor confidence state. The decoder replays
every update, so no model is stored, and each block starts with a fresh model.

A block's ids are split into *lanes* of consecutive ids. The lanes share the model but each has its
own range coder, so one step encodes the next id of every lane with a few vectorized operations.

Block layout (all integers are little-endian):

========  ==================================================================================
4 bytes   ``CMR1``
4 x u32   number of ids, vocabulary size, number of lanes, CRC-32 of the ids as u32
u16 each  number of code words per lane
u32 each  code words, concatenated in lane order
u32       CRC-32 of all preceding bytes
========  ==================================================================================
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from cohortmill.llm.arrays import lengths_to_offsets

MAGIC = b"CMR1"
IDS_PER_LANE = 512
FREQUENCY_BITS = 20
WEIGHT_BITS = 8
ORDER2_BITS = 18
MAX_VOCABULARY = 1 << (FREQUENCY_BITS - 1)
# Steps after which the order-0 frequencies are updated.
FREQUENCY_UPDATE_STEPS = (1, 4, 16, 48, 128, 256)

_HEADER = struct.Struct("<4s4I")
_SCALE_BITS = FREQUENCY_BITS + WEIGHT_BITS
_WORD = np.uint64(1 << 32)
_FULL_RANGE = np.uint64(2**64 - 1)


class CorruptBlockError(ValueError):
    """Raised when a block fails magic number or checksum validation."""


def compress(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress ``ids``, each in ``[0, vocabulary_size)``, into a self-contained block."""
    if not 0 < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(f"the vocabulary must have 1 to {MAX_VOCABULARY} ids")
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= vocabulary_size:
        raise ValueError("an id lies outside the vocabulary")
    num_lanes = max(-(-len(ids) // IDS_PER_LANE), 1)
    ids_by_lane = np.zeros((num_lanes, -(-len(ids) // num_lanes)), np.int32)
    ids_by_lane.ravel()[: len(ids)] = ids

    model = _MixtureModel(vocabulary_size, num_lanes)
    encoders = _Encoders(num_lanes)
    for step_ids in np.ascontiguousarray(ids_by_lane.T):
        model.predict()
        encoders.narrow(*model.interval(step_ids))
        model.learn(step_ids)
    word_counts, words = encoders.finish()
    header = _HEADER.pack(
        MAGIC, len(ids), vocabulary_size, num_lanes, zlib.crc32(ids.astype("<u4"))
    )
    body = header + word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into little-endian uint32 ids, verifying both checksums."""
    if (
        not block.startswith(MAGIC)
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, num_ids, vocabulary_size, num_lanes, checksum = _HEADER.unpack_from(block)
    word_counts = np.frombuffer(block, "<u2", num_lanes, _HEADER.size)
    words = np.frombuffer(block[_HEADER.size + word_counts.nbytes : -4], "<u4")

    model = _MixtureModel(vocabulary_size, num_lanes)
    decoders = _Decoders(word_counts, words)
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        step_ids[:] = model.id_at(decoders.points())
        decoders.narrow(*model.interval(step_ids))
        model.learn(step_ids)
    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


class _ContextPredictor:
    """Maps each context to a predicted id and a confidence from 0 to 3, packed into one integer.

    A hit increments the confidence and a miss decrements it; a miss at 0 replaces the prediction.
    """

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._entries = self._table.take(contexts)
        self.guess, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray) -> None:
        self.hit = hit = ids == self.guess
        entries = self._entries + (hit & (self.confidence < 3)) - ~hit
        self._table[self._contexts] = np.where(
            hit | (self.confidence > 0), entries, ids << 2
        )


class _MixtureModel:
    """Mixture model using integer intervals below 2 ** 28 to be deterministic across machines.

    Intervals are ordered by ascending id. Each covers the id's weighted order-0 frequency, preceded
    by the full weight of the order-1 and then the order-2 predictor if they predict that id.
    """

    _STATES = 32

    def __init__(self, vocabulary_size: int, num_lanes: int) -> None:
        self._order1 = _ContextPredictor(vocabulary_size)
        self._order2 = _ContextPredictor(1 << ORDER2_BITS)
        self._last = self._second_last = np.zeros(num_lanes, np.int64)
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        # Hit counts per state: neither predictor, order 1 only, order 2 only, both.
        self._outcomes = np.zeros((self._STATES, 4), np.int64)
        self._outcomes[:, 0] = 1
        self._steps = 0
        self._rescale_frequencies()
        self._rescale_weights()

    def predict(self) -> None:
        """Look up the predictions and weights for the next id of every lane."""
        context_hash = self._last * 0x9E3779B1 + self._second_last * 0x85EBCA77
        self._order1.predict(self._last)
        self._order2.predict(context_hash >> 13 & ((1 << ORDER2_BITS) - 1))
        predictions_match = self._order1.guess == self._order2.guess
        state = (
            self._order1.confidence << 3
            | self._order2.confidence << 1
            | predictions_match
        )
        self._state = state.astype(np.intp)
        self._mass1, self._mass2 = self._masses1.take(self._state), self._masses2.take(
            self._state
        )
        self._weight0 = (1 << WEIGHT_BITS) - (
            self._mass1 + self._mass2 >> FREQUENCY_BITS
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width for each lane's id."""
        index = ids.astype(np.intp)
        start = self._starts.take(index) * self._weight0
        width = self._frequencies.take(index) * self._weight0
        for prediction, mass in (
            (self._order1.guess, self._mass1),
            (self._order2.guess, self._mass2),
        ):
            start += mass * (prediction < ids)
            width += mass * (prediction == ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's point."""
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        start1 = self._starts.take(pred1) * self._weight0 + self._mass2 * (
            pred2 < pred1
        )
        start2 = self._starts.take(pred2) * self._weight0 + self._mass1 * (
            pred1 <= pred2
        )
        predictor_mass = np.minimum(np.maximum(points, start1) - start1, self._mass1)
        predictor_mass += np.minimum(np.maximum(points, start2) - start2, self._mass2)
        if self._id_of_slot is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_of_slot = np.repeat(ids, self._frequencies)
        return self._id_of_slot.take((points - predictor_mass) // self._weight0)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the observed ids."""
        self._order1.learn(ids)
        self._order2.learn(ids)
        self._second_last, self._last = self._last, ids.astype(np.int64)
        self._steps += 1
        if self._steps < 16 or self._steps % 4 == 0:
            outcome = self._state * 4 + self._order1.hit + 2 * self._order2.hit
            self._outcomes += np.bincount(
                outcome, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._rescale_weights()
        if self._steps <= FREQUENCY_UPDATE_STEPS[-1]:
            self._uncounted.append(ids)
        if self._steps in FREQUENCY_UPDATE_STEPS:
            recent_ids, self._uncounted = np.concatenate(self._uncounted), []
            self._counts += np.bincount(recent_ids, minlength=len(self._counts))
            self._rescale_frequencies()

    def _rescale_frequencies(self) -> None:
        """Normalize frequencies with a pseudocount of 1/32, giving every id at least one slot."""
        smoothed_counts = 32 * self._counts + 1
        free_slots = (1 << FREQUENCY_BITS) - len(smoothed_counts)
        self._frequencies = (
            1 + smoothed_counts * free_slots // smoothed_counts.sum()
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_of_slot = None

    def _rescale_weights(self) -> None:
        """Weight each predictor by its recent hit rate. Order 0 keeps a weight of at least 1."""
        total = self._outcomes.sum(axis=1)
        max_weight = (1 << WEIGHT_BITS) - 1
        hits1 = self._outcomes[:, 1]
        hits2 = self._outcomes[:, 2] + self._outcomes[:, 3]
        self._masses1 = (max_weight * hits1 // total << FREQUENCY_BITS).astype(np.int32)
        self._masses2 = (max_weight * hits2 // total << FREQUENCY_BITS).astype(np.int32)
        self._outcomes -= self._outcomes >> 4


class _Encoders:
    """One range encoder per lane, with a 64-bit range renormalized 32 bits at a time.

    A carry out of ``low`` is stored in bit 32 of the next word and propagated to earlier words
    when encoding finishes.
    """

    def __init__(self, num_lanes: int) -> None:
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, _FULL_RANGE)
        self._carry = np.zeros(num_lanes, bool)
        self._emitted: list[tuple[np.ndarray, np.ndarray]] = []

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self._range >> _SCALE_BITS
        offset = unit * start
        self._low += offset
        self._carry |= self._low < offset
        self._range = unit * width
        self._emit(np.flatnonzero(self._range < _WORD))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoders and return the word count per lane and all words in lane order."""
        for _ in range(2):
            self._emit(np.arange(len(self._low)))
        word_counts = np.bincount(np.concatenate([lanes for lanes, _ in self._emitted]))
        cursors = lengths_to_offsets(word_counts)
        words = np.empty(cursors[-1], np.uint64)
        for lanes, emitted in self._emitted:
            positions = cursors[lanes]
            words[positions], cursors[lanes] = emitted, positions + 1
        while len(carry_indices := np.flatnonzero(words >= _WORD)):
            words[carry_indices] -= _WORD
            words[carry_indices - 1] += 1
        return word_counts, words

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        self._emitted.append(
            (lanes, low >> 32 | self._carry[lanes].astype(np.uint64) << 32)
        )
        self._low[lanes] = low << 32
        self._range[lanes] <<= 32
        self._carry[lanes] = False


class _Decoders:
    """One range decoder per lane, tracking the code value's offset from the encoder's ``low``."""

    def __init__(self, word_counts: np.ndarray, words: np.ndarray) -> None:
        lane_starts = lengths_to_offsets(word_counts)[:-1]
        self._words = words
        self._cursors = lane_starts + 2
        self._above = (
            words[lane_starts].astype(np.uint64) << 32 | words[lane_starts + 1]
        )
        self._range = np.full(len(lane_starts), _FULL_RANGE)

    def points(self) -> np.ndarray:
        """Return each lane's code value on the model's cumulative frequency scale."""
        self._unit = self._range >> _SCALE_BITS
        return (self._above // self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._above -= self._unit * start
        self._range = self._unit * width
        lanes = np.flatnonzero(self._range < _WORD)
        cursors = self._cursors[lanes]
        self._above[lanes] = self._above[lanes] << 32 | self._words[cursors]
        self._range[lanes] <<= 32
        self._cursors[lanes] = cursors + 1
