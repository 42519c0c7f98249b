"""An adaptive context-mixing range coder for one block of token ids.

The ids are split into contiguous lanes, which are coded in lockstep so that each step is a few vectorized operations.
Each lane has its own range coder. All lanes share one model, which is reset for each block and updated with every
coded id. The model is never serialized and uses only integer arithmetic, so the decoder reconstructs it exactly on
any machine.

Binary layout (little-endian)::

    uint32  number of ids          uint32  alphabet size in bytes
    bytes   alphabet: a zlib-compressed bitmap of the ids present
    uint16  word count per lane    uint32  encoded words, concatenated in lane order
"""

import struct
import zlib

import numpy as np

# Exclusive upper bound on token ids.
ID_LIMIT = 1 << 20

_HEADER = struct.Struct("<II")
_LANE_IDS = 512
_WORD_BITS = 32
_WORD = 1 << _WORD_BITS

_WEIGHT_BITS = 10
_PAIR_BITS = 20
_SYMBOL_BITS = 20
_CONFIDENCES = 8
_REFRESH_STEPS = 32


class _MixingModel:
    """Predicts each lane's next symbol from a weighted mix of order-0, order-1 and order-2 models.

    Order 0 uses the observed symbol frequencies. Orders 1 and 2 each predict a single symbol with a confidence level:
    the majority successor of the previous one or two symbols. The mixing weights track past accuracy at the same
    confidence levels. A symbol's interval is its order-0 share plus the weight of each model that predicts it.
    """

    def __init__(self, num_symbols: int, num_lanes: int) -> None:
        self._share_bits = min(num_symbols.bit_length() + 4, _SYMBOL_BITS + 1)
        self.bits = self._share_bits + _WEIGHT_BITS
        self._counts = np.zeros(num_symbols, np.int64)
        self._tables = np.zeros(num_symbols, np.int32), np.zeros(
            1 << _PAIR_BITS, np.int32
        )
        self._outcomes = np.ones((2 * _CONFIDENCES**2, 3), np.int64)
        self._contexts = np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width for each lane's symbol, scaled to a total of ``2 ** bits``."""
        start = self._base * self._starts[symbols]
        width = self._base * self._shares[symbols]
        for prediction, boost in zip(self._guesses, self._boosts):
            start += boost * (prediction < symbols)
            width += boost * (prediction == symbols)
        return start.view(np.uint64), width.view(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point.

        Subtracting the order-1 and order-2 weights reduces the search to an order-0 table lookup.
        """
        (order1, order2), (order1_boost, order2_boost) = self._guesses, self._boosts
        order1_start = self._base * self._starts[order1] + order2_boost * (
            order2 < order1
        )
        order2_start = self._base * self._starts[order2] + order1_boost * (
            order1 <= order2
        )
        offsets = np.minimum(np.maximum(points - order1_start, 0), order1_boost)
        offsets += np.minimum(np.maximum(points - order2_start, 0), order2_boost)
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._shares), dtype=np.int32), self._shares
            )
        return self._owners[
            (points - offsets).astype(np.uint32) // self._base.astype(np.uint32)
        ].astype(np.int64)

    def advance(self, symbols: np.ndarray) -> None:
        """Update the model with the observed symbols and compute the next predictions."""
        hits = [prediction == symbols for prediction in self._guesses]
        for table, context, prediction, confidence, hit in zip(
            self._tables, self._contexts, self._guesses, self._confidences, hits
        ):
            confidence = np.minimum(confidence + 2 * hit - 1, _CONFIDENCES - 1)
            entries = np.where(
                confidence < 0, symbols, confidence << _SYMBOL_BITS | prediction
            ).astype(np.int32)
            # When lanes share a context, keep the highest-confidence entry regardless of write order.
            table[context] = 0
            np.maximum.at(table, context, entries)
        self._unlearned.append(
            (symbols, 3 * self._states + np.maximum(hits[0], 2 * hits[1]))
        )
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_STEPS == 0:
            self._refresh()
        pair_hashes = (self._contexts[0] * 0x9E3779B1 >> 8) + symbols & (
            1 << _PAIR_BITS
        ) - 1
        self._contexts = symbols, pair_hashes
        self._predict()

    def _predict(self) -> None:
        entries = [
            table[context].astype(np.int64)
            for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = order1, order2 = [
            entry & (1 << _SYMBOL_BITS) - 1 for entry in entries
        ]
        self._confidences = [entry >> _SYMBOL_BITS for entry in entries]
        self._states = (
            self._confidences[0] * _CONFIDENCES + self._confidences[1]
        ) * 2 + (order1 == order2)
        self._base, *self._boosts = (weights[self._states] for weights in self._weights)

    def _refresh(self) -> None:
        """Recompute the order-0 shares and mixing weights. Symbol shares and base weights are always positive."""
        if self._unlearned:
            symbols, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 3)
            self._unlearned.clear()
        total_shares = 1 << self._share_bits
        smoothed_counts = 4 * self._counts + 1
        self._shares = (
            1
            + smoothed_counts
            * (total_shares - len(smoothed_counts))
            // smoothed_counts.sum()
        )
        self._shares[smoothed_counts.argmax()] += total_shares - self._shares.sum()
        self._starts = np.cumsum(self._shares) - self._shares
        self._owners = None
        total_weight = 1 << _WEIGHT_BITS
        _, order1, order2 = (
            self._outcomes.T * (total_weight - 1) // self._outcomes.sum(axis=1)
        )
        self._weights = (
            total_weight - order1 - order2,
            order1 << self._share_bits,
            order2 << self._share_bits,
        )


def encode(ids: np.ndarray) -> bytes:
    """Range-encode a non-empty array of token ids."""
    if ids.max() >= ID_LIMIT:
        raise ValueError(f"ids must be below {ID_LIMIT}")
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    num_lanes, num_steps = _lane_shape(len(ids))
    grid = np.zeros(num_lanes * num_steps, np.int32)
    grid[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]

    model = _MixingModel(int(is_present.sum()), num_lanes)
    low, span = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _WORD**2 - 1, np.uint64
    )
    # Word ``k`` of a lane is stored at ``k * num_lanes + lane``. ``cursors`` holds each lane's next write position.
    words = np.zeros((num_steps + 2) * num_lanes, np.uint64)
    cursors = np.arange(num_lanes)

    def emit_words(lanes: np.ndarray) -> None:
        words[cursors[lanes]] = low[lanes] >> _WORD_BITS
        cursors[lanes] += num_lanes
        low[lanes] <<= _WORD_BITS
        span[lanes] <<= _WORD_BITS

    for row in np.ascontiguousarray(grid.reshape(num_lanes, num_steps).T):
        symbols = row.astype(np.int64)
        start, width = model.interval(symbols)
        span >>= model.bits
        start *= span
        low += start
        words[cursors[low < start] - num_lanes] += 1
        span *= width
        emit_words(np.flatnonzero(span < _WORD))
        model.advance(symbols)
    for _ in range(2):
        emit_words(np.arange(num_lanes))
    while len(overflowed := np.flatnonzero(words >= _WORD)):
        words[overflowed] -= _WORD
        words[overflowed - num_lanes] += 1

    counts = cursors // num_lanes
    payload = (
        words.reshape(-1, num_lanes)[: counts.max()]
        .astype("<u4")
        .T[np.arange(counts.max()) < counts[:, None]]
    )
    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    return (
        _HEADER.pack(len(ids), len(alphabet))
        + alphabet
        + counts.astype("<u2").tobytes()
        + payload.tobytes()
    )


def decode(data: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` back into token ids."""
    num_ids, alphabet_bytes = _HEADER.unpack_from(data)
    num_lanes, num_steps = _lane_shape(num_ids)
    counts_pos = _HEADER.size + alphabet_bytes
    alphabet = np.flatnonzero(
        np.unpackbits(
            np.frombuffer(zlib.decompress(data[_HEADER.size : counts_pos]), np.uint8)
        )
    )
    counts = np.frombuffer(data, "<u2", num_lanes, counts_pos).astype(np.int64)
    words = np.frombuffer(data, "<u4", offset=counts_pos + 2 * num_lanes).astype(
        np.uint64
    )

    model = _MixingModel(len(alphabet), num_lanes)
    cursors = np.cumsum(counts) - counts + 2
    code = words[cursors - 2] << _WORD_BITS | words[cursors - 1]
    span = np.full(num_lanes, _WORD**2 - 1, np.uint64)
    grid = np.empty((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        span >>= model.bits
        symbols = model.symbols_at((code // span).view(np.int64))
        start, width = model.interval(symbols)
        code -= start * span
        span *= width
        refill_lanes = np.flatnonzero(span < _WORD)
        code[refill_lanes] = (
            code[refill_lanes] << _WORD_BITS | words[cursors[refill_lanes]]
        )
        span[refill_lanes] <<= _WORD_BITS
        cursors[refill_lanes] += 1
        grid[step] = alphabet[symbols]
        model.advance(symbols)
    return grid.T.ravel()[:num_ids]


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and ids per lane. Trailing lanes are padded with the smallest id."""
    num_lanes = -(-num_ids // _LANE_IDS)
    return num_lanes, -(-num_ids // num_lanes)
