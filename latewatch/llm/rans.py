"""A static range asymmetric numeral system (rANS) coder for one block of token ids.

Token ``i`` of a block belongs to lane ``i mod lanes``. Each lane has its own 64-bit state and all share one stream of
32-bit words, so a whole row of lanes is coded in one NumPy step (Duda 2013; Giesen 2014, "Interleaved entropy coders").

Block layout (little-endian)::

    header       magic, token count (u64), lanes (u32), rows of lanes between checkpoints (u32)
    checkpoints  each: word offset (u64), CRC-32 of the ids up to the next checkpoint (u32), lane states (u64)
    words        u32 each
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

LANES = 512
CHECKPOINT_ROWS = 512

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sQII")
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token frequencies quantized to a total of 2 ** ``bits`` slots. An id with no slots cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.bits = np.uint64(int(self.frequencies.sum()).bit_length() - 1)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Reserve one slot for each observed id and allocate the rest by the largest remainder method."""
        counts = (
            np.asarray(counts, np.float64) if np.any(counts) else np.ones(len(counts))
        )
        num_slots = 1 << (len(counts).bit_length() + 4)
        quotas = counts / counts.sum() * (num_slots - np.count_nonzero(counts))
        frequencies = quotas.astype(np.int64) + (counts > 0)
        frequencies[
            np.argsort(-(quotas % 1), kind="stable")[: num_slots - frequencies.sum()]
        ] += 1
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"),
            self.frequencies.astype(np.int64),
        )


def encode_block(
    ids: np.ndarray,
    table: FrequencyTable,
    lanes: int = LANES,
    rows: int = CHECKPOINT_ROWS,
) -> bytes:
    """Encode token ids into a block that needs only the frequency table to decode. Short blocks use fewer lanes."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes = max(1, min(lanes, -(-len(ids) // rows)))
    frequencies = table.frequencies[ids]
    first_slots = table.first_slots[ids]
    if not frequencies.all():
        raise ValueError("the frequency table has no slot for one of the ids")
    renorm_thresholds = frequencies << (np.uint64(63) - table.bits)

    stride = lanes * rows
    checkpoints = np.zeros(-(-len(ids) // stride), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND)
    words, words_written = [], 0
    # rANS is last-in, first-out, so encode the rows in reverse order.
    for row_start in reversed(range(0, len(ids), lanes)):
        row = slice(row_start, row_start + lanes)
        state = states[: len(ids) - row_start]
        renorm_lanes = (state >= renorm_thresholds[row]).nonzero()[0]
        words.append(state[renorm_lanes].astype("<u4").tobytes())
        words_written += len(renorm_lanes)
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequencies[row])
        state[:] = (quotient << table.bits) + remainder + first_slots[row]
        if row_start % stride == 0:
            checkpoints[row_start // stride] = (
                words_written,
                zlib.crc32(ids[row_start : row_start + stride]),
                states,
            )
    checkpoints["place"] = words_written - checkpoints["place"]
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(ids), lanes, rows),
            checkpoints.tobytes(),
            *reversed(words),
        ]
    )


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the token ids in ``[start, stop)``, decoding only the checkpoint segments that contain them."""
    try:
        magic, num_tokens, lanes, rows = _HEADER.unpack_from(block)
        if magic != _MAGIC:
            raise ValueError("it does not start like a block")
        stride = lanes * rows
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(lanes), -(-num_tokens // stride), _HEADER.size
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
        stop = num_tokens if stop is None else min(stop, num_tokens)
        segments = [
            _decode_segment(
                checkpoints[segment_start // stride],
                words,
                min(stride, num_tokens - segment_start),
                table,
            )
            for segment_start in range(start - start % stride, stop, stride)
        ]
    except (ValueError, ZeroDivisionError, struct.error) as error:
        raise CorruptBlockError(f"a block of token ids is damaged: {error}") from error
    return np.concatenate([np.empty(0, "<u4"), *segments])[start % stride :][
        : max(0, stop - start)
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, num_tokens: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].copy()
    word_offset = int(checkpoint["place"])
    slot_mask = (np.uint64(1) << table.bits) - np.uint64(1)
    ids = np.empty(num_tokens, "<u4")
    for row_start in range(0, num_tokens, len(states)):
        state = states[: num_tokens - row_start]
        slots = state & slot_mask
        ids[row_start : row_start + len(states)] = row_ids = table.id_of_slot.take(
            slots.view(np.int64)
        )
        state[:] = (
            table.frequencies.take(row_ids) * (state >> table.bits)
            + slots
            - table.first_slots.take(row_ids)
        )
        renorm_lanes = (state < _STATE_LOWER_BOUND).nonzero()[0]
        state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | words[
            word_offset : word_offset + len(renorm_lanes)
        ]
        word_offset += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint["crc32"]:
        raise ValueError("its ids do not match their checksum")
    return ids


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("place", "<u8"), ("crc32", "<u4"), ("states", "<u8", (lanes,))])
