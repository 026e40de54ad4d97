"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved states (Giesen, 2014).

Id ``i`` of a block belongs to lane ``i % lanes``. All lanes advance in lockstep and share one stream of
32-bit words. Every 512 steps a checkpoint records their states and the stream offset, so each segment
between two checkpoints can be decoded and verified independently. The block layout is little-endian:

    header       "rANS", then as uint32: CRC-32 of the frequencies, id count, lane count, steps between checkpoints
    checkpoints  each: word offset (uint32), CRC-32 of the segment's ids as uint32, a uint64 state per lane
    words        uint32
    trailer      CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from siftworks.errors import InputError

CHECKPOINT_STEPS = 512
MAX_LANES = 1024

_MAGIC = b"rANS"
_HEADER = "<4sIIII"
_HEADER_BYTES = 20
_TRAILER_BYTES = 4
# Between steps, every state is in [2^31, 2^63).
_LOWEST_STATE = 1 << 31
_STATE_BITS = 63
_WORD_BITS = 32


class FrequencyTable:
    """Id frequencies that sum to a power of two. An id with zero frequency cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = ids_checksum(self.frequencies)

    @classmethod
    def fit(cls, counts: np.ndarray) -> FrequencyTable:
        """Quantise counts to frequencies, giving at least 1 to every id that occurs."""
        n_used = np.count_nonzero(counts)
        total = 1 << max(int(n_used).bit_length() + 5, 12)
        frequencies = (counts / max(counts.sum(), 1) * (total - n_used)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def slot_ids(self) -> np.ndarray:
        """Lookup table from each slot in the cumulative frequency range to its id."""
        n_ids = len(self.frequencies)
        return np.repeat(
            np.arange(n_ids, dtype=np.min_scalar_type(n_ids)),
            self.frequencies.astype(np.int64),
        )


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a non-empty array of ids as a block."""
    lanes = min(MAX_LANES, 1 + len(ids) // (2 * CHECKPOINT_STEPS))
    segment_size = lanes * CHECKPOINT_STEPS
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_type(lanes))
    states = np.full(lanes, _LOWEST_STATE, np.uint64)
    streams = []
    for index in reversed(range(len(checkpoints))):
        segment = ids[index * segment_size : (index + 1) * segment_size]
        steps = np.pad(segment, (0, -len(segment) % lanes), "edge").reshape(-1, lanes)
        streams.insert(0, _encode_steps(steps, states, table))
        checkpoints[index] = (0, ids_checksum(segment), states)
    checkpoints["word"][1:] = np.cumsum([len(stream) for stream in streams[:-1]])
    header = struct.pack(
        _HEADER, _MAGIC, table.checksum, len(ids), lanes, CHECKPOINT_STEPS
    )
    body = b"".join(
        [header, checkpoints.tobytes(), *(stream.tobytes() for stream in streams)]
    )
    return body + _trailer(body)


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return a block's ids from ``start`` to ``stop`` (exclusive), decoding only the segments that contain them."""
    body = memoryview(block)[:-_TRAILER_BYTES]
    if len(body) < _HEADER_BYTES or _trailer(body) != block[-_TRAILER_BYTES:]:
        raise InputError("A block of token ids is damaged.")
    magic, table_checksum, n_ids, lanes, n_steps = struct.unpack_from(_HEADER, body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise InputError(
            "A block of token ids was written with another frequency table."
        )
    segment_size = lanes * n_steps
    stop = n_ids if stop is None else min(stop, n_ids)
    checkpoints = np.frombuffer(
        body, _checkpoint_type(lanes), -(-n_ids // segment_size), _HEADER_BYTES
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
    segments = [np.empty(0, np.int32)]
    for segment_start in range(start - start % segment_size, stop, segment_size):
        word_offset, checksum, states = checkpoints[segment_start // segment_size]
        ids = _decode_steps(
            min(segment_size, n_ids - segment_start),
            states.copy(),
            words[word_offset:],
            table,
        )
        if ids_checksum(ids) != checksum:
            raise InputError("Decoded token ids do not match their checksum.")
        segments.append(ids[max(start - segment_start, 0) : stop - segment_start])
    return np.concatenate(segments)


def _trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")


def _checkpoint_type(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])


def _encode_steps(
    steps: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode the steps in reverse, updating ``states`` in place. Return the emitted words in decoding order."""
    frequencies = table.frequencies[steps]
    emitted = []
    if not frequencies.all():
        raise InputError("A token id has no frequency in the table.")
    for frequency, start in zip(frequencies[::-1], table.starts[steps][::-1]):
        renorm_lanes = (states >> (_STATE_BITS - table.bits) >= frequency).nonzero()[0]
        emitted.append(states[renorm_lanes])
        states[renorm_lanes] = emitted[-1] >> _WORD_BITS
        states += states // frequency * ((1 << table.bits) - frequency) + start
    return np.concatenate(emitted[::-1]).astype("<u4")


def _decode_steps(
    n_ids: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    steps = np.empty((-(-n_ids // len(states)), len(states)), np.int64)
    n_read = 0
    for ids in steps:
        slots = states & ((1 << table.bits) - 1)
        ids[:] = table.slot_ids[slots.view(np.int64)]
        states = (
            table.frequencies[ids] * (states >> table.bits) + slots - table.starts[ids]
        )
        renorm_lanes = (states < _LOWEST_STATE).nonzero()[0]
        states[renorm_lanes] = (
            states[renorm_lanes] << _WORD_BITS
            | words[n_read : n_read + len(renorm_lanes)]
        )
        n_read += len(renorm_lanes)
    return steps.ravel()[:n_ids].astype(np.int32)
