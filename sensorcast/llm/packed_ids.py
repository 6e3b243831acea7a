"""A compact form for token ids: patched frame-of-reference blocks.

Each block holds ``BLOCK`` ids as offsets from its least id, packed at one width.
The width is that of a percentile of the offsets. The few wider ones keep their
low bits in place, and a list of exceptions holds their places and full offsets.
A block is, in little-endian order: least id (4 bytes), width (1), an empty byte,
number of exceptions (2), packed words of 8 bytes, places (2 each), offsets (4 each).
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
#: The share of offsets that fits the width; of these, the one that gives the smallest block is taken.
PERCENTILES = (90, 95, 98, 100)

_HEAD = struct.Struct("<IBxH")
_LANES = BLOCK // 64
_BITS = np.zeros(1 << 16, np.uint8)
for _k in range(16):
    _BITS[1 << _k :] = _k + 1


def _width(offsets: np.ndarray) -> np.ndarray:
    high = offsets >> 16
    return np.where(high > 0, _BITS[high] + 16, _BITS[offsets & 0xFFFF])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of 64-bit values below 2**width as packed words: lane j holds every value whose place leaves j."""
    lanes = values.reshape(-1, 64, _LANES)
    out = np.zeros((len(lanes), width, _LANES), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[:, word] |= lanes[:, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
    return out


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), 64, _LANES), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[:, word + 1] << np.uint64(64 - shift)
        out[:, i] = value & mask
    return out.reshape(-1, BLOCK)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of 32-bit ids. A last, short one is filled with its least id; the caller keeps the number of ids."""
    if not len(ids):
        return []
    rest = -len(ids) % BLOCK
    if rest:
        ids = np.concatenate([ids, np.full(rest, ids[-(BLOCK - rest) :].min(), ids.dtype)])
    ids = ids.reshape(-1, BLOCK)
    least = ids.min(1)
    offsets = ids - least[:, None]
    bits = _width(offsets)
    rows = np.arange(len(ids))
    within = np.bincount((rows[:, None] * 33 + bits).ravel(), minlength=33 * len(ids)).reshape(-1, 33).cumsum(1)
    choices = np.stack([(within * 100 >= p * BLOCK).argmax(1) for p in PERCENTILES])
    size = choices * (BLOCK // 8) + (BLOCK - within[rows, choices]) * 6
    widths = choices[size.argmin(0), rows]
    out: list[bytes] = [b""] * len(ids)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        packed = _pack(offsets[chosen].astype(np.uint64) & np.uint64((1 << width) - 1), width)
        for k, words in zip(chosen.tolist(), packed):
            wide = np.flatnonzero(bits[k] > width)
            head = _HEAD.pack(int(least[k]), width, len(wide))
            out[k] = head + words.tobytes() + wide.astype("<u2").tobytes() + offsets[k, wide].astype("<u4").tobytes()
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``, as rows of ``BLOCK``."""
    heads = [_HEAD.unpack_from(data, s) for s in starts.tolist()]
    widths = np.array([h[1] for h in heads], np.int64)
    out = np.empty((len(heads), BLOCK), np.uint32)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        words = np.stack([np.frombuffer(data, "<u8", width * _LANES, starts[k] + _HEAD.size) for k in chosen])
        out[chosen] = _unpack(words.reshape(len(chosen), width, _LANES), width)
    for k, (least, width, wide) in enumerate(heads):
        if wide:
            at = int(starts[k]) + _HEAD.size + width * _LANES * 8
            out[k, np.frombuffer(data, "<u2", wide, at)] = np.frombuffer(data, "<u4", wide, at + 2 * wide)
        out[k] += np.uint32(least)
    return out
