"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key, with one wrong yes in 256 and no wrong no."""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = struct.Struct("<QII")
_MIX = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """(slots, print) of each key: its three slots, in neighbouring segments, and its one-byte fingerprint."""
    mixed = keys.astype(np.uint64) + np.uint64(seed)
    for factor in _MIX:
        mixed = (mixed ^ (mixed >> np.uint64(33))) * factor
    mixed ^= mixed >> np.uint64(33)
    inside, step = np.uint64(length - 1), np.uint64(length)
    first = ((mixed >> np.uint64(32)) * np.uint64(length * segments)) >> np.uint64(32)
    slots = first, (first + step) ^ ((mixed >> np.uint64(18)) & inside), (first + step + step) ^ (mixed & inside)
    return np.stack(slots).astype(np.int64), (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct keys.

    Keys are peeled off layer by layer, each by a slot that no other remaining key has. In the opposite order, that slot
    gets the byte that makes a key's three slots add up to its fingerprint. Should keys remain, another seed is tried.
    """
    n = max(len(keys), 2)
    length = 1 << max(int(math.log(n) / math.log(3.33) + 2.25), 2)
    size = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(math.ceil(size / length) - 2, 1)
    seed = 0
    while True:
        seed += 0x9E3779B97F4A7C15
        seed &= (1 << 64) - 1
        slots, prints = _slots(keys, seed, length, segments)
        layers, peeled = _peel(slots, (segments + 2) * length), 0
        table = np.zeros((segments + 2) * length, np.uint8)
        for own, slot in reversed(layers):
            table[slot] = prints[own] ^ np.bitwise_xor.reduce(table[slots[:, own]], axis=0)
            peeled += len(own)
        if peeled == len(keys):
            return _HEADER.pack(seed, length, segments) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers of (keys, slot): keys that have a slot for themselves once all earlier layers are gone."""
    keys = np.tile(np.arange(slots.shape[1]), 3)
    count = np.bincount(slots.ravel(), minlength=size)
    total = np.bincount(slots.ravel(), weights=keys, minlength=size).astype(np.int64)
    alone, layers = np.flatnonzero(count == 1), []
    while len(alone):
        own, which = np.unique(total[alone], return_index=True)
        layers.append((own, alone[which]))
        touched = slots[:, own].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.tile(own, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return layers


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it."""
    table = np.frombuffer(data, np.uint8, offset=_HEADER.size)
    slots, prints = _slots(keys, *_HEADER.unpack_from(data))
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
