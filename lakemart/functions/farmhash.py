"""Vectorized FarmHash Fingerprint64 in NumPy. Equal-length byte strings are hashed together, one per matrix row."""

import numpy as np
import pandas as pd

# Multiplier constants from the reference implementation.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)


def fingerprints(texts: pd.Series) -> pd.Series:
    """Return the signed 64-bit fingerprint of each byte string, preserving nulls."""
    result = pd.Series(pd.NA, index=texts.index, dtype="Int64")
    non_null = texts.dropna()
    for length, group in non_null.groupby(non_null.map(len)):
        rows = np.frombuffer(b"".join(group), np.uint8).reshape(len(group), length)
        hasher = (
            _hash_short
            if length <= 16
            else _hash_medium if length <= 64 else _hash_long
        )
        result[group.index] = hasher(rows).view(np.int64)
    return result


def _read_word(rows, start, size=8):
    start %= rows.shape[1]
    return (
        np.ascontiguousarray(rows[:, start : start + size])
        .view(f"<u{size}")
        .ravel()
        .astype(np.uint64)
    )


def _rotate_right(value, bits):
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value):
    return value ^ (value >> 47)


def _hash_len_16(first, second, multiplier):
    return (
        _shift_mix((second ^ _shift_mix((first ^ second) * multiplier)) * multiplier)
        * multiplier
    )


def _hash_short(rows):
    length = rows.shape[1]
    multiplier = K2 + np.uint64(2 * length)
    if length >= 8:
        head = _read_word(rows, 0) + K2
        tail = _read_word(rows, -8)
        return _hash_len_16(
            _rotate_right(tail, 37) * multiplier + head,
            (_rotate_right(head, 25) + tail) * multiplier,
            multiplier,
        )
    if length >= 4:
        return _hash_len_16(
            length + (_read_word(rows, 0, 4) << 3), _read_word(rows, -4, 4), multiplier
        )
    if length > 0:
        y = _read_word(rows, 0, 1) + (_read_word(rows, length // 2, 1) << 8)
        z = length + (_read_word(rows, -1, 1) << 2)
        return _shift_mix(y * K2 ^ z * K0) * K2
    return np.full(len(rows), K2)


def _hash_medium(rows):
    length = rows.shape[1]
    multiplier = K2 + np.uint64(2 * length)
    a = _read_word(rows, 0) * (K1 if length <= 32 else K2)
    b = _read_word(rows, 8)
    c = _read_word(rows, -8) * multiplier
    y = _rotate_right(a + b, 43) + _rotate_right(c, 30) + _read_word(rows, -16) * K2
    z = _hash_len_16(y, a + _rotate_right(b + K2, 18) + c, multiplier)
    if length <= 32:
        return z
    e = _read_word(rows, 16) * multiplier
    f = _read_word(rows, 24)
    g = (y + _read_word(rows, -32)) * multiplier
    h = (z + _read_word(rows, -24)) * multiplier
    return _hash_len_16(
        _rotate_right(e + f, 43) + _rotate_right(g, 30) + h,
        e + _rotate_right(f + a, 18) + g,
        multiplier,
    )


def _weak_hash_len_32_with_seeds(rows, start, a, b):
    first, second, third, fourth = (
        _read_word(rows, start + offset) for offset in (0, 8, 16, 24)
    )
    seeded = a + first
    summed = seeded + second + third
    return (
        summed + fourth,
        _rotate_right(b + seeded + fourth, 21) + _rotate_right(summed, 44) + seeded,
    )


def _absorb_block(rows, start, state, multiplier, weight):
    x, y, z, v, w = state
    x = (
        _rotate_right(x + y + v[0] + _read_word(rows, start + 8), 37) * multiplier
        ^ w[1] * weight
    )
    y = (
        _rotate_right(y + v[1] + _read_word(rows, start + 48), 42) * multiplier
        + v[0] * weight
        + _read_word(rows, start + 40)
    )
    z = _rotate_right(z + w[0], 33) * multiplier
    next_v = _weak_hash_len_32_with_seeds(rows, start, v[1] * multiplier, x + w[0])
    next_w = _weak_hash_len_32_with_seeds(
        rows, start + 32, z + w[1], y + _read_word(rows, start + 16)
    )
    return z, y, x, next_v, next_w


def _hash_long(rows):
    length = rows.shape[1]
    zero = np.zeros(len(rows), np.uint64)
    seed = zero + 81
    y = seed * K1 + 113
    state = (
        seed * K2 + _read_word(rows, 0),
        y,
        _shift_mix(y * K2 + 113) * K2,
        (zero, zero),
        (zero, zero),
    )
    for start in range(0, length - 64, 64):
        state = _absorb_block(rows, start, state, K1, 1)

    x, y, z, v, w = state
    multiplier = K1 + ((z & 0xFF) << 1)
    adjusted_w0 = w[0] + (length - 1) % 64
    state = (x, y, z, (v[0] + adjusted_w0, v[1]), (v[0] + 2 * adjusted_w0, w[1]))
    x, y, z, v, w = _absorb_block(rows, length - 64, state, multiplier, 9)
    left = _hash_len_16(v[0], w[0], multiplier) + _shift_mix(y) * K0 + z
    return _hash_len_16(left, _hash_len_16(v[1], w[1], multiplier) + x, multiplier)
