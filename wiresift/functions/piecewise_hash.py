"""Context-triggered piecewise hashes (Kornblum, 2006), in the standard ``block size:signature:signature`` format.

A rolling hash splits the data at content-defined boundaries, and each piece is hashed to one character.
Boundaries depend only on nearby bytes, so an edit changes a few characters and leaves the rest intact.
"""

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Constants defined by the published format.
WINDOW = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64
PIECE_START, PIECE_PRIME = 0x28021967, 0x01000193
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

BASE64_BYTES = np.frombuffer(BASE64_ALPHABET.encode(), np.uint8)
BITS_PER_CHAR = 6


def _rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the window ending at each byte. ``offsets`` gives each byte's position within its payload."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data])
    sums, shifted = np.zeros((2, len(data)), np.uint32)
    for lag in range(WINDOW):
        lagged = padded[WINDOW - 1 - lag : len(padded) - lag] * (offsets >= lag)
        sums += lagged * (WINDOW + 1 - lag)
        shifted ^= lagged << (5 * lag)
    return sums + shifted


def _hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Hash each piece to a Base64 character: the low six bits of its FNV hash, ``state * prime ^ byte``.

    The prime is odd, so whether a state bit flips depends only on the input byte and the lower bits. Each bit,
    starting from the lowest, is therefore a cumulative XOR that can be vectorized over all bytes.
    """
    is_start = np.zeros(len(data), bool)
    is_start[starts[starts < ends]] = True
    piece_starts = np.maximum.accumulate(np.arange(len(data)) * is_start)
    state_before, state_after = np.zeros((2, len(data)), np.uint8)
    for bit in (1 << shift for shift in range(BITS_PER_CHAR)):
        flips = (state_before * (PIECE_PRIME % 256) ^ data) & bit
        parity = np.bitwise_xor.accumulate(flips)
        state_bit = parity ^ (parity ^ flips)[piece_starts] ^ (PIECE_START & bit)
        state_before = state_before | (state_bit ^ flips)
        state_after = state_after | state_bit
    return BASE64_BYTES[
        np.where(
            starts < ends, state_after[ends - 1], PIECE_START % len(BASE64_ALPHABET)
        )
    ].tobytes()


def piecewise_hashes(payloads: Sequence[bytes]) -> list[str]:
    """Compute piecewise hashes for a batch of non-empty payloads."""
    data = np.frombuffer(b"".join(payloads), np.uint8)
    lengths = np.array(list(map(len, payloads)))
    payload_ids = np.arange(len(payloads)).repeat(lengths)
    payload_ends = lengths.cumsum()
    rolling = _rolling_hashes(
        data, np.arange(len(data)) - (payload_ends - lengths)[payload_ids]
    )
    # Every block size is a multiple of the minimum, so only these bytes can be piece boundaries.
    triggers = np.flatnonzero(rolling % MIN_BLOCK_SIZE == MIN_BLOCK_SIZE - 1)

    def find_boundaries(block_sizes: np.ndarray) -> np.ndarray:
        return triggers[
            rolling[triggers] % block_sizes[payload_ids[triggers]]
            == block_sizes[payload_ids[triggers]] - 1
        ]

    def build_signatures(block_sizes: np.ndarray, max_length: int) -> list[str]:
        ends = np.sort(
            np.concatenate(
                [
                    find_boundaries(block_sizes) + 1,
                    payload_ends[rolling[payload_ends - 1] > 0],
                ]
            )
        )
        ids = payload_ids[ends - 1]
        # The last character of a maximum-length signature covers all remaining pieces.
        keep_mask = (np.arange(len(ids)) - ids.searchsorted(ids) < max_length - 1) | (
            np.diff(ids, append=len(payloads)) > 0
        )
        ends, ids = ends[keep_mask], ids[keep_mask]
        chars = _hash_pieces(
            data,
            np.maximum(np.append(0, ends)[:-1], (payload_ends - lengths)[ids]),
            ends,
        ).decode()
        return [
            chars[start:stop]
            for start, stop in pairwise(ids.searchsorted(range(len(payloads) + 1)))
        ]

    block_sizes = np.full(len(payloads), MIN_BLOCK_SIZE)
    while (too_small := block_sizes * SIGNATURE_LENGTH < lengths).any():
        block_sizes[too_small] *= 2
    while True:
        piece_counts = np.bincount(
            payload_ids[find_boundaries(block_sizes)], minlength=len(payloads)
        )
        if not (
            too_large := (block_sizes > MIN_BLOCK_SIZE)
            & (piece_counts < SIGNATURE_LENGTH // 2)
        ).any():
            break
        block_sizes[too_large] //= 2
    parts = zip(
        block_sizes,
        build_signatures(block_sizes, SIGNATURE_LENGTH),
        build_signatures(2 * block_sizes, SIGNATURE_LENGTH // 2),
    )
    return [f"{size}:{fine}:{coarse}" for size, fine, coarse in parts]


def edit_distances(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Compute the insertion/deletion distance of each signature pair using bit-parallel LCS (Hyyrö, 2004)."""
    left_chars, right_chars = (
        np.array(side, f"S{SIGNATURE_LENGTH}")[:, None].view(np.uint8)
        for side in (left, right)
    )
    unmatched = np.full(len(left_chars), 2**SIGNATURE_LENGTH - 1, np.uint64)
    for chars in right_chars.T:
        match_masks = (
            np.packbits(left_chars == chars[:, None], axis=1, bitorder="little")
            .view("<u8")
            .ravel()
        )
        matches = unmatched & match_masks * (chars > 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return (
        np.count_nonzero(left_chars, axis=1)
        + np.count_nonzero(right_chars, axis=1)
        - 2 * np.bitwise_count(~unmatched)
    )
