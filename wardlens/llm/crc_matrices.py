"""Vectorized CRC-32 over batches of byte strings.

Strings of equal length form the rows of a byte matrix, and one table lookup per column updates all
their registers at once. Long strings are first split into rows of `ROW_WIDTH` bytes to bound the
number of columns. Because CRCs are linear, the per-row registers can be combined afterwards.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wardlens.llm.arrays import expand_counts, flatten_texts, find_run_starts

ROW_WIDTH = 64

# The bit-reversed CRC-32 (IEEE 802.3) polynomial and the initial register value.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)


def _build_crc_table() -> np.ndarray:
    registers = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
    return registers


_CRC_TABLE = _build_crc_table()


def crc32_batch(values: pa.Array) -> np.ndarray:
    """Compute the unsigned CRC-32 of each non-null byte string."""
    data, offsets = flatten_texts(values)
    row_counts = np.maximum(1, -(-np.diff(offsets) // ROW_WIDTH))
    string_indices, row_numbers = expand_counts(row_counts)
    # Only a string's first row may be short, and only its register is initialized to all ones.
    remaining_rows = row_counts[string_indices] - 1 - row_numbers
    stops = offsets[1:][string_indices] - remaining_rows * ROW_WIDTH
    starts = np.maximum(offsets[string_indices], stops - ROW_WIDTH)
    registers = (row_numbers == 0) * _ALL_ONES

    lengths = (stops - starts).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    for group_start, group_stop in pairwise(
        [*find_run_starts(lengths[order]), len(order)]
    ):
        same_length_rows = order[group_start:group_stop]
        matrix = sliding_window_view(data, int(lengths[same_length_rows[0]]))[
            starts[same_length_rows]
        ]
        registers[same_length_rows] = _update_registers(
            registers[same_length_rows], matrix
        )
    return ~np.bitwise_xor.reduceat(
        _advance_by_zero_rows(registers, remaining_rows),
        np.flatnonzero(row_numbers == 0),
    )


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each register with the bytes in its row of the matrix."""
    for column in matrix.T:
        registers = _CRC_TABLE[registers.astype(np.uint8) ^ column] ^ (registers >> 8)
    return registers


def _advance_by_zero_rows(registers: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Advance each register by `row_counts` rows of zero bytes, using power-of-two jumps."""
    if not row_counts.any():
        return registers
    # The jump table maps each value of each of a register's four bytes to its advanced state.
    single_byte_registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    jump_table = _update_registers(
        single_byte_registers, np.zeros((1, ROW_WIDTH), np.uint8)
    )
    while row_counts.any():
        registers = np.where(
            row_counts & 1, _apply_jump_table(registers, jump_table), registers
        )
        row_counts = row_counts >> 1
        jump_table = _apply_jump_table(jump_table, jump_table)
    return registers


def _apply_jump_table(registers: np.ndarray, jump_table: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [jump_table[i][(registers >> 8 * i) & 0xFF] for i in range(4)]
    )
