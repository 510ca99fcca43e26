"""N-dimensional Hilbert curve indexing (Skilling, "Programming the Hilbert curve")."""

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, using ``bits`` bits per coordinate.

    Cells with consecutive indices are adjacent in the grid.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("a curve index has room for 63 bits over all dimensions")
    axes = np.array(cells.T, np.int64, order="C")
    # From coarse to fine, undo the reflections and swaps that orient each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the Hilbert index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((axis >> level) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        index ^= index >> shift
    return index
