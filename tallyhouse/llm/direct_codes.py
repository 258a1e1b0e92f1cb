"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores every value's first chunk,
level 1 stores the second chunk of values that need one, and so on. Each level has a continuation bitmap.
A value's index in the next level is its rank (the number of preceding set bits), found with a rank directory.

Binary layout (little-endian, with each section padded to a multiple of 8 bytes):

    "THDAC001", uint64 number of levels, then per level uint64 chunk width and uint64 number of chunks
    per level:   the bit-packed chunks and 8 padding bytes
    all but the last level:   the bitmap in 256-bit blocks, and a uint32 count of the set bits before each block
"""

from dataclasses import dataclass

import numpy as np

MAGIC = b"THDAC001"
BLOCK_BITS = 256
# Storage cost of a continuation flag in bits, including amortized rank directory overhead.
CONTINUATION_BITS = 1 + 32 / BLOCK_BITS


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of `values` in bits."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_offset = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >> low) if low else len(values)
        best_by_offset[low] = min(
            (
                num_chunks * (high - low + CONTINUATION_BITS * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_offset.items()
        )
    return best_by_offset[0][1]


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode unsigned 32-bit integers in the layout described above. Requires fewer than 2**32 values."""
    values = values.astype(np.uint32, copy=False)
    widths = widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths) or not all(
        0 < width <= 32 for width in widths
    ):
        raise ValueError(f"chunks of {widths} bits can't hold these numbers")
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack_bits(values & (2**width - 1), width) + bytes(8))
        if level < len(widths):
            high_bits = values >> width
            has_next = high_bits > 0
            bitmap = np.packbits(
                np.pad(has_next, (0, BLOCK_BITS - len(values) % BLOCK_BITS)),
                bitorder="little",
            )
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, BLOCK_BITS // 8).sum(axis=1)
            )
            parts += [
                bitmap.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            ]
            values = high_bits[has_next]
    return b"".join(
        [
            MAGIC,
            np.array(header, "<u8").tobytes(),
            *(part + bytes(-len(part) % 8) for part in parts),
        ]
    )


@dataclass(frozen=True)
class _Level:
    width: int
    packed: np.ndarray
    bitmap: np.ndarray | None = None
    directory: np.ndarray | None = None

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            len(self.packed) - 7, "<i8", self.packed, strides=1
        )
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**self.width - 1)
        ).astype(np.uint32)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 3] >> (indices & 7).astype(np.uint8) & 1).view(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block, offsets = np.divmod(indices, BLOCK_BITS)
        words = self.bitmap.view("<u8").reshape(-1, BLOCK_BITS // 64)[block]
        shifts = np.clip(
            np.arange(64, BLOCK_BITS + 1, 64) - offsets[:, None], 0, 64
        ).astype(np.uint64)
        return self.directory[block] + np.bitwise_count(words << shifts).sum(
            axis=1, dtype=np.int64
        )


class DirectCodes:
    """Reads encoded integers from any buffer, such as a memory-mapped file. Only the header is read up front."""

    def __init__(self, buffer):
        self._content = np.frombuffer(buffer, np.uint8)
        self._position = 0
        if self._next_part(len(MAGIC)).tobytes() != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        level_headers = (
            self._next_part(16 * self._next_part(8).view("<u8").item())
            .view("<u8")
            .reshape(-1, 2)
            .tolist()
        )
        self._count = level_headers[0][1]
        self._levels = []
        for width, count in level_headers:
            parts = [self._next_part(-(-count // 8) * width + 8)]
            if len(self._levels) < len(level_headers) - 1:
                num_blocks = count // BLOCK_BITS + 1
                parts += [
                    self._next_part(num_blocks * BLOCK_BITS // 8),
                    self._next_part(4 * num_blocks).view("<u4"),
                ]
            self._levels.append(_Level(width, *parts))

    def __len__(self) -> int:
        return self._count

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at `indices`. Each value costs one chunk read and one rank query per level it spans."""
        return self._assemble(np.asarray(indices, np.int64), is_run=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the range [start, stop). Its chunks are contiguous, so each level needs only one rank query."""
        return self._assemble(np.arange(start, stop), is_run=True)

    def _assemble(
        self, indices: np.ndarray, is_run: bool, depth: int = 0
    ) -> np.ndarray:
        if (
            depth == 0
            and len(indices)
            and not 0 <= indices.min() <= indices.max() < len(self)
        ):
            raise IndexError(f"there are only {len(self)} numbers")
        level = self._levels[depth]
        values = level.chunks(indices)
        if level.bitmap is not None and len(
            continued := np.flatnonzero(level.continues(indices))
        ):
            next_indices = (
                level.rank(indices[:1]) + np.arange(len(continued))
                if is_run
                else level.rank(indices[continued])
            )
            values[continued] |= (
                self._assemble(next_indices, is_run, depth + 1) << level.width
            )
        return values

    def _next_part(self, size: int) -> np.ndarray:
        part = self._content[self._position : self._position + size]
        if len(part) < size:
            raise ValueError("the file of directly addressable codes is cut short")
        self._position += size + -size % 8
        return part


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack chunks in groups of eight. Each group fills `width` bytes, so all groups share the same bit offsets."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for index in range(8):
        first_byte, shift = divmod(index * width, 8)
        shifted = groups[:, index].astype(np.uint64) << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()
