"""Segment-based tokenization. Text is split at guaranteed token boundaries and each distinct segment is encoded once."""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.tasks import unflatten_bytes, flatten_bytes, lengths_to_offsets

# The cache is cleared once it exceeds this many segments, and stores only short ones: about 100 MB per worker.
MEMORY_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_BYTES = 32


def exclude_splits_within(
    split_table: np.ndarray, strings: Iterable[str]
) -> np.ndarray:
    """Return a copy of `split_table` that disallows splits inside any of the strings or inside a UTF-8 character."""
    split_table = split_table.copy()
    split_table[:, 0x80:0xC0] = False
    for encoded in map(str.encode, strings):
        for pair in zip(encoded, encoded[1:]):
            split_table[pair] = False
    return split_table


class SegmentEncoder:
    """A caching, per-segment encoder that produces the same ids as calling `encode` on whole texts.

    `split_table[a, b]` is true if no token or tokenization decision spans byte a followed by byte b.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode: Callable[[list[str]], Iterable[list[int]]],
    ):
        self._cuts = split_table.ravel()
        self._encode = encode
        self._memory: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(segments.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, segments: list[bytes]) -> pa.LargeListArray:
        if len(self._memory) > MEMORY_SEGMENTS:
            self._memory.clear()
        packed = list(map(self._memory.get, segments))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode([segments[index].decode() for index in cache_misses]),
        ):
            packed[index] = array("i", ids).tobytes()
            if len(segments[index]) <= MAX_CACHED_SEGMENT_BYTES:
                self._memory[segments[index]] = packed[index]
        ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // ids.itemsize
        return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids)
