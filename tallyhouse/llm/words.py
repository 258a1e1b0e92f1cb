"""Vectorised splitting of texts into lowercase words and punctuation, without a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.tasks import unflatten_bytes, flatten_bytes

SPACE, LETTER, MARK = range(3)
# All bytes of non-ASCII characters count as part of a word.
BYTE_CLASSES = np.full(256, MARK, np.uint8)
BYTE_CLASSES[list(string.whitespace.encode())] = SPACE
BYTE_CLASSES[[*(string.ascii_letters + string.digits).encode(), *range(128, 256)]] = (
    LETTER
)


class Words(NamedTuple):
    """Flattened, dictionary-encoded words: `places` indexes into `distinct`, and `offsets` marks text boundaries."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, with_marks: bool = True) -> Words:
    """Split texts into runs of letters and digits, plus runs of ASCII punctuation if `with_marks` is set."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_classes = BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = (
        byte_classes[boundaries[:-1]] != SPACE
        if with_marks
        else byte_classes[boundaries[:-1]] == LETTER
    )
    words = unflatten_bytes(data, boundaries).filter(is_word).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_word], offsets),
    )
