"""Represent batches of texts as flat character or word arrays. Texts must be non-null."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

LETTER, NUMBER, BLANK, OTHER = range(4)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def dense_ids(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``keys`` as consecutive integer IDs starting at 0."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_character_starts(data: bytes) -> np.ndarray:
    is_first_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    return np.flatnonzero(np.append(is_first_byte, True))


def _slice_strings(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@cache
def character_classes() -> np.ndarray:
    """Classify every code point by Unicode categories L and N and the White_Space property."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = (
        code_points.tobytes()
        .decode("utf-32-le", errors="surrogatepass")
        .encode(errors="replace")
    )
    characters = _slice_strings(data, _find_character_starts(data))
    classes = np.full(len(code_points), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Unlike Unicode, Arrow treats the four ASCII separator control characters as whitespace.
    classes[0x1C:0x20] = OTHER
    return classes


class CharacterBuffer:
    """Concatenated texts, where text ``i`` spans characters ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        joined = "".join(texts.to_pylist())
        self._data = joined.encode()
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.classes = character_classes().take(self.codes)
        self.byte_offsets = _find_character_starts(self._data)
        self.bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())

    def slices(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices between consecutive character offsets, which must be sorted."""
        return _slice_strings(self._data, self.byte_offsets[offsets])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words in order with their source text indices."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten().dictionary_encode()
    is_word = pc.not_equal(words.dictionary, "").take(words.indices)
    return (
        words.filter(is_word),
        parts.value_parent_indices().filter(is_word).to_numpy(),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))
