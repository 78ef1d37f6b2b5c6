"""Byte-level BPE encoding and decoding with a given vocabulary. Neither needs a shuffle."""

import base64
import heapq
import os
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caremarts.llm.corpus import sanitize_text
from caremarts.llm.pretokenize import find_piece_boundaries
from caremarts.llm.text_arrays import CharacterBuffer, lengths_to_offsets
from caremarts.llm.workers import with_computed_columns

# Per-worker cache limits: number of pieces and bytes per piece. The cache is cleared when full.
CACHED_PIECES, _CACHED_PIECE_BYTES = 250_000, 64

_ENCODED = "ids array<int>, offsets array<int>"
_DECODED = "decoded binary"


def get_default_vocabulary_path() -> str:
    """Return the path of the 50,000-token rank file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` and their starting byte ``offsets``.

    ``vocabulary`` is the path of a rank file on the driver, with one Base64 token and its rank per
    line. There are no special tokens. Null or empty text yields no tokens, and text is never
    truncated, even if it is a single long piece. Rows map one-to-one without a shuffle: duplicate
    rows get identical results, nulls in other columns have no effect, and empty input yields empty
    output. Existing ``ids`` and ``offsets`` columns are overwritten and all others are preserved.
    """
    encode_fn = partial(_encode_batch, _read_rank_file(vocabulary))
    return with_computed_columns(docs, sanitize_text(), encode_fn, _ENCODED)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, overwriting it if it exists.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    It is binary rather than text because a token may end in the middle of a multi-byte character.
    """
    decode_fn = partial(_decode_batch, _read_rank_file(vocabulary))
    return with_computed_columns(
        encoded, col("ids").cast("array<int>"), decode_fn, _DECODED
    )


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    rank_file = _read_rank_file(vocabulary)

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        encoded = _encode_batch(rank_file, texts)
        return encoded | _decode_batch(rank_file, encoded["ids"])

    return with_computed_columns(
        docs, sanitize_text(), round_trip_batch, f"{_ENCODED}, {_DECODED}"
    )


def _read_rank_file(vocabulary: str | None) -> bytes:
    with open(vocabulary or get_default_vocabulary_path(), "rb") as file:
        return file.read()


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a piece's token ids by merging adjacent pairs, lowest rank first, then leftmost.

    Segments form a linked list indexed by start offset and candidate pairs are kept in a min-heap,
    so a piece of n bytes takes O(n log n) time.
    """
    size = len(piece)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(piece[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, ends[end]))
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]


class _Vocabulary:
    """A vocabulary parsed from a rank file, with a cache of recently encoded pieces."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([value]) not in self._ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        # The trailing null is a sentinel for all unknown ids.
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )
        self.lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self._merged: dict[bytes, bytes] = {}

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece."""
        get_cached = self._merged.get
        packed = [
            get_cached(piece) or self._merge(piece) for piece in pieces.to_numpy(False)
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _merge(self, piece: bytes) -> bytes:
        ids = (
            [self._ranks[piece]]
            if piece in self._ranks
            else merge_pairs(piece, self._ranks)
        )
        packed = array("i", ids).tobytes()
        if len(self._merged) >= CACHED_PIECES:
            self._merged.clear()
        if len(piece) <= _CACHED_PIECE_BYTES:
            self._merged[piece] = packed
        return packed


@lru_cache(maxsize=1)
def _load_vocabulary(rank_file: bytes) -> _Vocabulary:
    return _Vocabulary(rank_file)


def _encode_batch(rank_file: bytes, texts: pa.Array) -> dict[str, pa.Array]:
    vocabulary = _load_vocabulary(rank_file)
    characters = CharacterBuffer(texts)
    piece_bounds = find_piece_boundaries(characters)
    pieces = characters.slices(piece_bounds).view(pa.large_binary()).dictionary_encode()
    ids_by_piece = vocabulary.ids_of(pieces.dictionary).take(pieces.indices)
    ids = ids_by_piece.flatten()
    bounds = ids_by_piece.offsets.to_numpy()[
        np.searchsorted(piece_bounds, characters.bounds)
    ]
    batch_offsets = lengths_to_offsets(vocabulary.lengths.take(ids.to_numpy())).astype(
        np.int32
    )
    text_offsets = batch_offsets[:-1] - np.repeat(
        batch_offsets[bounds[:-1]], np.diff(bounds)
    )
    return {
        "ids": pa.ListArray.from_arrays(bounds, ids),
        "offsets": pa.ListArray.from_arrays(bounds, text_offsets),
    }


def _decode_batch(rank_file: bytes, lists: pa.ListArray) -> dict[str, pa.Array]:
    tokens = _load_vocabulary(rank_file).tokens
    unknown_id = len(tokens) - 1
    ids = np.minimum(
        lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
    )
    bounds = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    token_lists = pa.ListArray.from_arrays(
        bounds, tokens.take(ids), mask=lists.is_null()
    )
    return {"decoded": pc.binary_join(token_lists, b"")}
