"""Per-document text statistics used as input to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caremarts.llm.corpus import WORD_PATTERN, sanitize_text
from caremarts.llm.text_arrays import dense_ids, split_words
from caremarts.llm.workers import with_computed_columns

SYMBOL_PATTERN = "[#*$%&|<>]"

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that match SYMBOL",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in an 8-word window that occurs twice or more, the first included",
    "n_doubled_words": "words that equal the word before",
    "n_upper_words": "words whose letters are all in upper case",
    "n_letterless_words": "words without a letter",
}


def with_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add the :data:`COUNTS` columns, computed over the full text. Null or empty texts get 0."""
    schema_ddl = ", ".join(f"{name} bigint" for name in COUNTS)
    return with_computed_columns(
        docs, sanitize_text(column), _compute_batch_statistics, schema_ddl
    )


def _compute_batch_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_indices = split_words(texts)
    vocab = words.dictionary
    vocab_ids = words.indices.to_numpy()
    doc_word_ids = dense_ids(doc_indices * len(vocab) + vocab_ids)

    def count_by_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    def sum_by_doc(vocab_values: pa.Array) -> np.ndarray:
        return count_by_doc(
            doc_indices, vocab_values.to_numpy(zero_copy_only=False).take(vocab_ids)
        )

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    line_doc_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_occurrences = np.unique(
        line_doc_indices * len(line_ids) + line_ids, return_index=True
    )
    return {
        "n_words": count_by_doc(doc_indices),
        "word_chars": sum_by_doc(pc.utf8_length(vocab)),
        "n_symbols": sum_by_doc(pc.count_substring_regex(vocab, SYMBOL_PATTERN)),
        "n_dup_lines": count_by_doc(np.delete(line_doc_indices, first_occurrences)),
        "n_repeat_words": count_by_doc(
            doc_indices[_in_repeated_window(doc_word_ids, doc_indices)]
        ),
        "n_doubled_words": count_by_doc(
            doc_indices[1:][doc_word_ids[1:] == doc_word_ids[:-1]]
        ),
        "n_upper_words": sum_by_doc(pc.utf8_is_upper(vocab)),
        "n_letterless_words": sum_by_doc(
            pc.invert(pc.match_substring_regex(vocab, r"\pL"))
        ),
    }


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an 8-gram that repeats within its document.

    Two n-grams are equal if both halves match, so three rounds of prefix doubling assign exact
    8-gram ids. Each round keeps only n-grams whose halves both repeat. Word ids must not be
    shared between documents.
    """
    n_words = len(word_ids)
    starts, ngram_ids = np.arange(n_words), word_ids
    for width in (1, 2, 4):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        id_by_position = np.full(n_words + width, -1)
        id_by_position[starts] = ngram_ids
        next_ids = id_by_position[starts + width]
        valid = (next_ids >= 0) & (
            doc_indices[starts] == doc_indices.take(starts + width, mode="clip")
        )
        starts = starts[valid]
        ngram_ids = dense_ids(ngram_ids[valid] * n_words + next_ids[valid])
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(n_words, bool)
    for offset in range(8):
        covered[starts + offset] = True
    return covered
