"""Toxic passage detection using maximal scoring segments.

Each token is scored by its log-odds between toxic and clean documents under a Dirichlet prior.
Tokens with no significant association with toxicity share a slightly negative score. A text's
passages are its maximal scoring segments. In clean text the top segment score follows an
extreme-value distribution (Karlin and Altschul, 1990), which is fitted on the clean documents and
gives each passage a p-value adjusted for text length. A text's p-values are then combined into a
toxicity probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    left,
    lit,
    log,
    log1p,
    sha2,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from caremarts.llm.corpus import get_binary_labels, pack_row, sanitize_text
from caremarts.llm.segments import find_maximal_segments
from caremarts.llm.text_arrays import LETTER, NUMBER, CharacterBuffer, hash_words
from caremarts.llm.workers import prepare_workers, with_computed_columns
from caremarts.operators.joins import lookup
from caremarts.sources.scratch import ScratchTable

# Prefix lengths used to look up a token with the end marker appended: its stems and the full token.
TERM_LENGTHS = (4, 5, 6, 7, 48)
_END_MARKER = "$"
_PASSAGES_SCHEMA = (
    "n_tokens long, passages array<struct<start long, end long, log_odds double>>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Labels are broadcast up to this row count. Larger label sets use a shuffle join.
MAX_BROADCAST_LABELS = 1_000_000


class _Tokens:
    """Alphanumeric tokens in a batch of texts, encoded as ``ids`` into lowercase ``words``."""

    def __init__(self, texts: pa.Array):
        buffer = CharacterBuffer(texts)
        is_alnum = np.append(
            (buffer.classes == LETTER) | (buffer.classes == NUMBER), False
        )
        is_boundary = is_alnum != np.roll(is_alnum, 1)
        is_boundary[buffer.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(is_alnum[offsets])
        raw_tokens = buffer.slices(offsets).take(runs).dictionary_encode()
        lowered = (
            pc.utf8_lower(raw_tokens.dictionary).cast(pa.string()).dictionary_encode()
        )
        self.words = lowered.dictionary
        self.ids = lowered.indices.take(raw_tokens.indices).to_numpy()
        self.starts = offsets[runs]
        self.ends = offsets[runs + 1]
        self.text_starts = buffer.bounds
        self.bounds = np.searchsorted(self.starts, buffer.bounds)


@dataclass(frozen=True)
class Lexicon:
    """In-memory significant ``terms`` and their ``log_odds``. Other tokens score ``neutral``."""

    terms: pa.Array
    log_odds: np.ndarray
    neutral: float = 0.0

    def scores(self, words: pa.Array) -> dict[str, np.ndarray]:
        """Return each word's ``log_odds``, taken as the maximum over its terms."""
        suffixed = pc.binary_join_element_wise(words.cast(pa.string()), _END_MARKER, "")
        weights = np.append(self.log_odds, self.neutral)
        prefixes = (
            pc.utf8_slice_codeunits(suffixed, 0, length) for length in TERM_LENGTHS
        )
        indices = (pc.index_in(terms, self.terms) for terms in prefixes)
        return {
            "log_odds": np.max(
                [weights[idx.fill_null(-1).to_numpy()] for idx in indices], axis=0
            )
        }

    def neutral_words(self, words: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` matches no lexicon term."""
        scored = with_computed_columns(
            words, col("word"), self.scores, "log_odds double"
        )
        return scored.filter(col("log_odds") == self.neutral).drop("log_odds")

    def with_passages(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``passages``, which holds all maximal scoring segments of ``text``."""
        return with_computed_columns(
            docs, sanitize_text(), self._search_batch, _PASSAGES_SCHEMA
        )

    def _search_batch(self, texts: pa.Array) -> dict:
        tokens = _Tokens(texts)
        scores = self.scores(tokens.words)["log_odds"].take(tokens.ids)
        passages = []
        for start, stop, offset in zip(
            tokens.bounds, tokens.bounds[1:], tokens.text_starts
        ):
            starts, ends = (
                tokens.starts[start:stop] - offset,
                tokens.ends[start:stop] - offset,
            )
            segments = find_maximal_segments(scores[start:stop])
            passages.append(
                [(starts[i], ends[j - 1], score) for i, j, score in segments]
            )
        return {"n_tokens": np.diff(tokens.bounds), "passages": passages}


@dataclass(frozen=True)
class StoredLexicon:
    """A lexicon too large to ship to each task, stored as a ``term``/``log_odds`` table."""

    table: DataFrame
    neutral: float = 0.0

    def neutral_words(self, words: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` matches no lexicon term."""
        matched = _explode_terms(words).join(self.table, "term", "left_semi")
        return words.join(matched.select("word"), "word", "left_anti")

    def with_passages(self, docs: DataFrame) -> DataFrame:
        """Join each text to its matching terms, then find passages as :class:`Lexicon` does."""
        neutral = self.neutral

        def tokenize(texts: pa.Array) -> dict:
            tokens = _Tokens(texts)
            return {
                "words": pa.ListArray.from_arrays(
                    tokens.bounds, tokens.words.take(tokens.ids)
                )
            }

        def find_passages(batch: pa.Array) -> dict:
            terms, log_odds = batch.field("terms").flatten().flatten()
            lexicon = Lexicon(terms.cast(pa.string()), log_odds.to_numpy(), neutral)
            return lexicon._search_batch(batch.field("text"))

        digest = sha2(sanitize_text(), 256)
        tokenized = with_computed_columns(
            docs.select("text"), sanitize_text(), tokenize, "words array<string>"
        )
        words = tokenized.select(
            digest.alias("digest"), array_distinct("words").alias("words")
        )
        terms = _explode_terms(words.select("digest", explode("words").alias("word")))
        by_digest = terms.join(self.table, "term").groupBy("digest")
        matched_terms = by_digest.agg(
            collect_set(struct("term", "log_odds")).alias("terms")
        )
        packed_docs = docs.select(digest.alias("digest"), pack_row(docs).alias("row"))
        joined = lookup(packed_docs, matched_terms, ["digest"])
        source = struct(sanitize_text().alias("text"), joined["terms"])
        result = with_computed_columns(
            joined.select("row.*", "terms"), source, find_passages, _PASSAGES_SCHEMA
        )
        return result.drop(joined["terms"])


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated, lexicon-based toxicity classifier.

    Clean text has about ``rate * exp(-decay * s)`` passages per token that score at least s.
    ``intercept`` and ``slope`` map a text's evidence to the log-odds that it is toxic.
    """

    lexicon: Lexicon | StoredLexicon
    rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Add ``score`` (the probability that ``text`` is toxic), ``passages`` and ``n_tokens``.

        ``passages`` holds every passage with a ``p_value`` of at most ``significance``, with its
        ``start`` and exclusive ``end`` offsets in code points. Null or empty texts have no passages
        and get the lowest score. Long texts are never truncated.

        Returns one row per input row: duplicates get identical results, nulls in other columns
        have no effect, and empty input gives empty output. The three output columns are
        overwritten if present and all others are preserved. Only a :class:`StoredLexicon`
        triggers a shuffle.
        """
        with_p_values = transform(
            "passages", lambda x: x.withField("p_value", exp(-self._surprise(x)))
        )
        return self.lexicon.with_passages(docs).withColumns(
            {
                "score": 1 / (1 + exp(-self.intercept - self.slope * self.evidence())),
                "passages": F.filter(
                    with_p_values, lambda passage: passage.p_value <= significance
                ),
            }
        )

    def evidence(self) -> Column:
        """Return ``log1p`` of the sum of ``-log(p)`` over all ``passages`` (Fisher's method)."""
        total = aggregate("passages", lit(0.0), lambda acc, x: acc + self._surprise(x))
        return log1p(total)

    def _surprise(self, passage: Column) -> Column:
        """Return the negative log p-value of a passage.

        The p-value is the probability that a clean text of the same length contains a passage
        scoring at least as high.
        """
        log_expected = log(col("n_tokens") * self.rate) - self.decay * passage.log_odds
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior_count: float = 1.0,
    min_log_odds: float = 2.5,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on all documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The prior adds ``prior_count`` pseudocounts per term, split between the two classes in
    proportion to their size. A term is significant if it reaches ``min_log_odds`` and its z-score
    passes a multiple-testing threshold based on vocabulary size. All significant terms are used:
    a lexicon of up to ``max_terms`` is held in memory, and a larger one stays in a scratch table
    that is joined to the texts. Null or conflicting labels are ignored, and examples are
    deduplicated by text and label. If no term is significant, every text scores roughly the
    fraction of toxic labels.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    label_table = ScratchTable(
        _deduplicate_labelled_texts(texts, labels), count=F.count("*")
    )
    can_broadcast = label_table.metrics["count"] <= MAX_BROADCAST_LABELS
    labelled = texts.join(
        broadcast(label_table.rows) if can_broadcast else label_table.rows, "doc_id"
    )
    examples = labelled.drop("doc_id")

    word_counts = ScratchTable(
        _count_word_contexts(examples),
        count=F.count("*"),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    min_z = math.sqrt(2 * math.log1p(word_counts.metrics["count"]))
    n_toxic, n_clean = (
        (word_counts.metrics[name] or 0) + 1 for name in ("toxic", "clean")
    )
    significant_terms = _score_terms(
        word_counts.rows, n_toxic / (n_toxic + n_clean), prior_count
    ).filter((col("log_odds") >= min_log_odds) & (col("z") >= min_z))
    lexicon = _build_lexicon(significant_terms, max_terms)
    neutral_counts = (
        lexicon.neutral_words(word_counts.rows)
        .agg(F.sum("toxic"), F.sum("clean"))
        .first()
    )
    word_counts.discard()
    neutral = math.log(
        ((neutral_counts[0] or 0) + 1)
        / n_toxic
        * n_clean
        / ((neutral_counts[1] or 0) + 1)
    )
    model = _calibrate(
        replace(lexicon, neutral=min(neutral, 0.0)), examples, min_log_odds
    )
    label_table.discard()
    return model


def _build_lexicon(
    significant_terms: DataFrame, max_terms: int
) -> Lexicon | StoredLexicon:
    stored = ScratchTable(
        significant_terms.select("term", "log_odds"), count=F.count("*")
    )
    if stored.metrics["count"] > max_terms:
        return StoredLexicon(stored.rows)
    table = stored.rows.toArrow()
    stored.discard()
    return Lexicon(
        pa.array(table["term"].to_pylist(), pa.string()), table["log_odds"].to_numpy()
    )


def _deduplicate_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the lowest ``doc_id`` per text and ``label``, shuffling hashes instead of full texts."""
    hashed = texts.select("doc_id", xxhash64("text").alias("fingerprint"))
    grouped = hashed.join(get_binary_labels(labels, "toxic"), "doc_id").groupBy(
        "fingerprint", "label"
    )
    return (
        grouped.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
        .distinct()
    )


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct rows of ``word``, ``label`` and ``context`` (a neighbor hash)."""
    for batch in batches:
        tokens = _Tokens(batch["text"])
        label = np.repeat(
            batch["label"].to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
        )
        hashes = hash_words(tokens.words).take(tokens.ids)
        prev_hashes = np.append(np.uint64(0), hashes)
        next_hashes = np.append(hashes, np.uint64(0))
        prev_hashes[tokens.bounds] = next_hashes[tokens.bounds] = 0
        context = (prev_hashes[:-1] * _HASH_MULTIPLIER + next_hashes[1:]).view(np.int64)
        occurrences = pa.table({"word": tokens.ids, "label": label, "context": context})
        distinct = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([])
        yield from distinct.set_column(
            0, "word", tokens.words.take(distinct["word"])
        ).to_batches()


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in ``toxic`` and ``clean`` documents.

    Occurrences with the same neighbors count once; otherwise every word of a heavily duplicated
    toxic document would look toxic. The context is part of the shuffle key, which reduces skew
    from frequent words.
    """
    contexts = examples.mapInArrow(
        _extract_word_contexts, "word string, label boolean, context long"
    )
    by_word = contexts.distinct().groupBy("word")
    label = col("label")
    return by_word.agg(count_if(label).alias("toxic"), count_if(~label).alias("clean"))


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per lookup ``term``."""
    suffixed = concat("word", lit(_END_MARKER))
    terms = array_distinct(array(*(left(suffixed, lit(n)) for n in TERM_LENGTHS)))
    return words.withColumn("term", explode(terms))


def _score_terms(words: DataFrame, toxic_share: float, prior_count: float) -> DataFrame:
    """Compute each term's ``log_odds`` and ``z``, the square root of its likelihood-ratio statistic."""
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    class_stats = [(n_toxic, toxic_share), (n_clean, 1 - toxic_share)]
    toxic_freq, clean_freq = (
        count / share + prior_count for count, share in class_stats
    )
    deviance = sum(
        2 * count * log(greatest(count, lit(1)) / ((n_toxic + n_clean) * share))
        for count, share in class_stats
    )
    return (
        _explode_terms(words)
        .groupBy("term")
        .agg(
            log(toxic_freq / clean_freq).alias("log_odds"),
            sqrt(F.abs(deviance)).alias("z"),
        )
    )


def _calibrate(
    lexicon: Lexicon | StoredLexicon, examples: DataFrame, threshold: float
) -> ToxicityModel:
    """Fit the tail of clean passage scores above ``threshold``, then the logistic calibration.

    True log-odds have a decay rate of 1. This is used both as a prior with the weight of one
    passage and as the upper bound on the fitted decay.
    """
    excess = aggregate(
        "passages", lit(0.0), lambda acc, x: acc + x.log_odds - threshold
    )
    metrics = {
        "tokens": col("n_tokens"),
        "passages": size("passages"),
        "excess": excess,
    }
    scored = ScratchTable(
        lexicon.with_passages(examples).drop("text"),
        **{name: F.sum(when(~col("label"), value)) for name, value in metrics.items()},
    )
    n_tokens, n_passages, total_excess = (
        (scored.metrics[name] or 0) + 1 for name in metrics
    )
    decay = min(n_passages / total_excess, 1.0)
    model = ToxicityModel(
        lexicon, n_passages / n_tokens * math.exp(decay * threshold), decay
    )
    # Evidence is log-scaled, so rounding leaves a few thousand bins regardless of row count.
    bins = scored.rows.groupBy(F.round(model.evidence(), 2), "label").count().collect()
    scored.discard()
    intercept, slope = _fit_logistic_curve(
        *np.array(sorted(bins), float).reshape(-1, 3).T
    )
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic_curve(
    x: np.ndarray, label: np.ndarray, count: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. Platt's target smoothing keeps them finite."""
    n_toxic = count @ label
    n_clean = count @ (1 - label)
    target = np.where(label == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.stack([np.ones_like(x), x])
    coefs = np.zeros(2)
    ridge = 1e-3 * np.eye(2)
    for _ in range(1000):
        probability = (1 + np.tanh(coefs @ design / 2)) / 2
        gradient = design @ (count * (probability - target)) + ridge @ coefs
        hessian = design * (count * probability * (1 - probability)) @ design.T + ridge
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return float(coefs[0]), max(float(coefs[1]), 0.0)
    raise RuntimeError("the calibration curve has not converged")
