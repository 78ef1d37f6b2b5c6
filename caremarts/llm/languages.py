"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed 1- to 3-grams. The weights are trained with
FTRL-Proximal under an elastic-net penalty (McMahan et al., 2013): in each epoch, tasks train on
shards of the examples and their updates are averaged. Temperature scaling, fitted on a holdout
set, then converts the logits into calibrated probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    pmod,
    xxhash64,
)

from caremarts.functions.draws import keyed_uniform
from caremarts.llm.corpus import sanitize_text
from caremarts.llm.text_arrays import LETTER, OTHER, character_classes
from caremarts.llm.workers import prepare_workers, with_computed_columns
from caremarts.operators.ordering import top_n_per_group
from caremarts.sources.scratch import ScratchTable

UNDETERMINED = "und"

# Each n-gram length has its own hash buckets. With MAX_LANGUAGES they bound the model's size.
_BUCKET_BITS = (12, 15, 16)
BUCKETS = sum(2**bits for bits in _BUCKET_BITS)
MAX_LANGUAGES = 256

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FIRST_COMBINING_MARK = 0x300
_EXAMPLES_PER_SHARD = 1024
_CALIBRATE_EVERY = 5
_STATE_DELTA_SCHEMA = "cell long, linear float, squared float"
_TEMPERATURES = np.geomspace(0.1, 10, 101)


@dataclass(frozen=True)
class Ftrl:
    """Learning rate and regularization hyperparameters for FTRL-Proximal."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        """Compute weights from the gradient accumulators; 0 where ``abs(linear) <= l1``."""
        thresholded = linear - np.clip(linear, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(squared)) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """Weights per hash bucket and language. ``offsets`` correct for class-balanced sampling."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language of ``text`` as ``lang_pred`` and its probability as ``score``.

        The result is ``und`` and 0 if the text is null or has no letters, or if the model is empty.
        Ties go to the language that sorts first. Texts are never truncated. Rows map one-to-one
        without a shuffle: duplicate rows get identical results, nulls in other columns have no
        effect, and empty input gives empty output. Existing ``lang_pred`` and ``score`` columns
        are overwritten and all others are preserved.
        """
        output_schema = "lang_pred string, score double"
        return with_computed_columns(
            docs, sanitize_text(), self._identify_batch, output_schema
        )

    def _identify_batch(self, texts: pa.Array) -> dict[str, list]:
        languages = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        for i, text in enumerate(texts.to_pylist() if self.languages else ()):
            buckets, values = _tf_idf(text, self.idf)
            if len(buckets):
                probs = _softmax(
                    values @ self.weights[buckets] / self.temperature + self.offsets
                )
                languages[i], scores[i] = self.languages[probs.argmax()], probs.max()
        return {"lang_pred": languages, "score": scores}

    def _logits_batch(self, texts: pa.Array) -> dict[str, list]:
        vectors = (_tf_idf(text, self.idf) for text in texts.to_pylist())
        return {
            "logits": [values @ self.weights[buckets] for buckets, values in vectors]
        }


def fit_language_model(
    docs: DataFrame, max_examples: int = 10_000, epochs: int = 3, ftrl: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights and temperature are fitted on
    a deterministic sample of at most ``max_examples``, with an equal quota per language. Duplicate
    texts count once, both in that sample and in the language priors.
    """
    prepare_workers(docs.sparkSession)
    sanitized = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = sanitized.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    language_stats = (
        labelled.groupBy("lang")
        .agg(F.count("*").alias("rows"), approx_count_distinct("text").alias("texts"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    counts = {row.lang: row.texts for row in language_stats}
    if len(counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"there are more than {min(MAX_LANGUAGES, max_examples)} languages"
        )
    if not counts:
        return LanguageModel((), np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))

    idf = _compute_idf(labelled, sum(row.rows for row in language_stats))
    quota = max_examples // len(counts)
    sample = ScratchTable(_balanced_sample(labelled, counts, quota), rows=F.count("*"))
    is_holdout = col("rank_no") % _CALIBRATE_EVERY == 0
    n_shards = math.ceil(sample.metrics["rows"] / _EXAMPLES_PER_SHARD) or 1
    weights = _train(
        sample.rows.filter(~is_holdout), idf, len(counts), n_shards, epochs, ftrl
    )
    offsets = np.log([max(count / quota, 1) for count in counts.values()])
    model = LanguageModel(tuple(counts), idf, weights, offsets)
    temperature = _fit_temperature(model, sample.rows.filter(is_holdout))
    sample.discard()
    return replace(model, temperature=temperature)


@cache
def _build_normalization_table() -> np.ndarray:
    """Map code points to a space, except letters and any marks or symbols past the Latin blocks."""
    classes = character_classes()
    codes = np.arange(len(classes), dtype=np.uint32)
    keep_mask = (classes == LETTER) | (classes == OTHER) & (
        codes >= _FIRST_COMBINING_MARK
    )
    return np.where(keep_mask, codes, np.uint32(ord(" ")))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram hash buckets and their counts; both are empty if it has no letters."""
    codes = _build_normalization_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    if LETTER not in character_classes().take(codes):
        return np.zeros(0, np.intp), np.zeros(0, np.int64)
    is_non_space = codes != ord(" ")
    codes = codes[np.append(True, is_non_space[1:] | is_non_space[:-1])]
    hashes = np.zeros(len(codes) + 1, np.uint32)
    buckets = []
    counts = []
    bucket_offset = 0
    for shift, bits in enumerate(_BUCKET_BITS):
        hashes = (hashes[:-1] + codes[shift:]) * _HASH_MULTIPLIER
        bucket_ids, bucket_counts = np.unique(hashes >> (32 - bits), return_counts=True)
        buckets.append(bucket_ids + bucket_offset)
        counts.append(bucket_counts)
        bucket_offset += 2**bits
    return np.concatenate(buckets, dtype=np.intp), np.concatenate(counts)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, values / (np.linalg.norm(values) or 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            doc_freqs[_count_ngrams(text)[0]] += 1
    nonzero_buckets = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"bucket": nonzero_buckets, "documents": doc_freqs[nonzero_buckets]}
    )


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each bucket, or 0 for unseen buckets."""
    partial_freqs = labelled.select("text").mapInArrow(
        _count_document_frequencies, "bucket long, documents long"
    )
    totals = (
        partial_freqs.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    idf = np.zeros(BUCKETS, np.float32)
    buckets, doc_freqs = (column.to_numpy() for column in totals.columns)
    idf[buckets] = 1 + np.log((1 + n_docs) / (1 + doc_freqs))
    return idf


def _balanced_sample(
    labelled: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language, with the language index as ``label``."""
    label = (array_position(lit(list(counts)), col("lang")) - 1).cast("int")
    candidates = labelled.select(
        label.alias("label"), "text", keyed_uniform("language", 0, "text").alias("draw")
    )
    sampling_rates = lit([quota / count for count in counts.values()])
    sampled = candidates.filter(col("draw") < sampling_rates[col("label")]).distinct()
    return top_n_per_group(sampled, ["label"], ["draw"], quota)


def _train(
    examples: DataFrame,
    idf: np.ndarray,
    n_classes: int,
    n_shards: int,
    epochs: int,
    ftrl: Ftrl,
) -> np.ndarray:
    state = np.zeros((2, BUCKETS, n_classes), np.float32)
    for epoch in range(epochs):
        deltas = (
            examples.withColumn("turn", keyed_uniform("turn", epoch, "draw", "label"))
            .withColumn("shard", pmod(xxhash64("turn"), lit(n_shards)))
            .repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_make_shard_trainer(state, idf, ftrl), _STATE_DELTA_SCHEMA)
            .groupBy("cell")
            .agg(
                *(
                    (F.sum(name) / n_shards).alias(name)
                    for name in ("linear", "squared")
                )
            )
            .toArrow()
        )
        for accumulator, name in zip(state, ("linear", "squared")):
            accumulator.flat[deltas["cell"].to_numpy()] += deltas[name].to_numpy()
    return ftrl.weights(*state)


def _make_shard_trainer(state: np.ndarray, idf: np.ndarray, ftrl: Ftrl):
    """Build a function that runs one FTRL step per example in a shard and returns state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        linear, squared = state.copy()
        for example in shard.sort_by("turn").to_pylist():
            buckets, values = _tf_idf(example["text"], idf)
            old_sq = squared[buckets]
            weights = ftrl.weights(linear[buckets], old_sq)
            error = _softmax(values @ weights)
            error[example["label"]] -= 1
            gradient = np.outer(values, error)
            squared[buckets] = new_sq = old_sq + gradient**2
            linear[buckets] += (
                gradient - (np.sqrt(new_sq) - np.sqrt(old_sq)) / ftrl.alpha * weights
            )
        linear = (linear - state[0]).ravel()
        squared = (squared - state[1]).ravel()
        cells = np.flatnonzero((linear != 0) | (squared != 0))
        return pa.table(
            {"cell": cells, "linear": linear[cells], "squared": squared[cells]}
        )

    return train_shard


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Label smoothing, as if one extra example were misclassified, keeps it from collapsing to 0.
    """
    scored = with_computed_columns(
        examples, col("text"), model._logits_batch, "logits array<float>"
    )
    table = scored.select("label", "logits").toArrow()
    if not len(table):
        return 1.0
    logits = np.array(table["logits"].to_pylist())
    smoothing = 1 / (len(table) + 1)
    targets = np.full(logits.shape, smoothing / len(model.languages))
    targets[np.arange(len(table)), table["label"].to_numpy()] += 1 - smoothing
    return float(min(_TEMPERATURES, key=partial(_log_loss, logits, targets)))


def _log_loss(logits: np.ndarray, targets: np.ndarray, temperature: float) -> float:
    return -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))
