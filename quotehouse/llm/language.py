"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The weights are fitted on a bounded
sample with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty yields a sparse model, and the
probabilities are calibrated by temperature scaling on a holdout set (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse.llm.batches import (
    split_batches,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    run_start_mask,
)
from quotehouse.llm.frames import PortableBroadcast

UNDETERMINED = "und"
NGRAM_SIZES = 3
FEATURE_BITS = 16

# Each row counts for at least 64 bytes, so row indices within a batch fit in 16 bits.
_BATCH_BYTES = 1 << 17
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has one row per language and one column per hashed n-gram."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language and its probability for each text in one size-bounded batch."""
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        class_names = [*self.languages, UNDETERMINED]
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and has_letter.any():
            features, values, offsets = _vectors(texts.filter(has_letter), self.idf)
            logits = [
                np.add.reduceat(row.take(features) * values, offsets[:-1])
                for row in self.weights
            ]
            probs = _softmax(np.array(logits, float).T / self.temperature)
            class_ids[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return pa.array(class_names).take(class_ids), scores


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = 4000,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 2,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    The weights and temperature are fitted on at most ``max_examples`` untruncated texts, sampled by
    hash and balanced across languages as far as the data allows. Duplicate rows count towards the
    document frequencies but are deduplicated in the sample. If there are no valid rows, the model
    has no languages.
    """
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    valid_df = valid_df.select(F.col("lang").cast("string"), "text")
    idf = _inverse_document_frequencies(valid_df)
    examples = (
        _sample_examples(valid_df, max_examples)
        .mapInArrow(
            partial(_vectorise, idf=idf),
            "lang string, draw long, features array<int>, values array<float>",
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("lang", "ascending")])
    )
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), object), return_inverse=True
    )
    vectors = [
        (idx.values.to_numpy(), vals.values.to_numpy())
        for idx, vals in zip(examples["features"], examples["values"])
    ]

    # Hold out every fifth example of each language for temperature calibration.
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[4::5]] = True
    train_examples = [
        (*vectors[row], labels[row]) for row in np.flatnonzero(~is_holdout)
    ]
    weights = fit_ftrl(train_examples * epochs, len(idf), len(languages), l1, l2)
    logits = [
        weights[:, vectors[row][0]] @ vectors[row][1]
        for row in np.flatnonzero(is_holdout)
    ]
    temperature = (
        fit_temperature(np.array(logits, float), labels[is_holdout]) if logits else 1.0
    )
    return LanguageModel(tuple(languages), idf, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``docs`` without ``text``, adding each row's predicted ``lang_pred`` and its probability ``score``.

    Each text is classified as a whole. A text that is null or has no letters gets ``und`` and 0, as
    does every text if the model has no languages. Ties are broken by language name. Existing
    ``lang_pred`` and ``score`` columns are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = (
        StructType([*docs.drop("text").schema.fields])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return docs.mapInArrow(
        partial(_predict_batches, shared=PortableBroadcast(docs.sparkSession, model)),
        schema,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose text contains a letter and whose predicted language has probability at least ``min_score``.

    If ``languages`` is given, the prediction must also be one of them. A model with no languages keeps
    every text that contains a letter. Rows are returned unchanged.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER))
    allowed = pa.array(
        model.languages if languages is None else list(languages), pa.string()
    )
    filter_fn = partial(
        _filter_batches,
        shared=PortableBroadcast(docs.sparkSession, model),
        min_score=min_score,
        wanted=allowed,
    )
    return docs.mapInArrow(filter_fn, docs.schema)


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    size: int,
    num_classes: int,
    l1: float,
    l2: float,
    alpha: float = 2.0,
) -> np.ndarray:
    """Fit softmax weights in one pass over sparse ``(features, values, label)`` examples.

    Learning rates are per-coordinate. ``z``, ``n`` and the base learning rate ``alpha`` follow the
    notation of McMahan et al. (2013).
    """
    z = np.zeros((size, num_classes), np.float32)
    n = np.zeros((size, num_classes), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / ((1 + np.sqrt(n)) / alpha + l2)

    for features, values, label in examples:
        prev_z, prev_n = z[features], n[features]
        weights = compute_weights(prev_z, prev_n)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        n[features] = new_n = prev_n + gradient**2
        z[features] = (
            prev_z + gradient - (np.sqrt(new_n) - np.sqrt(prev_n)) / alpha * weights
        )
    return np.ascontiguousarray(compute_weights(z, n).T)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimises log loss.

    Labels are smoothed as if one additional example had been misclassified, so that a perfectly
    classified set doesn't drive the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(_softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _inverse_document_frequencies(valid_df: DataFrame) -> np.ndarray:
    partial_counts = valid_df.select("text").mapInArrow(
        _count_document_frequencies, "feature int, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros((1 << FEATURE_BITS) + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])) + 1).astype(np.float32)


def _sample_examples(valid_df: DataFrame, size: int) -> DataFrame:
    """Sample on text hashes, then join back to the texts so that only sampled texts are shuffled."""
    hashed = valid_df.withColumn("draw", F.xxhash64("text"))
    # Spark only applies a window group limit before the shuffle for limits up to 1000, so salt each language.
    num_salts = -(-size // 1000)
    rank = F.row_number().over(
        Window.partitionBy("lang", F.pmod("draw", F.lit(num_salts))).orderBy("draw")
    )
    ranked = (
        hashed.select("lang", "draw")
        .distinct()
        .withColumn("turn", rank)
        .where(F.col("turn") <= min(size, 1000))
    )
    sampled_keys = F.broadcast(ranked.orderBy("turn", "draw", "lang").limit(size))
    return hashed.join(sampled_keys, ["lang", "draw"], "left_semi").dropDuplicates(
        ["lang", "draw"]
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each lower-cased text, their counts, and per-text offsets."""
    # Pad each text so that no n-gram depends on an adjacent row.
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " " * NGRAM_SIZES, ""
    )
    codepoints = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    text_start_keys = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(
        FEATURE_BITS
    )
    text_prefixes = np.repeat(text_start_keys[:-1].astype(np.uint32), lengths)
    padding_idx = (
        lengths_to_offsets(lengths)[1:, None] - np.arange(1, NGRAM_SIZES + 1)
    ).ravel()

    keys = np.zeros((NGRAM_SIZES, len(codepoints)), np.uint32)
    rolling_hash = np.zeros(len(codepoints), np.uint32)
    for shift, row in enumerate(keys):
        rolling_hash[: len(codepoints) - shift] += codepoints[shift:]
        rolling_hash *= np.uint32(0x9E3779B1)
        np.right_shift(rolling_hash, np.uint32(32 - FEATURE_BITS), out=row)
        row[padding_idx] = 0
        row |= text_prefixes
    keys = keys.ravel()
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts]
    features = (distinct_keys & np.uint32((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return (
        features,
        np.diff(run_starts, append=len(keys)),
        np.searchsorted(distinct_keys, text_start_keys),
    )


def _vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency, as features, values and offsets."""
    features, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return (
        features,
        values
        / np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
        ),
        offsets,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per feature in one partition. The index after the last feature holds the total count."""
    doc_counts = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        doc_counts += np.bincount(
            _count_ngrams(batch["text"])[0], minlength=len(doc_counts)
        )
        doc_counts[-1] += len(batch)
    nonzero_idx = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"feature": nonzero_idx.astype(np.int32), "documents": doc_counts[nonzero_idx]}
    )


def _vectorise(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        features, values, offsets = _vectors(batch["text"], idf)
        vectors = {
            "features": to_list_array(features, offsets),
            "values": to_list_array(values, offsets),
        }
        yield pa.record_batch({"lang": batch["lang"], "draw": batch["draw"]} | vectors)


def _predict_batches(
    batches: Iterator[pa.RecordBatch], shared: PortableBroadcast[LanguageModel]
) -> Iterator[pa.RecordBatch]:
    model = shared.load()
    for batch in batches:
        predictions = [
            model.predict(chunk["text"])
            for chunk in split_batches([batch], "text", _BATCH_BYTES)
        ]
        if predictions:
            langs, scores = zip(*predictions)
            with_lang = batch.drop_columns("text").append_column(
                "lang_pred", pa.concat_arrays(langs)
            )
            yield with_lang.append_column("score", pa.array(np.concatenate(scores)))


def _filter_batches(
    batches: Iterator[pa.RecordBatch],
    shared: PortableBroadcast[LanguageModel],
    min_score: float,
    wanted: pa.Array,
) -> Iterator[pa.RecordBatch]:
    model = shared.load()
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        langs, scores = model.predict(batch["text"])
        yield batch.filter(
            pc.and_(
                pc.is_in(langs, wanted), pa.array((scores > 0) & (scores >= min_score))
            )
        )
