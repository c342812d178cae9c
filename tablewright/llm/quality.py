"""A supervised quality classifier over averaged subword embeddings.

A text's features are its words, its word bigrams and the character n-grams of each word padded with ``<`` and ``>``.
Case and punctuation are preserved. Each feature is hashed to a learned embedding, and the mean embedding is passed
through a softmax layer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tablewright.llm.batches import map_texts
from tablewright.llm.examples import SampleLimit, sample_examples
from tablewright.llm.words import (
    Words,
    bucket,
    combine_hashes,
    character_ngrams,
    hash_words,
    split_words,
)
from tablewright.workspace import materialize_as_table

_FEATURE_BITS = 18
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 4

# All bigrams of a repeated word share this feature, so repetition is also detected for words not seen in training.
_REPEATED_WORD_FEATURE = 0


class TrainingConfig(NamedTuple):
    """Embedding size and SGD settings. Each step uses one example, and the learning rate decays linearly to 0."""

    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 4.0
    seed: int = 0


class QualityModel(NamedTuple):
    """An embedding for each hashed feature, and the weights and biases of the softmax over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Features(NamedTuple):
    """Word and character n-gram features, indexed by vocabulary entry, and word bigram features, indexed by text."""

    words: Words
    entries: np.ndarray
    inner: np.ndarray
    pair_owners: np.ndarray
    pairs: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train with SGD on a sample of ``doc_id, text`` and ``doc_id, quality``, capped by ``limit``.

    Rows with a null id or text, or a label other than 0 or 1, are ignored. Duplicate labels count once, and a document
    with both labels is an example of each. A model trained on no examples, e.g. from empty tables, always scores 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize_as_table(
        matched_labels.orderBy(xxhash64("doc_id"), "quality").limit(limit.n_docs)
    )
    sample = sample_examples(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        "quality",
        limit,
    )
    rng = np.random.default_rng(config.seed)
    model = QualityModel(
        np.zeros((2**_FEATURE_BITS, config.dimensions), np.float32),
        rng.standard_normal((config.dimensions, 2), np.float32),
        np.zeros(2, np.float32),
    )
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_pylist()
    bags = [_bag_of_features(texts[i : i + 1]) for i in range(len(texts))]
    for step, i in enumerate(
        rng.integers(len(bags), size=config.steps) if bags else ()
    ):
        _sgd_step(
            model,
            *bags[i],
            int(labels[i]),
            config.learning_rate * (1 - step / config.steps),
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, without a shuffle.

    Only ``text`` is read, without truncation. Rows are scored independently, so null ids and duplicates pass through.
    A null or blank text maps to the zero vector, so its score depends only on the bias. Empty input gives empty output.
    """
    # The logits are linear in the mean embedding, so each embedding can be projected once, before averaging.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> pa.Array:
        words, vocab_indices, word_features, bigram_text_indices, bigram_features = (
            _extract_features(texts)
        )

        def sum_per_text(
            word_weights: np.ndarray | None, bigram_weights: np.ndarray | None
        ) -> np.ndarray:
            vocab_sums = np.bincount(vocab_indices, word_weights, len(words.vocabulary))
            text_sums = np.bincount(words.owners, vocab_sums[words.codes], len(texts))
            return text_sums + np.bincount(
                bigram_text_indices, bigram_weights, len(texts)
            )

        mean = sum_per_text(
            margins[word_features], margins[bigram_features]
        ) / np.maximum(sum_per_text(None, None), 1)
        return pa.array((1 + np.tanh((mean + bias) / 2)) / 2)

    return docs.withColumn("score", map_texts("text", score_batch, pa.float64()))


def _extract_features(texts: pa.Array) -> _Features:
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)
    padded_words = [
        f"<{word}>" for word in words.vocabulary.to_numpy(zero_copy_only=False)
    ]
    ngrams_by_length = list(character_ngrams(padded_words, _LONGEST_GRAM))[
        _SHORTEST_GRAM - 1 :
    ]
    vocab_indices = np.concatenate(
        [np.arange(len(hashes)), *(ngrams.words for ngrams in ngrams_by_length)]
    )
    word_features = bucket(
        np.concatenate([hashes, *(ngrams.hashes for ngrams in ngrams_by_length)]),
        _FEATURE_BITS,
    )

    is_bigram = words.owners[1:] == words.owners[:-1]
    first = hashes[words.codes[:-1][is_bigram]]
    second = hashes[words.codes[1:][is_bigram]]
    bigram_features = np.where(
        first == second,
        _REPEATED_WORD_FEATURE,
        bucket(combine_hashes(first, second), _FEATURE_BITS),
    )
    return _Features(
        words,
        vocab_indices,
        word_features,
        words.owners[1:][is_bigram],
        bigram_features,
    )


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of one text and their relative frequencies."""
    words, vocab_indices, word_features, _, bigram_features = _extract_features(text)
    counts = np.concatenate(
        [
            np.bincount(words.codes, minlength=len(words.vocabulary))[vocab_indices],
            np.ones(len(bigram_features)),
        ]
    )
    features, inverse = np.unique(
        np.concatenate([word_features, bigram_features]), return_inverse=True
    )
    return features, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
        np.float32
    )


def _sgd_step(
    model: QualityModel,
    features: np.ndarray,
    weights: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD update on the cross-entropy loss of a single example.

    The dense layer uses a smaller learning rate because every step updates it.
    """
    embeddings, output, bias = model
    vectors = embeddings.take(features, axis=0)
    mean = weights @ vectors
    logits = mean @ output + bias
    error = np.exp(logits - logits.max())
    error /= error.sum()
    error[label] -= 1
    embeddings[features] = vectors - np.outer(weights, learning_rate * (output @ error))
    output -= learning_rate / 100 * np.outer(mean, error)
    bias -= learning_rate / 100 * error
