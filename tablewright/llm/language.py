"""Word-level language identification with a linear-chain conditional random field (CRF).

Text is split on ASCII whitespace and lowercased, and everything except letters and their combining marks is
removed. Each word is scored by its prefixes, suffixes and character n-grams and by a lexicon of whole words.
Learned transition weights connect adjacent words, so a text can switch language at any word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.llm.batches import map_texts, with_struct_fields
from tablewright.llm.crf import Posteriors, labels_in_blocks
from tablewright.llm.examples import SampleLimit, sample_examples
from tablewright.llm.words import (
    Words,
    bucket,
    combine_hashes,
    character_ngrams,
    hash_words,
    split_words,
)

UNDETERMINED = "und"

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 3
_PREFIX = np.uint64(2**32)
_SUFFIX = np.uint64(2**33)

# Number of (word, language) pairs processed per inference block.
_BLOCK_CELLS = 2**21

# Ensures that even the smallest sample gets enough updates for the weights to converge.
_MIN_UPDATES = 120
_RUNS_PER_UPDATE = 160
_MEAN_RUN_WORDS = 30
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "n_words": pa.int64()}
)
_SPAN_TYPE = pa.struct(
    {"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}
)


class LanguageModel(NamedTuple):
    """CRF parameters: a weight per language and hashed feature, and a transition weight per language pair."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    seed: int = 0,
    epochs: float = 1.0,
) -> LanguageModel:
    """Train on a language-balanced sample of ``doc_id, text, lang`` rows, capped by ``sample_limit``.

    Each document has one label, so code-switched text is synthesized by splicing runs of words. Its label likelihood
    is maximized with AdaGrad over ``epochs`` times as many words as the sample contains. Rows with a null ``lang`` or
    no letters are ignored; if no rows remain, the model has no languages.
    """
    examples = sample_examples(docs, "lang", sample_limit, balanced=True)
    words = _extract_alphabetic_words(examples["text"].combine_chunks())
    doc_indices = np.unique(words.owners)
    languages, doc_labels = np.unique(
        examples["label"].take(doc_indices).to_numpy(), return_inverse=True
    )
    n = len(languages)
    model = LanguageModel(
        languages.tolist(),
        np.zeros((n, 2**_FEATURE_BITS), np.float32),
        np.zeros((n, n)),
    )
    if n > 1:
        labels = doc_labels[np.searchsorted(doc_indices, words.owners)]
        n_updates = max(
            math.ceil(epochs * len(labels) / (_RUNS_PER_UPDATE * _MEAN_RUN_WORDS)),
            _MIN_UPDATES,
        )
        _train(
            model,
            words.vocabulary,
            [words.codes[labels == label] for label in range(n)],
            n_updates,
            seed,
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the language with the largest expected share of words), ``score`` (that share), ``n_words``.

    Only ``text`` is read, in full, and rows are classified independently, so null ids and duplicates pass through.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Existing columns with these three names are replaced, and empty input returns
    no rows. No shuffle is needed, and very long texts are processed in blocks without affecting the result.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        words = _extract_alphabetic_words(texts)
        n_words = np.bincount(words.owners, minlength=len(texts))
        expected_counts = np.zeros((1 + len(model.languages), len(texts)))
        for block, probs in _predict_word_probabilities(words, model):
            expected_counts[1:] += [
                np.bincount(words.owners[block], lang_probs, len(texts))
                for lang_probs in probs.T
            ]
        shares = expected_counts / np.maximum(n_words, 1)
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            shares.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, shares.max(axis=0).clip(0, 1), n_words],
            fields=list(_PREDICTION_TYPE),
        )

    return with_struct_fields(docs, map_texts("text", predict_batch, _PREDICTION_TYPE))


def find_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: runs of consecutive words with the same most likely language, as ``lang, first_word, n_words``.

    Word indices are zero-based. A text that ``identify_languages`` labels ``und`` has no spans.
    """

    def segment_batch(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([[]] * len(texts), pa.list_(_SPAN_TYPE))
        words = _extract_alphabetic_words(texts)
        labels = np.zeros(len(words.codes), np.int32)
        for block, probs in _predict_word_probabilities(words, model):
            labels[block] = probs.argmax(axis=1)
        starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(words.owners, prepend=-1)
        )
        doc_indices = words.owners[starts]
        columns = [
            pa.array(model.languages).take(labels[starts]),
            starts - np.searchsorted(words.owners, doc_indices),
            np.diff(starts, append=len(labels)),
        ]
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE))
        )

    return docs.withColumn(
        "spans", map_texts("text", segment_batch, pa.list_(_SPAN_TYPE))
    )


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"^\PL+|[^\pL\pM]+", ""
    )
    encoded = normalized.dictionary_encode()
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[tokens.codes]
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[tokens.codes[is_word]],
        tokens.owners[is_word],
    )


def _iter_hashed_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of parallel arrays: vocabulary indices and their hashed feature indices."""
    yield np.arange(len(vocabulary)), bucket(hash_words(vocabulary), _FEATURE_BITS)
    for ngrams in character_ngrams(
        vocabulary.to_numpy(zero_copy_only=False), _MAX_NGRAM_LENGTH
    ):
        yield ngrams.words, bucket(ngrams.hashes, _FEATURE_BITS)
        for is_affix, salt in (
            (ngrams.is_prefix, _PREFIX),
            (ngrams.is_suffix, _SUFFIX),
        ):
            yield ngrams.words[is_affix], bucket(
                combine_hashes(ngrams.hashes[is_affix], salt), _FEATURE_BITS
            )


def _score_words(vocabulary: pa.Array, weights: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(vocabulary), len(weights)))
    for word_indices, features in _iter_hashed_features(vocabulary):
        for language, lang_weights in enumerate(weights):
            scores[:, language] += np.bincount(
                word_indices, lang_weights[features], len(vocabulary)
            )
    return scores


def _predict_word_probabilities(
    words: Words, model: LanguageModel
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice of each block of words, with the probability of every language for each word in it."""

    def score_block(block: slice) -> np.ndarray:
        is_used = np.bincount(words.codes[block], minlength=len(words.vocabulary)) > 0
        return _score_words(words.vocabulary.filter(is_used), model.weights)[
            is_used.cumsum()[words.codes[block]] - 1
        ]

    if model.languages:
        yield from labels_in_blocks(
            score_block,
            model.transitions,
            words.owners,
            _BLOCK_CELLS // len(model.languages),
        )


def _sample_code_switched_text(
    streams: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate runs of words from random offsets in random languages, returning word codes and language labels."""
    languages = rng.integers(len(streams), size=_RUNS_PER_UPDATE)
    lengths = rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_UPDATE)
    runs = [
        streams[language].take(
            rng.integers(len(streams[language])) + np.arange(length), mode="wrap"
        )
        for language, length in zip(languages, lengths)
    ]
    return np.concatenate(runs), np.repeat(languages, lengths)


def _train(
    model: LanguageModel,
    vocabulary: pa.Array,
    streams: list[np.ndarray],
    n_updates: int,
    seed: int,
) -> None:
    _, weights, transitions = model
    rng = np.random.default_rng(seed)
    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    for _ in range(n_updates):
        codes, labels = _sample_code_switched_text(streams, rng)
        unique_codes, codes = np.unique(codes, return_inverse=True)
        batch_vocabulary, targets = (
            vocabulary.take(unique_codes),
            np.eye(len(streams))[labels],
        )
        posteriors = Posteriors(
            _score_words(batch_vocabulary, weights)[codes],
            transitions,
            np.zeros(len(codes)),
        )

        gradient = targets[:-1].T @ targets[1:] - posteriors.expected_transitions()
        transition_grad_sq_sum += gradient**2
        transitions += (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_grad_sq_sum)
        )

        word_indices, features = map(
            np.concatenate, zip(*_iter_hashed_features(batch_vocabulary))
        )
        active_features, features = np.unique(features, return_inverse=True)
        errors = [
            np.bincount(codes, error) for error in (targets - posteriors.labels).T
        ]
        gradient = np.array(
            [np.bincount(features, error[word_indices]) for error in errors]
        )
        weight_grad_sq_sum[:, active_features] += gradient**2
        weights[:, active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq_sum[:, active_features])
        )
