"""Language identification by word-first backoff (HeLI; Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by its longest character n-grams found in the model, backing off one character at a time. A text's score for a
language is the mean over its words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislewise.llm.arrays import concat_ranges, hash_ngrams, find_ngram_starts
from aislewise.llm.corpus import DOC_ID, TEXT, with_row_key, sanitize_text
from aislewise.llm.tasks import (
    Batches,
    slice_by_size,
    blockwise_udf,
    byte_sizes,
    to_python_values,
    broadcast_model,
)
from aislewise.llm.words import tokenize_letters, hash_words
from aislewise.operators.skew import LookupTable
from aislewise.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_FEATURES = 8_000_000

_WHOLE_WORD = 0
# A feature unseen in a language is treated as this many times rarer than the rarest known feature of the same length.
_UNSEEN_FACTOR = 5
_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class _FeatureIndex:
    """Known features of one length, sorted by hash, with one entry per feature and language that has it.

    A gain is the log frequency relative to an unseen feature, so a language with no entry has a gain of zero.
    """

    hashes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages in descending order of training size, and their features keyed by length in backoff order."""

    languages: list[str]
    features: dict[int, _FeatureIndex]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: `doc_id`, the `language` of its full text, and a `confidence` from 0 to 1.

        Confidence is the predicted language's per-word likelihood, normalized over all languages. Ties are broken by
        most training text, then by name. Null text, text with no letters, and any text scored by an empty model get
        `und` and 0. Duplicate rows and null ids each get their own row. Extra columns are ignored, and empty input
        returns an empty result.
        """
        model_broadcast = broadcast_model(documents.sparkSession, self)
        predict = blockwise_udf(
            lambda texts: model_broadcast.value._predict(texts),
            "struct<language: string, confidence: double>",
            _BLOCK_BYTES,
        )
        return (
            with_row_key(documents)
            .select(DOC_ID, predict(TEXT).alias("found"))
            .select(DOC_ID, "found.*")
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            words = tokenize_letters(texts)
            text_indices = words.text_index()
            sums = [
                np.bincount(text_indices, gains[words.codes], len(texts))
                for gains in self._word_gains(words.vocabulary)
            ]
            means = np.stack(sums) / np.maximum(words.counts(), 1)
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in to_python_values(texts)], bool
            )
            predictions[has_letters] = np.array(self.languages, object)[
                means.argmax(axis=0)[has_letters]
            ]
            confidence[has_letters] = (
                1 / np.exp(means - means.max(axis=0)).sum(axis=0)[has_letters]
            )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), confidence], ["language", "confidence"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of the mean gain of each word's longest known features."""
        gains = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for length, feature_index in self.features.items():
            word_indices, hashes = _extract_features(words.take(unscored), length)
            entry_starts = np.searchsorted(feature_index.hashes, hashes)
            entry_counts = (
                np.searchsorted(feature_index.hashes, hashes, side="right")
                - entry_starts
            )
            match_counts = np.bincount(
                word_indices[entry_counts > 0], minlength=len(unscored)
            )
            entries = concat_ranges(entry_starts, entry_counts)
            word_indices = np.repeat(word_indices, entry_counts)
            np.add.at(
                gains,
                (feature_index.languages[entries], unscored[word_indices]),
                feature_index.gains[entries] / match_counts[word_indices],
            )
            unscored = unscored[match_counts == 0]
        return gains


def train_language_model(
    documents: DataFrame,
    label: str = "lang",
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    max_features: int = MAX_FEATURES,
) -> LanguageModel:
    """Train on word and character n-gram counts from every full text with a non-null `label`, including duplicates.

    Each language keeps only the features that meet a minimum relative frequency, chosen to cap the model at
    `max_features` entries of 16 bytes. Rarer words are still scored by backing off to their n-grams.
    """
    lengths = [_WHOLE_WORD, *range(max_ngram_length, 0, -1)]
    labelled = documents.select(
        col(label).cast("string").alias("language"), sanitize_text().alias(TEXT)
    ).dropna()
    words = _aggregate_partial_counts(
        labelled, _count_words, "language string, word string"
    )
    count_features = partial(_count_features, lengths=lengths)
    counts = materialize(
        _aggregate_partial_counts(
            words, count_features, "language string, length bigint, hash bigint"
        )
    )
    totals = LookupTable(
        counts.groupBy("language", "length").agg(F.sum("count").alias("total")),
        ["language", "length"],
    )
    word_totals = totals.table.filter(col("length") == _WHOLE_WORD).collect()
    languages = [
        row.language
        for row in sorted(word_totals, key=lambda row: (-row.total, row.language))
    ]
    frequencies = totals.attach_to(counts).selectExpr(
        "language", "length", "hash", "count / total AS frequency"
    )
    features = frequencies.filter(
        col("frequency") >= len(languages) * len(lengths) / max_features
    ).toArrow()
    return LanguageModel(
        languages,
        {
            length: _build_feature_index(
                features.filter(pc.field("length") == length), languages
            )
            for length in lengths
        },
    )


def _aggregate_partial_counts(
    df: DataFrame, count_partition: Callable[[Batches], Batches], key_schema: str
) -> DataFrame:
    partial_counts = df.mapInArrow(count_partition, f"{key_schema}, count bigint")
    return partial_counts.groupBy(partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature: whole words, or character n-grams of space-padded words."""
    if length == _WHOLE_WORD:
        return np.arange(len(words)), hash_words(words).view(np.int64)
    characters = np.frombuffer(
        "".join(f" {word} " for word in to_python_values(words)).encode("utf-32-le"),
        "<u4",
    )
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 2
    )
    starts = find_ngram_starts(word_indices, length)
    return word_indices[starts], hash_ngrams(characters, length)[starts].view(np.int64)


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch[TEXT].filter(pc.equal(batch["language"], language))
            for block in slice_by_size(byte_sizes(texts), _BLOCK_BYTES):
                words = tokenize_letters(texts[block])
                counts = np.bincount(words.codes)
                columns = {
                    "language": pa.repeat(language, len(counts)),
                    "word": words.vocabulary,
                    "count": counts,
                }
                yield pa.record_batch(columns)


def _count_features(batches: Batches, lengths: list[int]) -> Batches:
    for batch in batches:
        for language in batch["language"].unique():
            words = batch.filter(pc.equal(batch["language"], language))
            for length in lengths:
                word_indices, hashes = _extract_features(words["word"], length)
                encoded = pa.array(hashes).dictionary_encode()
                counts = np.bincount(
                    encoded.indices, words["count"].to_numpy()[word_indices]
                ).astype(np.int64)
                constants = {
                    "language": pa.repeat(language, len(counts)),
                    "length": pa.repeat(length, len(counts)),
                }
                yield pa.record_batch(
                    {**constants, "hash": encoded.dictionary, "count": counts}
                )


def _build_feature_index(features: pa.Table, languages: list[str]) -> _FeatureIndex:
    features = features.sort_by([("hash", "ascending"), ("language", "ascending")])
    frequencies = features["frequency"].to_numpy()
    gains = np.log(_UNSEEN_FACTOR * frequencies / frequencies.min(initial=1)).astype(
        np.float32
    )
    language_indices = pc.index_in(
        features["language"], pa.array(languages, pa.string())
    ).to_numpy()
    return _FeatureIndex(features["hash"].to_numpy(), language_indices, gains)
