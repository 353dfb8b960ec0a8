"""Feature selection for binary text classification over expressions: words, word stems and word pairs (bigrams).

An expression is scored by its continuation counts, the number of distinct words that precede it in each class.
Duplicate documents do not increase these counts, so a heavily duplicated text cannot bias its neutral words.

Stems and pairs are built only from words that are not discriminative on their own. A stem pools word forms that are
individually too rare to score, and a pair captures a discriminative phrase made of neutral words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    log,
    shiftright,
    try_divide,
    xxhash64,
    zeroifnull,
)

from aislewise.llm.arrays import find_sorted, scatter
from aislewise.llm.corpus import TEXT, TEXT_KEY
from aislewise.llm.tasks import Batches, iter_row_blocks, broadcast_model
from aislewise.llm.words import TokenizedTexts, tokenize_letters, hash_words
from aislewise.operators.skew import LookupTable, find_heavy_keys
from aislewise.workspace import materialize

_STEM_LETTERS = 5
# The expression key, part of the preceding word's key, and the class label are packed into one 64-bit integer.
_CONTEXT_BITS = 22
_KEY_BITS = 62 - _CONTEXT_BITS
# A word's key differs from its stem's key only in these low bits, which are never all zero for a word.
_WORD_FORM_MASK = 2**12 - 1
_CLASS_COUNT_COLUMNS = ("in_class_0", "in_class_1")
# Fraction of rows sampled to detect skewed pair keys. The counts themselves use all rows.
_LOAD_SAMPLE = 0.01

_BlockFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class SelectionCriteria:
    """Thresholds for selecting an expression as discriminative.

    Its G statistic must be at least `min_evidence` (the default corresponds to p = 0.0001), and it must be at least
    `min_ratio` times as frequent in one class as in the other. There is no minimum corpus frequency.
    """

    min_evidence: float = 15.14
    min_ratio: float = 3.0


class Expressions:
    """A set of expression `key`s of any size. `keys` is a sorted array if small enough to broadcast, otherwise None."""

    def __init__(self, df: DataFrame):
        self._lookup = LookupTable(df.select("key").distinct(), ["key"])
        self.keys = (
            np.sort(self._lookup.table.toArrow()["key"].to_numpy())
            if self._lookup.is_small
            else None
        )

    def __len__(self) -> int:
        return self._lookup.table.count() if self.keys is None else len(self.keys)

    def map_blocks(
        self, texts: DataFrame, function: _BlockFunction, schema: str
    ) -> DataFrame:
        """Call `function` with each block of rows and a sorted key array that covers all matches in the block's `text`.

        If the key set is too large to broadcast, a join attaches the matching keys to each text instead.
        """
        if self.keys is not None:
            return texts.mapInArrow(
                partial(
                    _map_with_broadcast_keys,
                    function,
                    broadcast_model(texts.sparkSession, self.keys),
                ),
                schema,
            )
        texts = texts.withColumn(TEXT_KEY, xxhash64(TEXT))
        candidates = texts.select(TEXT_KEY, TEXT).mapInArrow(
            _extract_candidate_keys, f"{TEXT_KEY} bigint, key bigint"
        )
        matched = self._lookup.attach_to(
            materialize(candidates.distinct()), "left_semi"
        )
        keys_by_text = LookupTable(
            matched.groupBy(TEXT_KEY).agg(collect_list("key").alias("keys")), [TEXT_KEY]
        )
        return (
            keys_by_text.attach_to(texts)
            .drop(TEXT_KEY)
            .mapInArrow(partial(_map_with_joined_keys, function), schema)
        )


def select_discriminative_expressions(
    examples: DataFrame, criteria: SelectionCriteria
) -> Expressions:
    """Select all discriminative expressions from examples with a 0/1 `label` and a full `text`."""
    is_discriminative = (col("evidence") >= criteria.min_evidence) & (
        col("higher_rate") >= criteria.min_ratio * col("lower_rate")
    )
    words = _add_g_statistic(
        materialize(
            _continuation_counts(
                examples.mapInArrow(_word_continuations, "seen bigint")
            )
        )
    )
    stem_key = col("key").bitwiseAND(~_WORD_FORM_MASK).alias("key")
    stems = _add_g_statistic(
        materialize(
            words.filter(~is_discriminative)
            .groupBy(stem_key)
            .agg(*[F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS])
        )
    )
    pair_observations = Expressions(words.filter(is_discriminative)).map_blocks(
        examples, _pair_continuations, "seen bigint"
    )
    pairs = _add_g_statistic(_pair_counts(pair_observations))
    return Expressions(words.union(stems).union(pairs).filter(is_discriminative))


def match_longest_expressions(
    words: TokenizedTexts, expression_keys: np.ndarray
) -> np.ndarray:
    """Return each word's index in the sorted keys: try the pair it ends, then the word, then its stem, else -1."""
    vocab_keys = _word_keys(words)
    word_matches = find_sorted(expression_keys, vocab_keys)
    unigram_matches = np.where(
        word_matches < 0,
        find_sorted(expression_keys, vocab_keys & ~_WORD_FORM_MASK),
        word_matches,
    )
    keys = vocab_keys[words.codes]
    pair_matches = find_sorted(expression_keys, _pair_keys(words.previous(keys), keys))
    return np.where(pair_matches < 0, unigram_matches[words.codes], pair_matches)


def _map_with_broadcast_keys(
    function: _BlockFunction, keys: Broadcast, batches: Batches
) -> Batches:
    for rows in iter_row_blocks(batches, TEXT):
        yield function(rows, keys.value)


def _map_with_joined_keys(function: _BlockFunction, batches: Batches) -> Batches:
    for rows in iter_row_blocks(batches, TEXT):
        yield function(
            rows.drop_columns(["keys"]), np.unique(rows["keys"].flatten().to_numpy())
        )


def _extract_candidate_keys(batches: Batches) -> Batches:
    """Yield the keys of all words, stems and pairs in each text."""
    for rows in iter_row_blocks(batches, TEXT):
        words = tokenize_letters(rows[TEXT])
        keys = _word_keys(words)[words.codes]
        text_keys = np.repeat(rows[TEXT_KEY].to_numpy(), words.counts())
        for candidate_keys in (
            keys,
            keys & ~_WORD_FORM_MASK,
            _pair_keys(words.previous(keys), keys),
        ):
            yield pa.record_batch({TEXT_KEY: text_keys, "key": candidate_keys})


def _observation_key() -> Column:
    return shiftright("seen", _CONTEXT_BITS + 1)


def _class_count_aggregates() -> list[Column]:
    return [
        count_if(col("seen") % 2 == label).alias(name)
        for label, name in enumerate(_CLASS_COUNT_COLUMNS)
    ]


def _continuation_counts(observations: DataFrame) -> DataFrame:
    """Count distinct preceding words per `key` and class from the packed `seen` column."""
    return (
        observations.distinct()
        .groupBy(_observation_key().alias("key"))
        .agg(*_class_count_aggregates())
    )


def _pair_counts(observations: DataFrame) -> DataFrame:
    """Compute continuation counts for mostly rare keys, where partial aggregation would barely reduce the shuffle.

    Deduplication and counting share a single shuffle by key. Only hot keys use a separate shuffle for each step.
    """
    hot_keys = find_heavy_keys(
        observations.select(_observation_key().alias("key")), ["key"], _LOAD_SAMPLE
    )
    join_condition = _observation_key() == col("key")
    non_hot_rows = (
        observations
        if hot_keys is None
        else observations.join(hot_keys, join_condition, "left_anti")
    )
    counts = (
        non_hot_rows.repartition(_observation_key())
        .withColumn("key", _observation_key())
        .distinct()
        .groupBy("key")
        .agg(*_class_count_aggregates())
    )
    return (
        counts
        if hot_keys is None
        else counts.union(
            _continuation_counts(
                observations.join(hot_keys, join_condition, "left_semi")
            )
        )
    )


def _word_continuations(batches: Batches) -> Batches:
    for rows in iter_row_blocks(batches, TEXT):
        words = tokenize_letters(rows[TEXT])
        keys = _word_keys(words)[words.codes]
        yield _encode_observations(
            keys,
            words.previous(keys),
            np.repeat(rows["label"].to_numpy(), words.counts()),
        )


def _pair_continuations(
    rows: pa.RecordBatch, telling_words: np.ndarray
) -> pa.RecordBatch:
    words = tokenize_letters(rows[TEXT])
    vocab_keys = _word_keys(words)
    keys = vocab_keys[words.codes]
    labels = np.repeat(rows["label"].to_numpy(), words.counts())
    prev_keys = words.previous(keys)
    is_neutral = (find_sorted(telling_words, vocab_keys) < 0)[words.codes]
    is_pair_end = is_neutral & words.previous(is_neutral)
    return _encode_observations(
        _pair_keys(prev_keys[is_pair_end], keys[is_pair_end]),
        words.previous(prev_keys)[is_pair_end],
        labels[is_pair_end],
    )


def _encode_observations(
    keys: np.ndarray, prev_keys: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    packed = (keys << _CONTEXT_BITS | prev_keys % 2**_CONTEXT_BITS) << 1 | labels
    return pa.record_batch({"seen": pa.array(packed).unique()})


def _add_g_statistic(counts: DataFrame) -> DataFrame:
    """Add each key's higher and lower per-class rate, and its G statistic as `evidence`.

    The totals are computed in the same plan and reuse the same shuffle, so the counts need not be materialized.
    """
    sums = {f"all_{name}": F.sum(name) for name in _CLASS_COUNT_COLUMNS}
    counts = counts.crossJoin(
        broadcast(counts.agg(*[total.alias(name) for name, total in sums.items()]))
    )
    totals = [col(name) for name in sums]
    rates = [
        try_divide(name, total) for name, total in zip(_CLASS_COUNT_COLUMNS, totals)
    ]
    pooled_rate = sum(map(col, _CLASS_COUNT_COLUMNS)) / sum(totals)
    g_statistic = sum(
        2 * col(name) * zeroifnull(log(rate / pooled_rate))
        for name, rate in zip(_CLASS_COUNT_COLUMNS, rates)
    )
    return counts.withColumns(
        {
            "higher_rate": greatest(*rates),
            "lower_rate": least(*rates),
            "evidence": g_statistic,
        }
    )


def _word_keys(words: TokenizedTexts) -> np.ndarray:
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, _STEM_LETTERS
    ).dictionary_encode()
    stem_keys = (hash_words(stems.dictionary) >> (64 - _KEY_BITS)).astype(
        np.int64
    ) & ~_WORD_FORM_MASK
    return (
        stem_keys[stems.indices]
        + (hash_words(words.vocabulary) % _WORD_FORM_MASK).astype(np.int64)
        + 1
    )


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        scatter(scatter(~first.view(np.uint64)) + second.view(np.uint64))
        >> (64 - _KEY_BITS)
    ).astype(np.int64)
