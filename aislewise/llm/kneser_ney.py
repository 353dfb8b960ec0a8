"""Interpolated Kneser-Ney n-gram models (Chen and Goodman, 1998), one per class, with a shared final backoff.

Each class has its own counts at every order. All classes then back off to the same continuation counts, pooled across
classes, so an expression that is rare in every class has about the same probability in each.

Token ids start at 1; 0 is start-of-text padding. In a DataFrame an n-gram is an array of tokens. In memory it is packed
into one integer with the last token in the lowest bits. Neither representation prunes any counted n-gram.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from aislewise.llm.arrays import find_sorted
from aislewise.operators.skew import LookupTable
from aislewise.session import get_broadcast_threshold
from aislewise.workspace import materialize

TOKEN_BITS = 20
ORDER = 3
DISCOUNT = 0.75

_POOLED_LABEL = -1
_COLLECTED_BYTES_PER_GRAM = 48


@dataclass(frozen=True)
class _BackoffLevel:
    """Sorted n-grams with their discounted probabilities, and sorted contexts with their backoff weights."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    def interpolate(self, ngrams: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        discounted = np.append(self.probabilities, 0)[find_sorted(self.grams, ngrams)]
        return (
            discounted
            + np.append(self.leftovers, 1)[
                find_sorted(self.contexts, ngrams >> TOKEN_BITS)
            ]
            * backoff
        )


@dataclass(frozen=True)
class KneserNeyModels:
    """In-memory backoff levels keyed by class and order, over token ids 1 to `tokens`."""

    tokens: int
    levels: dict[tuple[int, int], _BackoffLevel]

    def log_probabilities(self, label: int, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each packed n-gram's last token given its context, for class `label`."""
        probabilities = np.full(len(ngrams), 1 / self.tokens)
        for level_label, order in _backoff_chain(label):
            if level := self.levels.get((level_label, order)):
                probabilities = level.interpolate(ngrams & _mask(order), probabilities)
        return np.log(probabilities)


def pack_ngrams(tokens: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Pack the n-gram ending at each token into an integer, using `text_indices` to stop at text boundaries."""
    ngrams = tokens.astype(np.int64)
    for lag in range(1, ORDER):
        prev_tokens = np.where(
            text_indices[lag:] == text_indices[:-lag], tokens[:-lag], 0
        )
        ngrams[lag:] |= prev_tokens.astype(np.int64) << (lag * TOKEN_BITS)
    return ngrams


@dataclass(frozen=True)
class KneserNeyTable:
    """Models stored as rows of `label`, `gram` and discounted `probability`, with vocabulary size `tokens`."""

    tokens: int
    grams: DataFrame

    def fits_in_memory(self) -> bool:
        """Return whether the n-grams can be packed and fit within the broadcast threshold."""
        estimated_bytes = self.grams.count() * _COLLECTED_BYTES_PER_GRAM
        return (
            self.tokens < 2**TOKEN_BITS
            and estimated_bytes <= get_broadcast_threshold(self.grams.sparkSession)
        )

    def collect(self, vocabulary: np.ndarray) -> KneserNeyModels:
        """Collect the models to the driver, numbering the tokens in the sorted `vocabulary` from 1."""
        rows = self.grams.withColumn("order", array_size("gram")).toArrow()
        levels = {
            (row["label"], row["order"]): _build_backoff_level(
                rows.filter(
                    (pc.field("label") == row["label"])
                    & (pc.field("order") == row["order"])
                ),
                vocabulary,
            )
            for row in rows.group_by(["label", "order"]).aggregate([]).to_pylist()
        }
        return KneserNeyModels(self.tokens, levels)

    def log_probabilities(
        self, labels: Mapping[str, int], ngrams: DataFrame
    ) -> DataFrame:
        """Return the log probability of each distinct `gram`'s last token given its context, one column per class."""
        discounted = self.grams.selectExpr(
            "label", "gram AS part", "probability AS weight", "false AS is_context"
        )
        contexts = self.grams.groupBy("label", _context(col("gram")).alias("part"))
        backoff_weights = contexts.agg(
            (1 - F.sum("probability")).alias("weight"), lit(True).alias("is_context")
        )
        weights_by_label = map_from_entries(
            collect_list(struct("label", "weight"))
        ).alias("weights")
        join_keys = ["part", "is_context"]
        weights = LookupTable(
            discounted.unionByName(backoff_weights)
            .groupBy(join_keys)
            .agg(weights_by_label),
            join_keys,
        )

        parts = (
            ngrams.select("gram")
            .distinct()
            .withColumn("order", explode(sequence(lit(1), lit(ORDER))))
        )
        parts = parts.withColumn("is_context", explode(lit([False, True])))
        suffix = F.slice("gram", -col("order"), col("order"))
        parts = parts.withColumn(
            "part", when(col("is_context"), _context(suffix)).otherwise(suffix)
        )

        def get_weight(level_label: int, order: int, is_context: bool) -> Column:
            is_match = (col("order") == order) & (col("is_context") == is_context)
            return F.max(when(is_match, try_element_at("weights", lit(level_label))))

        def compute_log_probability(label: int) -> Column:
            probability = lit(1 / self.tokens)
            for level_label, order in _backoff_chain(label):
                backoff_weight = coalesce(
                    get_weight(level_label, order, True), lit(1.0)
                )
                probability = (
                    coalesce(get_weight(level_label, order, False), lit(0.0))
                    + backoff_weight * probability
                )
            return log(probability)

        columns = [
            compute_log_probability(label).alias(name) for name, label in labels.items()
        ]
        return weights.attach_to(parts).groupBy("gram").agg(*columns)


def fit_kneser_ney(counts: DataFrame, vocab_size: int) -> KneserNeyTable:
    """Fit the models from `count`s, given one row per zero-based `label` and `gram` of `ORDER` tokens."""
    counts_by_order = {ORDER: materialize(counts.select("label", "gram", "count"))}
    for order in range(ORDER - 1, 0, -1):
        counts_by_order[order] = _count_continuations(counts_by_order[order + 1], order)
    pooled = _count_continuations(
        counts_by_order[2].select(lit(_POOLED_LABEL).alias("label"), "gram").distinct(),
        1,
    )
    ngrams = reduce(DataFrame.unionByName, [*counts_by_order.values(), pooled])
    ngrams = materialize(ngrams).withColumn("context", _context(col("gram")))

    context_keys = ["label", "context"]
    totals = LookupTable(
        ngrams.groupBy(context_keys).agg(F.sum("count").alias("context_total")),
        context_keys,
    )
    probability = (col("count") - DISCOUNT) / col("context_total")
    fitted = totals.attach_to(ngrams).select(
        "label", "gram", probability.alias("probability")
    )
    return KneserNeyTable(vocab_size, materialize(fitted))


def _backoff_chain(label: int) -> list[tuple[int, int]]:
    """Return the (label, order) of each level a class uses, from the pooled backoff up to the highest order."""
    return [(_POOLED_LABEL, 1), *((label, order) for order in range(1, ORDER + 1))]


def _mask(order: int) -> int:
    return (1 << (order * TOKEN_BITS)) - 1


def _context(ngram: Column) -> Column:
    return F.slice(ngram, 1, array_size(ngram) - 1)


def _count_continuations(higher_order_ngrams: DataFrame, order: int) -> DataFrame:
    """Count the distinct tokens that precede each n-gram of `order` tokens."""
    return higher_order_ngrams.groupBy(
        "label", F.slice("gram", -order, order).alias("gram")
    ).count()


def _build_backoff_level(rows: pa.Table, vocabulary: np.ndarray) -> _BackoffLevel:
    token_ids = (
        find_sorted(vocabulary, pc.list_flatten(rows["gram"]).to_numpy()).reshape(
            len(rows), -1
        )
        + 1
    )
    ngrams = reduce(lambda packed, token: packed << TOKEN_BITS | token, token_ids.T)
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    probabilities = rows["probability"].to_numpy()[sort_indices]
    contexts, context_indices = np.unique(ngrams >> TOKEN_BITS, return_inverse=True)
    return _BackoffLevel(
        ngrams, probabilities, contexts, 1 - np.bincount(context_indices, probabilities)
    )
