"""Toxicity classification with two Kneser-Ney language models, one for toxic text and one for ordinary text.

Toxic documents consist mostly of ordinary words, so a full-vocabulary model would overfit to the rare words in its few
toxic examples. The vocabulary is therefore limited to discriminative `expressions`. All other words map to a single
out-of-vocabulary (OOV) token, whose spelling is equally likely in both classes and cancels out.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, sha2, struct, unhex, zeroifnull

from aislewise.functions.numeric import sigmoid
from aislewise.llm.corpus import DOC_ID, TEXT, with_row_key
from aislewise.llm.expressions import (
    Expressions,
    SelectionCriteria,
    match_longest_expressions,
    select_discriminative_expressions,
)
from aislewise.llm.kneser_ney import (
    ORDER,
    KneserNeyModels,
    KneserNeyTable,
    fit_kneser_ney,
    pack_ngrams,
)
from aislewise.llm.tasks import blockwise_udf, broadcast_model
from aislewise.llm.words import tokenize_letters
from aislewise.operators.skew import LookupTable
from aislewise.schemas import require_columns
from aislewise.workspace import materialize

THRESHOLD = 0.5

_ORDINARY, _TOXIC = 0, 1
_LABELS = {"toxic": _TOXIC, "ordinary": _ORDINARY}
_OOV_TOKEN = 1
# The per-word log-likelihood ratio is scaled to this fixed text length before it is combined with the prior.
_NOMINAL_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of discriminative expressions, the two language models, and the prior log odds of toxic text.

    Models that fit in memory are broadcast. Larger ones stay distributed and are joined. Both give the same scores.
    """

    vocabulary: Expressions
    models: KneserNeyModels | KneserNeyTable
    prior_log_odds: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, per-word log-likelihoods (`toxic` and `ordinary`), and `score`.

        The score is between 0 and 1 and depends only on the text, which is never truncated. Texts that are null, empty
        or have no letters get the prior. Duplicate rows and null ids are preserved. Extra columns are ignored, and
        empty input returns an empty result.
        """
        return self._scored(documents).select(DOC_ID, "likelihoods.*", "score")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below `threshold`, preserving all columns and duplicate rows.

        No shuffle is needed if the models fit in memory.
        """
        return self._scored(documents).filter(col("score") < threshold).select("row.*")

    def _scored(self, documents: DataFrame) -> DataFrame:
        with_likelihoods = (
            self._measured_in_memory
            if isinstance(self.models, KneserNeyModels)
            else self._measured_by_join
        )
        log_likelihood_ratio = _NOMINAL_WORDS * (
            col("likelihoods.toxic") - col("likelihoods.ordinary")
        )
        return with_likelihoods(with_row_key(documents)).withColumn(
            "score", sigmoid(log_likelihood_ratio + self.prior_log_odds)
        )

    def _measured_in_memory(self, rows: DataFrame) -> DataFrame:
        broadcast = broadcast_model(
            rows.sparkSession, (self.vocabulary.keys, self.models)
        )
        likelihoods_udf = blockwise_udf(
            lambda texts: _compute_likelihoods(*broadcast.value, texts),
            "toxic double, ordinary double",
        )
        return rows.withColumn("likelihoods", likelihoods_udf(TEXT))

    def _measured_by_join(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("digest", _text_digest())
        ngrams = _deduplicate_as_ngram_counts(
            rows.select("digest", TEXT), self.vocabulary
        ).select("digest", inline("grams"))
        scored_ngrams = LookupTable(
            self.models.log_probabilities(_LABELS, ngrams), ["gram"]
        ).attach_to(ngrams)
        means = [
            (F.sum(col(name) * col("count")) / F.sum("count")).alias(name)
            for name in _LABELS
        ]
        joined = LookupTable(
            scored_ngrams.groupBy("digest").agg(*means), ["digest"]
        ).attach_to(rows)
        return joined.withColumn(
            "likelihoods", struct(*[zeroifnull(name).alias(name) for name in _LABELS])
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> ToxicityModel:
    """Train on the full text of every document listed in `labels` (`doc_id`, `toxic` 0 or 1).

    N-grams are not pruned. Texts are deduplicated within each class, including for the prior, so duplicates do not
    affect scores.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. If either class
    has no examples, the model scores every text 0.
    """
    require_columns(labels, [DOC_ID, "toxic"], "label table")
    valid_labels = labels.select(
        DOC_ID, (col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    label_lookup = LookupTable(
        valid_labels.groupBy(DOC_ID).agg(F.max("label").alias("label")), [DOC_ID]
    )
    examples = label_lookup.attach_to(with_row_key(documents), "inner").select(
        "label", TEXT
    )
    if not label_lookup.is_small:
        examples = materialize(examples)

    vocabulary = select_discriminative_expressions(examples, criteria)
    texts = _deduplicate_as_ngram_counts(
        examples.withColumn("digest", _text_digest()), vocabulary
    )
    counts = (
        texts.select("label", inline("grams"))
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
    )
    models = fit_kneser_ney(counts, len(vocabulary) + _OOV_TOKEN)
    if vocabulary.keys is not None and models.fits_in_memory():
        models = models.collect(_keys_to_tokens(vocabulary.keys))
    n_toxic, n_ordinary = texts.selectExpr(
        f"count_if(label = {_TOXIC})", f"count_if(label = {_ORDINARY})"
    ).first()
    # Add one to the ordinary count so that a text with no evidence is not dropped when the classes are balanced.
    return ToxicityModel(
        vocabulary,
        models,
        (
            float(np.log(n_toxic / (n_ordinary + 1)))
            if n_toxic and n_ordinary
            else -np.inf
        ),
    )


def _text_digest() -> Column:
    return unhex(sha2(TEXT, 256))


def _keys_to_tokens(keys: np.ndarray) -> np.ndarray:
    """Return the token ids used in tables: the OOV token, followed by one token per sorted key."""
    return np.append(_OOV_TOKEN, keys + 1 + _OOV_TOKEN)


def _compute_likelihoods(
    keys: np.ndarray, models: KneserNeyModels, texts: pa.Array
) -> pa.Array:
    words = tokenize_letters(texts)
    text_indices = words.text_index()
    ngrams = pa.array(
        pack_ngrams(
            match_longest_expressions(words, keys) + 1 + _OOV_TOKEN, text_indices
        )
    ).dictionary_encode()
    means = {}
    for name, label in _LABELS.items():
        log_probs = models.log_probabilities(label, ngrams.dictionary.to_numpy())[
            ngrams.indices
        ]
        means[name] = np.bincount(text_indices, log_probs, len(texts)) / np.maximum(
            words.counts(), 1
        )
    return pa.record_batch(means).to_struct_array()


def _deduplicate_as_ngram_counts(
    texts: DataFrame, vocabulary: Expressions
) -> DataFrame:
    """Replace `text` with its n-gram counts (`grams`), which are much cheaper to shuffle, then deduplicate the rows."""
    schema = f"{texts.drop(TEXT).schema.toDDL()}, grams array<struct<gram: array<bigint>, count: bigint>>"
    return materialize(vocabulary.map_blocks(texts, _count_ngrams, schema).distinct())


def _count_ngrams(rows: pa.RecordBatch, keys: np.ndarray) -> pa.RecordBatch:
    words = tokenize_letters(rows[TEXT])
    token_columns = [_keys_to_tokens(keys)[match_longest_expressions(words, keys) + 1]]
    while len(token_columns) < ORDER:
        token_columns.insert(0, words.previous(token_columns[0]))
    names = ["owner", *(f"token_{position}" for position in range(ORDER))]
    groups = pa.table([words.text_index(), *token_columns], names).group_by(
        names, use_threads=False
    )
    # Sort so that identical texts produce identical lists, regardless of which block they are in.
    counts = groups.aggregate([([], "count_all")]).sort_by(
        [(name, "ascending") for name in names]
    )
    tokens = np.column_stack([counts[name].to_numpy() for name in names[1:]]).ravel()
    ngrams = pa.ListArray.from_arrays(np.arange(0, len(tokens) + 1, ORDER), tokens)
    entries = pa.StructArray.from_arrays(
        [ngrams, counts["count_all"].to_numpy()], ["gram", "count"]
    )
    offsets = np.searchsorted(counts["owner"].to_numpy(), np.arange(len(rows) + 1))
    return rows.drop_columns([TEXT]).append_column(
        "grams", pa.ListArray.from_arrays(offsets, entries)
    )
