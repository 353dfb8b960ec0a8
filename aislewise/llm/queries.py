"""Predefined per-document reports over a directory containing the `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    lower,
    sha2,
    size,
    transform,
)

from aislewise.llm.bpe import encode_documents
from aislewise.llm.byte_bpe import ByteBpe
from aislewise.llm.corpus import DOC_ID, in_fold
from aislewise.llm.decontamination import find_contamination
from aislewise.llm.exact_dedup import find_exact_duplicate_groups
from aislewise.llm.language_id import train_language_model
from aislewise.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, find_personal_data
from aislewise.llm.simhash import find_near_duplicate_groups
from aislewise.llm.token_store import write_token_store
from aislewise.llm.toxicity import THRESHOLD, train_toxicity_model
from aislewise.sources.tables import load
from aislewise.workspace import new_scratch_path

END_OF_DOCUMENT_ID = 2


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, read each back through the index, and return its location and CRC-32."""
    documents = load(spark, data_dir, "documents")
    store = write_token_store(
        documents,
        new_scratch_path(spark, "tokens"),
        ByteBpe.load(spark),
        END_OF_DOCUMENT_ID,
    )
    return store.fetch(documents).select(
        DOC_ID, "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. The quarter marked `held_out` is excluded from training."""
    documents = load(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    predictions = train_language_model(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        DOC_ID,
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of the strict-format PII spans, plus all detected spans as `kind:start:end`."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(load(spark, data_dir, "documents")).select(
        DOC_ID,
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ],
        sha2(format_spans(*SEED_KINDS), 256).alias("base_sha256"),
        format_spans(*SEED_KINDS, DISCOVERED_KIND).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return the SHA-256 of its token ids and of the decoded text."""
    decoded = encode_documents(
        load(spark, data_dir, "documents"),
        ByteBpe.load(spark),
        packed=True,
        decode=True,
    )
    return decoded.select(
        DOC_ID,
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document of the group is kept."""
    groups = find_exact_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window_words=10,
    )
    return contamination.selectExpr(
        DOC_ID,
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document. Labels of the fifth marked `held_out` are excluded from training."""
    documents = load(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    scored = train_toxicity_model(
        documents, load(spark, data_dir, "labels").filter(~held_out)
    ).score(documents)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        DOC_ID, held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
