"""Convert raw documents to training tokens: toxicity filtering, deduplication, decontamination and tokenization.

`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`. Each stage processes the
full output of the previous stage. All stages but the last preserve their input columns, regardless of column names.

Every stage treats null text as empty, never truncates text, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm.bpe import encode_documents
from aislewise.llm.byte_bpe import ByteBpe
from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.exact_dedup import drop_exact_duplicates
from aislewise.llm.simhash import drop_near_duplicates
from aislewise.llm.toxicity import train_toxicity_model
from aislewise.sources.tables import load, table_path, write_table
from aislewise.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents in `sf_dir` and drop rows predicted toxic. Duplicates get the same prediction."""
    return train_toxicity_model(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 2) and keep the row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"), window_words=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, the `token_ids` array and the decoded `text`."""
    return encode_documents(docs, ByteBpe.load(spark), decode=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each stage's output as Parquet under the checkpoint directory."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(scratch_dir, name))
    return docs
