"""Synthetic documents and shared helpers for the text corpus operator tests."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislewise.operators.small_tables import create_small_table

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "text_key",
    "digest",
    "fingerprint",
    "group",
    "wins",
    "count",
    "score",
    "label",
    "keep_id",
    "start",
    "spans",
    "token_ids",
    "a.b",
)

# Null, empty and blank texts, null IDs, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a text without any id"),
    (None, None),
    (9004, "this very row comes twice"),
    (9004, "this very row comes twice"),
    (9005, "one id with two texts"),
    (9005, "and here is the other: ünïcödé 漢字 🙂"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows and add all `CLASHING_COLUMNS`."""
    df = create_small_table(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.select(
        "*", *[lit(f"their {name}").alias(name) for name in CLASHING_COLUMNS]
    )


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, using only `columns` if given."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def check_and_count_retained_rows(filtered: DataFrame, source: DataFrame) -> Counter:
    """Assert that the schema and passthrough columns are unchanged, then count the retained `(doc_id, text)` pairs."""
    assert filtered.dtypes == source.dtypes
    rows = filtered.collect()
    assert all(
        row[name] == f"their {name}" for row in rows for name in CLASHING_COLUMNS
    )
    return Counter((row.doc_id, row.text) for row in rows)


def groups_of(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Compute connected components by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))
