"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a self-join on their binary trie."""

import re
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from aislewise.errors import InputError
from aislewise.llm.components import connected_components
from aislewise.llm.corpus import DOC_ID, ROW_KEY, TEXT, deduplicate_groups, with_row_key
from aislewise.llm.hamming_trie import BITS, MAX_NODE_SIZE, find_hamming_edges
from aislewise.llm.tasks import blockwise_udf, to_python_values
from aislewise.operators.skew import LookupTable
from aislewise.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000
# Splits a long text into chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Return one row per document: `doc_id`, `fingerprint` (64 bits as a bigint), `component_id` and `component_size`.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. The search is exact: `max_node_size` only limits the
    number of fingerprints per task.

    Null, empty or blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows each produce an output row in the same component. `component_id` is null only if all ids in the
    component are null. Extra columns are ignored, and empty input returns an empty result.
    """
    groups = _assign_components(documents, shingle_words, max_distance, max_node_size)
    return groups.select(DOC_ID, "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns.

    Exactly one row per group is kept, even if that id is duplicated or all ids in the group are null.
    """
    duplicates = _assign_components(
        documents, shingle_words, max_distance, MAX_NODE_SIZE
    ).filter("component_size > 1")
    is_canonical = col(DOC_ID).eqNullSafe(col("component_id"))
    return deduplicate_groups(
        documents,
        duplicates.withColumns({"group": col("component_id"), "wins": is_canonical}),
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, max_node_size: int
) -> DataFrame:
    if shingle_words < 1 or max_node_size < 1 or max_distance < 0:
        raise InputError(
            "Shingles and nodes need a size of at least 1, and the distance cannot be negative."
        )
    simhash_udf = blockwise_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    hashed_docs = materialize(
        with_row_key(documents).select(
            *ROW_KEY, simhash_udf(col(TEXT).cast("binary")).alias("fingerprint")
        )
    )
    # Deduplicate fingerprints so that each is inserted into the trie only once.
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(DOC_ID).alias("first_id"), count("*").alias("rows")
        )
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance, max_node_size)
    ).toDF("fingerprint", "component")
    members = materialize(
        fingerprints.join(components, "fingerprint", "left")
        .filter("component IS NOT NULL OR rows > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_aggs = [
        F.min("first_id").alias("component_id"),
        F.sum("rows").alias("component_size"),
    ]
    assignments = LookupTable(
        members.groupBy("component").agg(*component_aggs), ["component"]
    ).attach_to(members)
    labeled_docs = LookupTable(
        assignments.select("fingerprint", "component_id", "component_size"),
        ["fingerprint"],
    ).attach_to(hashed_docs)
    return labeled_docs.withColumn(
        "component_id", coalesce("component_id", DOC_ID)
    ).fillna({"component_size": 1})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in to_python_values(texts)],
        pa.int64(),
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. The text is split on ASCII
    whitespace, and only A-Z are lowercased. A shingle is `shingle_words` consecutive words joined by spaces, or all
    the words if there are fewer. Repeated shingles count once per occurrence.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    shifted = [
        islice(it, offset, None)
        for offset, it in enumerate(tee(chain(first_words, words), len(first_words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_weights = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        hash_bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_weights += 2 * hash_bits.sum(axis=0, dtype=np.int32) - len(hash_bits)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "big", signed=True)
