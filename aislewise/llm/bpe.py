"""Distributed BPE encoding and decoding.

Long texts are repeatedly split in half, ignoring word boundaries, until the chunks (the leaves of a binary tree) are
small enough. Chunks are encoded in parallel across the cluster, then merged pairwise up the same tree. Each merge
re-encodes a window around the chunk boundary, doubling it until the tokens at both ends are unchanged. The result is
identical to encoding the whole text at once.

Token ids are either an `array<int>` or packed binary (four little-endian bytes per id), which Spark shuffles and hashes
as a single value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from aislewise.errors import InputError
from aislewise.llm.byte_bpe import ID_TYPE, ByteBpe
from aislewise.llm.corpus import DOC_ID, ROW_KEY, TEXT, with_row_key
from aislewise.llm.tasks import (
    Batches,
    blockwise_udf,
    to_python_values,
    iter_row_blocks,
    broadcast_model,
)

MAX_CHUNK_CHARS = 16_384

# Number of tokens that must match at each end of a re-encoded window. Far exceeds the pre-tokenizer regex's context.
_BOUNDARY_MATCH_TOKENS = 32
_ID_ARRAY = pa.list_(pa.int32())


def encode_documents(
    documents: DataFrame,
    vocabulary: ByteBpe,
    leaf_chars: int = MAX_CHUNK_CHARS,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize documents without truncation, returning `doc_id`, `n_tokens` and `token_ids` for each.

    `decode` adds the decoded `text`, which avoids the second Python worker that `decode_documents` would need.

    Texts of at most `leaf_chars` code points are encoded as a single chunk, without a shuffle. This setting never
    affects the token ids. Null or empty texts produce no tokens. Duplicate rows and rows with null ids are preserved.
    Extra columns are ignored, and empty input returns an empty result.
    """
    if leaf_chars < 1:
        raise InputError("A leaf must hold at least one character.")
    encoder = _Encoder(
        broadcast_model(documents.sparkSession, vocabulary), packed, decode
    )
    chunk_udf = blockwise_udf(
        partial(_chunk_texts, leaf_chars=leaf_chars), "array<string>"
    )
    encode_udf = blockwise_udf(encoder.leaves, "binary")

    keyed_docs = with_row_key(documents)
    is_long = (octet_length(TEXT) > leaf_chars) & (length(TEXT) > leaf_chars)
    chunks = keyed_docs.filter(is_long).select(
        *ROW_KEY, posexplode(chunk_udf(TEXT)).alias("leaf", TEXT)
    )
    # This shuffle distributes each text's chunks across the cluster and ensures duplicate rows are encoded only once.
    distinct_chunks = chunks.groupBy(*ROW_KEY, "leaf", TEXT).agg(
        count("*").alias("copies")
    )
    chunks_by_doc = (
        distinct_chunks.withColumn("ids", encode_udf(TEXT))
        .groupBy(*ROW_KEY, "copies")
        .agg(sort_array(collect_list(struct("leaf", "ids")))["ids"].alias("leaves"))
        .select(DOC_ID, "copies", "leaves")
    )
    merged = chunks_by_doc.mapInArrow(
        encoder.trees, encoder.schema(chunks_by_doc.drop("leaves"))
    )
    long_texts = merged.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
    short_texts = keyed_docs.filter(~is_long).select(DOC_ID, TEXT)
    return short_texts.mapInArrow(
        encoder.texts, encoder.schema(short_texts.drop(TEXT))
    ).union(long_texts)


def decode_documents(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode `token_ids` (array or packed) into the `text` column, keeping special tokens.

    Null input decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    broadcast_vocab = broadcast_model(encoded.sparkSession, vocabulary)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_vocab.value.decode, _unpack_token_ids(token_ids)), pa.string()
        )

    return encoded.withColumn(TEXT, decode("token_ids"))


@dataclass(frozen=True)
class _Encoder:
    """Executor-side encoding functions and their output schema."""

    vocabulary: Broadcast
    packed: bool
    decode: bool

    def schema(self, passthrough: DataFrame) -> str:
        ids_type = "binary" if self.packed else "array<int>"
        return (
            f"{passthrough.schema.toDDL()}, n_tokens bigint, token_ids {ids_type}"
            + (", text string" if self.decode else "")
        )

    def leaves(self, texts: pa.Array) -> pa.Array:
        return _pack_token_ids(self.vocabulary.value.encode_all(texts))

    def texts(self, batches: Batches) -> Batches:
        for block in iter_row_blocks(batches, TEXT):
            yield self._results(
                block.drop_columns(TEXT), self.vocabulary.value.encode_all(block[TEXT])
            )

    def trees(self, batches: Batches) -> Batches:
        for document in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            ids = merge_encoded_chunks(
                self.vocabulary.value, _unpack_token_ids(document["leaves"].flatten())
            )
            yield self._results(document.drop_columns("leaves"), [ids])

    def _results(
        self, passthrough: pa.RecordBatch, sequences: list[np.ndarray]
    ) -> pa.RecordBatch:
        ids = (
            _pack_token_ids(sequences)
            if self.packed
            else pa.array([seq.view("<i4") for seq in sequences], _ID_ARRAY)
        )
        batch = passthrough.append_column(
            "n_tokens", pa.array(map(len, sequences), pa.int64())
        )
        batch = batch.append_column("token_ids", ids)
        if self.decode:
            return batch.append_column(
                TEXT,
                pa.array(map(self.vocabulary.value.decode, sequences), pa.string()),
            )
        return batch


def split_into_chunks(text: str, leaf_chars: int) -> list[str]:
    """Repeatedly halve a text until no chunk exceeds `leaf_chars`, and return the chunks in order."""
    chunks = [text]
    while max(map(len, chunks)) > leaf_chars:
        chunks = [
            half
            for chunk in chunks
            for half in (chunk[: len(chunk) // 2], chunk[len(chunk) // 2 :])
        ]
    return chunks


def merge_encoded_chunks(
    vocabulary: ByteBpe, chunks: Sequence[np.ndarray]
) -> np.ndarray:
    """Recursively merge the token ids of consecutive chunks into the encoding of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return _merge_at_boundary(
        vocabulary,
        merge_encoded_chunks(vocabulary, chunks[:middle]),
        merge_encoded_chunks(vocabulary, chunks[middle:]),
    )


def _merge_at_boundary(
    vocabulary: ByteBpe, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the token ids of two adjacent texts by re-encoding a window around their boundary.

    A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes. So once
    both ends of the window match the original tokens, nothing outside it can change. No match is required at the start
    or end of the text.
    """
    ids = np.concatenate([left, right])
    radius = 2 * _BOUNDARY_MATCH_TOKENS
    while True:
        start = max(len(left) - radius, 0)
        stop = min(len(left) + radius, len(ids))
        while start > 0 and not vocabulary.opens_character(ids[start]):
            start -= 1
        while stop < len(ids) and not vocabulary.opens_character(ids[stop]):
            stop += 1
        old_ids = ids[start:stop]
        new_ids = vocabulary.encode(vocabulary.decode(old_ids))
        prefix_matches = start == 0 or np.array_equal(
            new_ids[:_BOUNDARY_MATCH_TOKENS], old_ids[:_BOUNDARY_MATCH_TOKENS]
        )
        suffix_matches = stop == len(ids) or np.array_equal(
            new_ids[-_BOUNDARY_MATCH_TOKENS:], old_ids[-_BOUNDARY_MATCH_TOKENS:]
        )
        if prefix_matches and suffix_matches:
            return np.concatenate([ids[:start], new_ids, ids[stop:]])
        radius *= 2


def _chunk_texts(texts: pa.Array, leaf_chars: int) -> pa.Array:
    return pa.array(
        [split_into_chunks(text, leaf_chars) for text in to_python_values(texts)],
        pa.list_(pa.string()),
    )


def _pack_token_ids(sequences: Sequence[np.ndarray]) -> pa.Array:
    # Use bytes rather than memoryviews, because Arrow never releases a memoryview that it converts.
    return pa.array([ids.tobytes() for ids in sequences], pa.binary())


def _unpack_token_ids(token_ids: pa.Array) -> list[np.ndarray]:
    if pa.types.is_list(token_ids.type):
        return [
            ids.values.drop_null().to_numpy().astype(ID_TYPE)
            for ids in token_ids.fill_null([])
        ]
    return [np.frombuffer(ids or b"", ID_TYPE) for ids in to_python_values(token_ids)]
