"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word window is fingerprinted by its minimum k-gram hash, where k is half the window size. The fingerprint depends
only on the window, so a window shared by a document and a benchmark item has the same fingerprint in both, and no
shared span of at least one window is missed. Adjacent windows usually share a fingerprint, giving about two
fingerprints per seven words.

Document fingerprints are joined to benchmark fingerprints. Each candidate match is expanded to its windows, which are
compared word for word and merged into spans if they match. Hash collisions therefore never affect the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from aislewise.errors import InputError
from aislewise.llm.arrays import concat_ranges, hash_ngrams, find_ngram_starts
from aislewise.llm.corpus import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    drop_rows,
    with_row_key,
    sanitize_text,
)
from aislewise.llm.tasks import blockwise_udf, broadcast_model
from aislewise.llm.words import TokenizedTexts, tokenize_ascii_folded, hash_words
from aislewise.operators.skew import LookupTable
from aislewise.schemas import require_columns
from aislewise.workspace import materialize

WINDOW_WORDS = 10

# A passage is a run of words whose windows, of `size` words each, all share one fingerprint.
_PASSAGE_SCHEMA = (
    "struct<fingerprint: bigint, start: bigint, size: int, words: array<string>>"
)
_WINNOWED_SCHEMA = f"struct<n_words: bigint, passages: array<{_PASSAGE_SCHEMA}>>"
# Repetitive text has the same fingerprint throughout, so split it into multiple passages to bound row size.
_WINDOWS_PER_PASSAGE = 64
_FILTER_BITS_PER_FINGERPRINT = 2**12
_MAX_FILTER_BITS = 2**28


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_words`, `n_hit`, the matched `spans` and their source `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item (`item_id`, `text`), or the whole item if it is shorter. A document word is a hit if
    it falls within a matching window. Spans are zero-based, end-exclusive word offsets; ids are sorted as strings.

    Null or empty text has no words in either input, and texts are never truncated. Items with the same id are treated
    as one item, and a null item id becomes an empty string. Duplicate documents and null ids each get their own row.
    Extra columns are ignored. An empty benchmark matches nothing, and an empty corpus returns an empty result.
    """
    scanned, matches = _match_windows(documents, benchmark, window_words)
    with_spans = LookupTable(_merge_windows(matches), ROW_KEY).attach_to(
        scanned.drop("passages")
    )
    return with_spans.selectExpr(
        DOC_ID,
        "n_words",
        "ifnull(n_hit, 0) AS n_hit",
        "ifnull(spans, array()) AS spans",
        "ifnull(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no `find_contamination` hits, preserving all columns and duplicate rows."""
    _, matches = _match_windows(documents, benchmark, window_words)
    return drop_rows(documents, matches)


def _match_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents with their word counts, and every occurrence of a benchmark window."""
    require_columns(benchmark, ["item_id", TEXT], "benchmark")
    if window_words < 1:
        raise InputError("A window needs at least one word.")
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    winnow_items = blockwise_udf(
        partial(_winnow_items, window_words=window_words), _WINNOWED_SCHEMA
    )
    item_windows = _expand_to_windows(
        benchmark.select(item_id, inline(winnow_items(sanitize_text())["passages"]))
    )
    by_window = item_windows.groupBy("fingerprint", "size", "window").agg(
        collect_set("item_id").alias("item_ids")
    )
    windows = LookupTable(by_window, ["fingerprint", "size", "window"])
    fingerprints = LookupTable(
        windows.table.select("fingerprint", "size").distinct(), ["fingerprint", "size"]
    )

    winnow_documents = blockwise_udf(
        partial(_winnow_documents, _broadcast_prefilter(fingerprints.table)),
        _WINNOWED_SCHEMA,
    )
    scanned = materialize(
        with_row_key(documents)
        .select(*ROW_KEY, winnow_documents(TEXT).alias("found"))
        .select(*ROW_KEY, "found.*")
    )
    candidates = fingerprints.attach_to(
        scanned.select(*ROW_KEY, inline("passages")), "left_semi"
    )
    return scanned, windows.attach_to(_expand_to_windows(candidates), "inner")


def _expand_to_windows(passages: DataFrame) -> DataFrame:
    """Explode each passage into one row per `window`, with that window's `start` offset."""
    exploded = passages.selectExpr(
        "*", "explode(sequence(0, array_size(words) - size)) AS shift"
    )
    window = expr("array_join(slice(words, shift + 1, size), ' ')")
    return exploded.withColumns(
        {"window": window, "start": col("start") + col("shift")}
    ).drop("words", "shift")


def _merge_windows(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans, deduplicating before the per-document shuffle."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
    spans = (
        matches.selectExpr(*ROW_KEY, "start", "start + size AS end", "item_ids")
        .distinct()
        .withColumn("after_gap", col("start") > max_prev_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), item_ids)
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        item_ids,
    )


def _broadcast_prefilter(fingerprints: DataFrame) -> Broadcast:
    """Broadcast the benchmark's window sizes and a bitset of its fingerprints, capped at 32 MiB.

    Fingerprints whose bit is unset cannot match and are dropped map-side. A saturated bitset only lets more false
    positives through to the join.
    """
    counts = dict(fingerprints.groupBy("size").count().collect())
    bitset = np.zeros(
        min(
            max(sum(counts.values()), 1) * _FILTER_BITS_PER_FINGERPRINT,
            _MAX_FILTER_BITS,
        )
        // 64,
        np.int64,
    )
    cell = expr(f"pmod(fingerprint >> 6, {len(bitset)}) AS cell")
    cell_bits = (
        fingerprints.groupBy(cell)
        .agg(expr("bit_or(1L << int(fingerprint & 63)) AS bits"))
        .toArrow()
    )
    bitset[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return broadcast_model(fingerprints.sparkSession, (sorted(counts), bitset))


def winnow(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Winnow the windows of `size` words at the ascending offsets `starts`, given the hash of each word.

    Returns one column per passage: its fingerprint, start offset, word count and `size`.
    """
    ngram_size = (size + 1) // 2
    min_hashes = hash_ngrams(hashes, ngram_size).view(np.int64)
    for _ in range(size - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    fingerprints = min_hashes[starts]
    is_passage_start = np.ones(len(starts), bool)
    # Single-word windows have no offset gap at text boundaries, so each one is its own passage.
    is_passage_start[1:] = (
        (np.diff(fingerprints) != 0) | (np.diff(starts) != 1) | (size == 1)
    )
    is_passage_start[::_WINDOWS_PER_PASSAGE] = True
    first_windows = np.flatnonzero(is_passage_start)
    word_counts = np.diff(first_windows, append=len(starts)) + size - 1
    return np.stack(
        [
            fingerprints[first_windows],
            starts[first_windows],
            word_counts,
            np.full(len(first_windows), size),
        ]
    )


def _winnow_items(texts: pa.Array, window_words: int) -> pa.Array:
    words = tokenize_ascii_folded(texts)
    hashes = hash_words(words.vocabulary)[words.codes]
    text_indices = words.text_index()
    sizes = np.minimum(words.counts(), window_words)
    passages = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        starts = find_ngram_starts(text_indices, size)
        passages.append(
            winnow(hashes, starts[sizes[text_indices[starts]] == size], size)
        )
    return _group_passages_by_text(words, passages)


def _winnow_documents(shared: Broadcast, texts: pa.Array) -> pa.Array:
    sizes, bitset = shared.value
    words = tokenize_ascii_folded(texts)
    hashes = hash_words(words.vocabulary)[words.codes]
    text_indices = words.text_index()
    passages = []
    for size in sizes:
        candidates = winnow(hashes, find_ngram_starts(text_indices, size), size)
        passes_filter = (
            bitset[(candidates[0] >> 6) % len(bitset)] >> (candidates[0] & 63)
        ) & 1
        passages.append(candidates.compress(passes_filter, axis=1))
    return _group_passages_by_text(words, passages)


def _group_passages_by_text(
    words: TokenizedTexts, passages: list[np.ndarray]
) -> pa.Array:
    merged = np.hstack([np.empty((4, 0), np.int64), *passages])
    fingerprints, starts, lengths, sizes = merged[
        :, np.argsort(merged[1], kind="stable")
    ].copy(order="C")
    passage_offsets = np.searchsorted(starts, words.starts)
    passage_words = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    fields = {
        "fingerprint": fingerprints,
        "start": starts - np.repeat(words.starts[:-1], np.diff(passage_offsets)),
        "size": sizes.astype(np.int32),
        "words": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), passage_words
        ),
    }
    passages_by_text = pa.ListArray.from_arrays(
        passage_offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )
    return pa.record_batch(
        {"n_words": words.counts(), "passages": passages_by_text}
    ).to_struct_array()
