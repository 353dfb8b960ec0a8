"""Exact deduplication with separate handling of hot keys, using only DataFrame functions.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The best rank of each
confirmed hot key is broadcast, so its duplicates are resolved without a shuffle. All other digests are shuffled, and
none of their groups holds more than 1 / (`counters` + 1) of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from aislewise.errors import InputError
from aislewise.llm.corpus import DOC_ID, ROW_KEY, TEXT, deduplicate_groups, with_row_key
from aislewise.workspace import materialize

HEAVY_HITTER_COUNTERS = 4096

_WHITE_SPACE = " \t\n\v\f\r"
_MAX_COUNTERS = 9999
_MAX_SUMMARIES = 512


def find_exact_duplicate_groups(
    documents: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return one row per document: `doc_id`, its group's `keep_id`, `group_size`, `kept` and the binary `digest`.

    Texts are duplicates if they are identical after removing ASCII whitespace; `digest` is the SHA-256 of that
    normalized text. Each group keeps the text with the most code points, breaking ties by smallest id. `counters`
    bounds the broadcast size and never affects the result.

    Null, empty and blank texts form one group. Texts are never truncated, and null ids rank last. Exactly one of a set
    of identical rows is `kept`. Extra columns are ignored, and empty input returns an empty result.
    """
    ranked = _ranked_digests(documents)
    return _flag_kept_rows(ranked, _aggregate_hot_keys(ranked, counters)).select(
        DOC_ID, "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return the kept row of each group from `find_exact_duplicate_groups`, preserving all columns."""
    ranked = _ranked_digests(documents)
    hot_keys = _aggregate_hot_keys(ranked, counters)
    is_candidate = col("heavy").isNull() | col(DOC_ID).eqNullSafe(col("best")[DOC_ID])
    candidates = (
        with_row_key(documents)
        .withColumn("digest", _normalized_text_digest())
        .join(hot_keys, "digest", "left")
        .filter(is_candidate)
    )
    members = _flag_kept_rows(ranked, hot_keys).withColumnsRenamed(
        {"digest": "group", "kept": "wins"}
    )
    return deduplicate_groups(
        candidates.select("row.*"),
        members.filter(is_candidate & (col("group_size") > 1)),
    )


def find_frequent_candidates(df: DataFrame, value: Column, counters: int) -> DataFrame:
    """Return up to `counters` numeric `candidate`s, including every value in over 1 / (`counters` + 1) of the rows.

    `freqItems` is Spark's Misra-Gries aggregate: each task streams its rows through the counters, decrementing all of
    them when none is free for a new value. Per-task summaries are merged the same way. Only summaries are shuffled.
    """
    if not 1 <= counters <= _MAX_COUNTERS:
        raise InputError(f"A summary has between 1 and {_MAX_COUNTERS} counters.")
    # Spark rounds 1 / support down to get the number of counters.
    summary = (
        df.select(value.alias("value"))
        .coalesce(_MAX_SUMMARIES)
        .freqItems(["value"], 1 / (counters + 0.5))
    )
    return summary.select(explode("value_freqItems").alias("candidate"))


def _normalized_text_digest() -> Column:
    normalized = col(TEXT)
    for character in _WHITE_SPACE:
        normalized = replace(normalized, lit(character))
    return unhex(sha2(normalized, 256))


def _ranked_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's `digest` and a unique `rank`. The row with the minimum rank per digest is the one to keep."""
    rank = struct(
        -length(TEXT), col(DOC_ID).isNull(), DOC_ID, monotonically_increasing_id()
    )
    return materialize(
        with_row_key(documents).select(
            *ROW_KEY, _normalized_text_digest().alias("digest"), rank.alias("rank")
        )
    )


def _aggregate_hot_keys(ranked: DataFrame, counters: int) -> DataFrame:
    """Return the `best` rank and `group_size` of each hot digest, with a broadcast hint (at most `counters` rows)."""
    digest_hash = xxhash64("digest")
    candidates = broadcast(find_frequent_candidates(ranked, digest_hash, counters))
    hot_keys = (
        ranked.join(candidates, digest_hash == col("candidate"), "left_semi")
        .groupBy("digest")
        .agg(
            F.min("rank").alias("best"),
            count("*").alias("group_size"),
            lit(True).alias("heavy"),
        )
        .filter(col("group_size") > max(ranked.count() // (counters + 1), 1))
    )
    return broadcast(materialize(hot_keys))


def _flag_kept_rows(ranked: DataFrame, hot_keys: DataFrame) -> DataFrame:
    digest_window = Window.partitionBy("digest")
    non_hot_rows = ranked.join(hot_keys, "digest", "left_anti").withColumns(
        {
            "best": F.min("rank").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    all_rows = ranked.join(hot_keys, "digest").unionByName(
        non_hot_rows, allowMissingColumns=True
    )
    return all_rows.withColumns(
        {"keep_id": col("best")[DOC_ID], "kept": col("rank") == col("best")}
    )
