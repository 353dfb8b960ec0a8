"""Test the built-in queries on the sample documents against SQL or Python reference implementations."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from aislewise.llm import queries, queries_sql
from tests.llm.support import count_rows, run_corpus_sql
from tests.llm.test_personal_data import REFERENCE_FORMATS, reference_seed_spans
from tests.llm.test_simhash import expected_rows
from tests.support import assert_same_table


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows(sample_documents):
    return sorted(map(tuple, sample_documents.select("doc_id", "text").collect()))


@pytest.fixture(scope="module")
def packed_ids(rows, tokenizer):
    return [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for _, text in rows
    ]


def test_exact_duplicates(spark, shop):
    assert_same_table(
        queries.exact_duplicates(spark, shop),
        run_corpus_sql(queries_sql.EXACT_DUPLICATES_SQL, shop),
    )


def test_benchmark_overlap(spark, shop):
    expected = run_corpus_sql(queries_sql.BENCHMARK_OVERLAP_SQL, shop)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, shop), expected)


def test_simhash_components(spark, shop, rows):
    expected = Counter(
        (doc_id, f"{simhash % 2**64:016x}", *group)
        for doc_id, simhash, *group in expected_rows(rows)
    )
    assert count_rows(queries.simhash_components(spark, shop)) == expected


def test_bpe_round_trip(spark, shop, rows, packed_ids):
    expected = [
        (row[0], len(ids) // 4, sha256(ids), sha256(row[1].encode()))
        for row, ids in zip(rows, packed_ids)
    ]
    assert count_rows(queries.bpe_round_trip(spark, shop)) == Counter(expected)


def test_stored_token_checksums(spark, shop, rows, packed_ids):
    stored_ids = [ids + b"\2\0\0\0" for ids in packed_ids]
    lengths = [len(ids) // 4 for ids in stored_ids]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, stored_ids),
    )
    assert count_rows(queries.stored_token_checksums(spark, shop)) == Counter(expected)


def test_personal_data_spans(spark, shop, rows):
    expected = Counter()
    for doc_id, text in rows:
        seeds = reference_seed_spans(text)
        by_kind = [
            [
                f"{kind}:{start}:{end}"
                for start, end, span_kind, _ in seeds
                if span_kind == kind
            ]
            for kind in REFERENCE_FORMATS
        ]
        serialized_spans = ",".join(sum(by_kind, []))
        expected[
            doc_id,
            *map(len, by_kind),
            sha256(serialized_spans.encode()),
            serialized_spans,
        ] += 1
    assert count_rows(queries.personal_data_spans(spark, shop)) == expected
