"""Test SimHash fingerprints, the trie join and connected components against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.components import connected_components
from aislewise.llm.hamming_trie import find_hamming_edges
from aislewise.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from aislewise.operators.small_tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents,
    groups_of,
    check_and_count_retained_rows,
    generate_text,
)


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))
    )


def group_near_duplicates(fingerprints, max_distance):
    return groups_of(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def make_corpus():
    near_duplicates = [
        generate_text(seed, 900).replace(" ", f" edit{n} ", 1)
        for seed in range(3)
        for n in range(12)
    ]
    unique_texts = [generate_text(seed, 30) for seed in range(10, 40)]
    return [
        *enumerate(
            [
                *near_duplicates,
                *unique_texts,
                *["Copied  TEXT here"] * 40,
                "copied text\nhere",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]


def expected_rows(rows):
    simhashes = [reference_fingerprint(text) for _, text in rows]
    group_by_hash = {
        member: group
        for group in group_near_duplicates(set(simhashes), 2)
        for member in group
    }
    doc_ids = defaultdict(list)
    for (doc_id, _), simhash in zip(rows, simhashes):
        doc_ids[group_by_hash[simhash]].append(doc_id)
    min_ids = {
        group: min((i for i in members if i is not None), default=None)
        for group, members in doc_ids.items()
    }
    return [
        (
            row[0],
            simhash,
            min_ids[group_by_hash[simhash]],
            len(doc_ids[group_by_hash[simhash]]),
        )
        for row, simhash in zip(rows, simhashes)
    ]


@settings(deadline=None)
@given(st.text("aAbÉé🙂 \t\n\x0b\x1c\xa0", max_size=30), st.integers(1, 4))
def test_fingerprint_matches_reference(text, shingle_size):
    assert compute_simhash(text.encode(), shingle_size) == reference_fingerprint(
        text, shingle_size
    )


def test_long_text_fingerprint_uses_all_shingles():
    text = f"{generate_text(1, 500)} " * 200 + f"{generate_text(2, 500)} " * 300
    assert (
        compute_simhash(text.encode())
        == reference_fingerprint(text)
        != reference_fingerprint(text[:400_000])
    )


@pytest.mark.parametrize(
    ("max_distance", "node_size"), [(2, 10_000), (3, 60), (0, 10_000)]
)
def test_trie_join_components_match_brute_force(large, max_distance, node_size):
    rng = random.Random(5)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for shared_prefix in [False] * 30 + [True] * 15:
        bits = rng.getrandbits(56 if shared_prefix else 64)
        for _ in range(10):
            for _ in range(rng.randint(1, 4)):
                bits ^= 1 << rng.randrange(64)
            fingerprints.add(to_signed_int64(bits))
    df = create_small_table(
        large, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    assert groups_of(
        fingerprints, find_hamming_edges(df, max_distance, node_size).collect()
    ) == group_near_duplicates(fingerprints, max_distance)


def test_dense_cluster_emits_only_spanning_tree_edges(spark):
    edges = find_hamming_edges(spark.range(2**12).toDF("fingerprint"), 2).collect()
    assert len(edges) == 2**12 - 1


def test_connected_components_handles_chain_and_star_graphs_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-5, -6), (-6, -5), (-9, -9)]
    )
    components = defaultdict(set)
    for node, component in connected_components(
        create_small_table(spark, edges, "left bigint, right bigint"), 40
    ).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == groups_of(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_brute_force(spark):
    expected = expected_rows(make_corpus())
    assert len({simhash for _, simhash, min_id, _ in expected if min_id == 0}) > 1
    assert count_rows(
        find_near_duplicate_groups(make_documents(spark, make_corpus()))
    ) == Counter(expected)


def test_deduplication_retains_one_row_per_group(large):
    documents = make_documents(large, make_corpus())
    expected = {
        row
        for row, group_row in zip(make_corpus(), expected_rows(make_corpus()))
        if group_row[0] == group_row[2]
    }
    assert check_and_count_retained_rows(
        drop_near_duplicates(documents), documents
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
