"""Round-trip tests for token shards and their perfect hash index."""

from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from aislewise.errors import InputError
from aislewise.llm import perfect_hash
from aislewise.llm.byte_bpe import ByteBpe
from aislewise.llm.token_store import TokenStore, write_token_store
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text

EOS_TOKEN_ID = 2


def expected_token_ids(tokenizer, text, eos_id=EOS_TOKEN_ID):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 30_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    pilots = perfect_hash.find_pilots(keys)
    assert sorted(
        perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, size)], size
        )
    ) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.ones((2, 2), np.uint64))


def test_shards_preserve_token_order_and_support_index_lookup(
    large, tmp_path, tokenizer, vocabulary
):
    rows = [(7 * n - 300, generate_text(n, n % 20)) for n in range(200)] + [
        (2**62, generate_text(1, 100_000))
    ]
    store_dir = tmp_path / "a store"
    write_token_store(
        make_documents(large, rows),
        str(store_dir),
        vocabulary,
        EOS_TOKEN_ID,
        keys_per_index=40,
    )
    token_ids = [expected_token_ids(tokenizer, text) for _, text in rows]
    shards = sorted(store_dir.glob("tokens-*.bin"))
    assert len(shards) > 1 and len(list(store_dir.glob("index-*.bin"))) == 6
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(token_ids, [])

    store = TokenStore.open(large, str(store_dir))
    fetched = sorted(store.fetch(large.range(-400, 1200).toDF("doc_id")).collect())
    offsets = np.cumsum([0, *map(len, token_ids)])
    assert [tuple(row) for row in fetched] == [
        (
            rows[n][0],
            offsets[n],
            len(token_ids[n]),
            np.array(token_ids[n], "<u4").tobytes(),
        )
        for n in range(200)
    ]
    assert store.get(2**62).tolist() == token_ids[-1]
    assert store.get(2**62 + 1) is None


def test_stores_all_edge_case_rows_and_resolves_duplicate_ids_to_first_offset(
    spark, tmp_path, tokenizer, vocabulary
):
    documents = make_documents(spark, EDGE_CASE_ROWS)
    store = write_token_store(
        documents, str(tmp_path), vocabulary, EOS_TOKEN_ID, keys_per_index=1
    )
    assert sum(store.shard_tokens) == sum(
        len(expected_token_ids(tokenizer, text)) for _, text in EDGE_CASE_ROWS
    )
    assert store.get(9001).tolist() == store.get(9002).tolist() == [EOS_TOKEN_ID]
    first_offsets = dict(store.catalog(spark).groupBy("doc_id").min("offset").collect())
    assert first_offsets[None] == 0
    fetched = Counter(
        (row.doc_id, row.start) for row in store.fetch(documents).collect()
    )
    assert fetched == Counter(
        (doc_id, first_offsets[doc_id]) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_task_retry_rewrites_shard(spark, tmp_path, tokenizer):
    class FailFirstAttemptBpe(ByteBpe):
        def encode_all(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionResetError
            return super().encode_all(texts)

    rows = [(n, generate_text(n, 5)) for n in range(30)]
    store = write_token_store(
        make_documents(spark, rows),
        str(tmp_path),
        FailFirstAttemptBpe(tokenizer.to_str()),
        EOS_TOKEN_ID,
    )
    assert any(tmp_path.glob(".tokens-*"))
    assert [store.get(n).tolist() for n, _ in rows] == [
        expected_token_ids(tokenizer, text) for _, text in rows
    ]


def test_supports_string_keys_and_token_ids_wider_than_16_bits(
    spark, tmp_path, tokenizer, vocabulary
):
    documents = spark.createDataFrame(
        [("b/2", "second"), ("a/1", "first")], "doc_id string, text string"
    )
    store = write_token_store(documents, str(tmp_path), vocabulary, end_id=70_000)
    assert store.get("b/2").tolist() == expected_token_ids(tokenizer, "second", 70_000)


def test_empty_store_lookups_return_no_results(spark, tmp_path, vocabulary):
    store = write_token_store(
        make_documents(spark, []), str(tmp_path), vocabulary, EOS_TOKEN_ID
    )
    assert store.get(1) is None
    assert store.fetch(spark.range(3).toDF("doc_id")).collect() == []


def test_write_and_open_reject_directory_with_unrelated_files(
    spark, tmp_path, vocabulary
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents(spark, EDGE_CASE_ROWS),
            str(tmp_path),
            vocabulary,
            EOS_TOKEN_ID,
        )
    with pytest.raises(InputError, match="no finished"):
        TokenStore.open(spark, str(tmp_path))
