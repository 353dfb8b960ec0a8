"""Token ids stored as raw binary shards, with a minimal perfect hash index for random access by document id.

A store is a single directory containing:

- `tokens-NNNNN.bin`: raw little-endian token ids that can be memory-mapped. Read in shard order, the documents are
  sorted by ascending id, each followed by the end-of-document token.
- `index-NNNNN.bin`: one hash partition of the index. It contains an 8-byte key count n, the `perfect_hash` pilots, and
  n slots, each with a 64-bit fingerprint of the document id, the offset in the shard, the shard and the length.
  Document ids are not stored; the fingerprint rejects unknown ids with a false positive rate of 1 in 2**64.
- `catalog.parquet`: the same locations as a table, for listing the store's contents.
- `manifest.json`: the token id dtype and the size of each shard. It is written last and marks the store as complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, lit, sequence, struct

from aislewise.errors import InputError
from aislewise.llm import perfect_hash
from aislewise.llm.byte_bpe import ENCODING_BLOCK_BYTES, ID_TYPE, ByteBpe
from aislewise.llm.corpus import DOC_ID, ROW_KEY, TEXT, with_row_key
from aislewise.llm.storage import create_file, open_file, create_output_dir
from aislewise.llm.tasks import Batches, slice_by_size, iter_row_blocks, broadcast_model
from aislewise.sources.files import qualify_path, read_json, write_json
from aislewise.sources.tables import load, table_path, write_table

KEYS_PER_INDEX = 50_000

_COUNT_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "shard int, offset bigint, n_tokens int"
_LOCATION_FIELDS = ("shard", "offset", "n_tokens")


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. `shard_tokens` holds the token count of each shard; empty shards have no file."""

    folder: str
    id_type: str
    end_id: int
    shard_tokens: list[int]
    indexes: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a complete store written by `write_token_store`."""
        manifest = read_json(spark, f"{folder}/manifest.json")
        if not manifest:
            raise InputError(f"{folder} holds no finished token store.")
        return cls(qualify_path(spark, folder), **manifest)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per stored document: `doc_id`, `shard`, `offset` and `n_tokens`."""
        return load(spark, self.folder, "catalog")

    def get(self, doc_id: int | str | None) -> np.ndarray | None:
        """Return a document's token ids including `end_id`, or None. Takes four small reads and no Spark session."""
        keys = _hash_ids([doc_id])
        found, slots = self._probe(int(_index_numbers(keys, self.indexes)[0]), keys)
        if not found[0]:
            return None
        with open_file(_shard_path(self.folder, slots["shard"][0])) as shard_file:
            return _read_array(
                shard_file,
                np.dtype(self.id_type),
                slots["offset"][0],
                slots["n_tokens"][0],
            )

    def fetch(self, requested_ids: DataFrame) -> DataFrame:
        """Look up each row's `doc_id` in the index and read that document. Unknown ids are dropped.

        Returns `doc_id`, `start` (the global token offset), `n_tokens`, and `token_ids` packed as in `bpe`. Only
        document ids and locations are shuffled: first by index file, then by location, so that each task reads a few
        files sequentially.
        """
        id_ddl = f"{DOC_ID} {requested_ids.schema[DOC_ID].dataType.simpleString()}"
        broadcast_store = broadcast_model(requested_ids.sparkSession, self)
        partitioned_ids = _with_index_number(
            requested_ids.groupBy(DOC_ID).count(), self.indexes
        ).repartition("index")
        locations = partitioned_ids.sortWithinPartitions("index").mapInArrow(
            lambda batches: broadcast_store.value._locate(batches),
            f"{id_ddl}, count bigint, {_LOCATION_SCHEMA}",
        )
        documents = locations.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        documents = documents.mapInArrow(
            lambda batches: broadcast_store.value._read_documents(batches),
            f"{id_ddl}, count bigint, start bigint, n_tokens bigint, token_ids binary",
        )
        return documents.withColumn("count", explode(sequence(lit(1), "count"))).drop(
            "count"
        )

    def _probe(
        self, index_number: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index file. Return a mask of the keys found and the slot that each key maps to."""
        with open_file(_index_path(self.folder, index_number)) as index_file:
            # For more than one key, a single read of the whole index is cheaper than two reads per key.
            reader = (
                index_file if len(keys) == 1 else pa.BufferReader(index_file.read())
            )
            num_keys = int(_read_array(reader, _COUNT_DTYPE, 0, 1)[0])
            if not num_keys:
                return np.zeros(len(keys), bool), np.zeros(len(keys), _SLOT_DTYPE)
            slots_offset = (
                _COUNT_DTYPE.itemsize
                + perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_TYPE.itemsize
            )
            pilots = _gather(
                reader,
                perfect_hash.PILOT_TYPE,
                perfect_hash.compute_buckets(keys, num_keys),
                _COUNT_DTYPE.itemsize,
            )
            slots = _gather(
                reader,
                _SLOT_DTYPE,
                perfect_hash.compute_slots(keys, pilots, num_keys),
                slots_offset,
            )
        return slots["fingerprint"] == keys[:, 1], slots

    def _locate(self, batches: Batches) -> Batches:
        for index_number, rows in _group_sorted_batches(batches, "index"):
            found, slots = self._probe(
                index_number, _hash_ids(rows[DOC_ID].to_pylist())
            )
            locations = {name: slots[name].copy() for name in _LOCATION_FIELDS}
            yield pa.record_batch(
                {DOC_ID: rows[DOC_ID], "count": rows["count"], **locations}
            ).filter(found)

    def _read_documents(self, batches: Batches) -> Batches:
        shard_starts = np.cumsum([0, *self.shard_tokens])
        id_type = np.dtype(self.id_type)
        for shard_number, shard_rows in _group_sorted_batches(batches, "shard"):
            with open_file(_shard_path(self.folder, shard_number)) as shard_file:
                for rows in (
                    shard_rows[block]
                    for block in slice_by_size(shard_rows["n_tokens"].to_numpy())
                ):
                    offsets, lengths = rows["offset"].to_numpy(), rows[
                        "n_tokens"
                    ].to_numpy().astype(np.int64)
                    ids = [
                        _read_array(shard_file, id_type, *span)
                        .astype(ID_TYPE)
                        .tobytes()
                        for span in zip(offsets, lengths)
                    ]
                    columns = {
                        "start": shard_starts[shard_number] + offsets,
                        "n_tokens": lengths,
                        "token_ids": ids,
                    }
                    yield pa.record_batch(
                        {DOC_ID: rows[DOC_ID], "count": rows["count"], **columns}
                    )


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: ByteBpe,
    end_id: int,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize the documents in full into a new directory, one shard per shuffle partition, and index them by id.

    Document ids may be integers or strings. A null or empty text is stored as just `end_id`. A null id is a valid key
    and sorts first. Rows with duplicate ids are all stored, and the index points to the first of them. Extra columns
    are ignored, and empty input produces an empty store.

    Writes are idempotent: a retried task writes the same bytes to the same path, so executor loss is safe at any time.
    """
    if not 0 <= end_id <= np.iinfo(ID_TYPE).max or keys_per_index < 1:
        raise InputError(
            "The end id must fit 32 bits, and an index must hold at least one key."
        )
    spark = documents.sparkSession
    texts = with_row_key(documents).select(*ROW_KEY, TEXT)
    folder = create_output_dir(spark, folder)
    id_type = "<u2" if max(len(vocabulary.tokens()) - 1, end_id) < 2**16 else "<u4"
    write_shard = partial(
        _write_shard,
        folder,
        broadcast_model(spark, vocabulary),
        np.array([end_id], id_type),
    )
    sorted_texts = texts.repartitionByRange(*ROW_KEY).sortWithinPartitions(*ROW_KEY)
    locations = sorted_texts.mapInArrow(
        write_shard,
        f"{DOC_ID} {texts.schema[DOC_ID].dataType.simpleString()}, {_LOCATION_SCHEMA}",
    )
    catalog = write_table(locations, table_path(folder, "catalog"))

    shard_stats = (
        catalog.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows"))
        .collect()
    )
    tokens_by_shard = {row.shard: row.tokens for row in shard_stats}
    num_indexes = sum(row.rows for row in shard_stats) // keys_per_index + 1
    _write_indexes(catalog, folder, num_indexes)
    shard_tokens = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    ]
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shard_tokens": shard_tokens,
        "indexes": num_indexes,
    }
    write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenStore(folder, **manifest)


def _write_shard(
    folder: str, vocabulary: Broadcast, end: np.ndarray, batches: Batches
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_number = TaskContext.get().partitionId()
    tokens_written = 0
    with create_file(_shard_path(folder, shard_number)) as shard_file:
        for rows in iter_row_blocks(
            chain([first_batch], batches), TEXT, ENCODING_BLOCK_BYTES
        ):
            encoded = vocabulary.value.encode_all(rows[TEXT])
            for ids in encoded:
                shard_file.write(ids.astype(end.dtype).tobytes() + end.tobytes())
            lengths = np.array([len(ids) + 1 for ids in encoded], np.int32)
            offsets = tokens_written + np.cumsum(lengths, dtype=np.int64) - lengths
            tokens_written += int(lengths.sum())
            shard_numbers = np.full(len(rows), shard_number, np.int32)
            yield pa.record_batch(
                [rows[DOC_ID], shard_numbers, offsets, lengths],
                [DOC_ID, *_LOCATION_FIELDS],
            )


def _write_indexes(catalog: DataFrame, folder: str, num_indexes: int) -> None:
    """Build each index file independently on the executors, including files that no id hashes to."""

    def write_index(index_numbers: pa.Table, entries: pa.Table) -> pa.Table:
        keys = _hash_ids(entries[DOC_ID].to_pylist())
        pilots = perfect_hash.find_pilots(keys)
        positions = perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
        )
        slots = np.zeros(len(keys), _SLOT_DTYPE)
        slots["fingerprint"][positions] = keys[:, 1]
        for name in _LOCATION_FIELDS:
            slots[name][positions] = entries[name].to_numpy()
        with create_file(
            _index_path(folder, index_numbers["index"][0].as_py())
        ) as index_file:
            index_file.write(
                np.array([len(keys)], _COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        return index_numbers

    first_locations = (
        catalog.groupBy(DOC_ID)
        .agg(F.min(struct(*_LOCATION_FIELDS)).alias("place"))
        .select(DOC_ID, "place.*")
    )
    index_groups = (
        catalog.sparkSession.range(num_indexes).toDF("index").groupBy("index")
    )
    cogrouped = index_groups.cogroup(
        _with_index_number(first_locations, num_indexes).groupBy("index")
    )
    cogrouped.applyInArrow(write_index, "index bigint").write.format("noop").mode(
        "overwrite"
    ).save()


def _hash_ids(doc_ids: Sequence[int | str | None]) -> np.ndarray:
    """Return the XXH3-128 of each id's string form as two uint64s. Null is encoded as 0xFF, which UTF-8 never uses."""
    encoded_ids = (
        b"\xff" if doc_id is None else str(doc_id).encode() for doc_id in doc_ids
    )
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, encoded_ids)), "<u8"
    ).reshape(-1, 2)


def _index_numbers(keys: np.ndarray, num_indexes: int) -> np.ndarray:
    return (keys[:, 0] % np.uint64(num_indexes)).astype(np.int64)


def _with_index_number(df: DataFrame, num_indexes: int) -> DataFrame:
    @arrow_udf("bigint")
    def compute_index_number(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_index_numbers(_hash_ids(doc_ids.to_pylist()), num_indexes))

    return df.withColumn("index", compute_index_number(DOC_ID))


def _group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (value, rows) for each run of equal values within each batch. Batches must be sorted by `column`."""
    for batch in batches:
        values, starts, lengths = np.unique(
            batch[column].to_numpy(), return_index=True, return_counts=True
        )
        for value, start, length in zip(values.tolist(), starts, lengths):
            yield value, batch.slice(start, length)


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype,
    position: int,
    count: int,
    base_offset: int = 0,
) -> np.ndarray:
    """Read `count` elements from index `position` of the array that starts at byte `base_offset` of a file."""
    data = file.read_at(
        int(count) * dtype.itemsize, base_offset + int(position) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, count)


def _gather(
    file: pa.NativeFile, dtype: np.dtype, positions: np.ndarray, base_offset: int
) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            _read_array(file, dtype, pos, 1, base_offset).tobytes() for pos in positions
        ),
        dtype,
    )


def _shard_path(folder: str, shard_number: int) -> str:
    return f"{folder}/tokens-{shard_number:05d}.bin"


def _index_path(folder: str, index_number: int) -> str:
    return f"{folder}/index-{index_number:05d}.bin"
