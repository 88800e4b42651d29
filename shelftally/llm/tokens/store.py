"""Token ids in raw binary shards, with constant-time access by document key.

A store has the following directory layout:

``shards/<n>.bin``
    Raw little-endian token ids: 16-bit if the vocabulary fits, otherwise 32-bit. Read in numeric
    order, the shards contain the documents sorted by ascending ``doc_id``.
``index/<n>.arrow``
    One hash partition of the index: a minimal perfect hash function whose slots hold each key's
    fingerprint and the location of its token ids. The keys themselves are not stored.
``documents/``
    A Parquet table of the keys and their locations.
``store.json``
    The token id dtype and the number of index partitions. This file is written last.

The key is (``doc_id``, ``copy``), where ``copy`` is the zero-based row number within a ``doc_id``,
ordered by text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, pmod, substring, xxhash64

from shelftally import filesystem
from shelftally.llm.common.arrays import lengths_to_bounds, columns, run_bounds
from shelftally.llm.common.documents import select_keyed_texts
from shelftally.llm.common.files import (
    created,
    create_output_dir,
    mmap_arrays,
    open_random_access,
    read_json,
    write_arrays,
    write_json,
)
from shelftally.llm.common.parcels import get_task_count
from shelftally.llm.common.text import Texts, iter_text_blocks
from shelftally.llm.common.workspace import Workspace, broadcast
from shelftally.llm.tokens.fragments import BLOCK_BYTES, FragmentTokenizer
from shelftally.llm.tokens.perfect_hash import PerfectHash, hash_keys

_FINGERPRINT_SEED = 1000
_TOKENS_PER_BATCH = 2**21
# Range-partition by doc_id and a text prefix of this length to spread a skewed id across shards.
_SPLIT_CHARACTERS = 128
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens", "start")
_WRITTEN_SCHEMA = (
    "doc_id bigint, copy bigint, shard bigint, offset bigint, n_tokens bigint"
)
_LOCATION_SCHEMA = f"{_WRITTEN_SCHEMA}, start bigint"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a complete token store written by :func:`write_token_store`."""

    folder: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in ``folder``."""
        folder = filesystem.qualify_path(spark, folder)
        return cls(folder, **read_json(f"{folder}/store.json"))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        locations = spark.read.schema(_WRITTEN_SCHEMA).parquet(
            f"{self.folder}/documents"
        )
        return locations.select("doc_id", "copy")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up ``doc_id`` and ``copy`` (0 if absent) in the index, dropping unknown keys.

        Adds ``shard``, ``offset`` (in tokens, within the shard), ``n_tokens`` and ``start`` (the
        total number of tokens in all preceding documents).
        """
        copy_col = col("copy") if "copy" in keys.columns else lit(0)
        lookup_keys = keys.select(
            col("doc_id").cast("bigint"), copy_col.cast("bigint").alias("copy")
        )
        lookup_keys = lookup_keys.withColumn("part", _index_partition(self.index_parts))
        lookup_keys = lookup_keys.filter("part IS NOT NULL AND copy IS NOT NULL")
        partitioned_keys = lookup_keys.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        return partitioned_keys.mapInArrow(
            partial(_probe_index, self.folder), _LOCATION_SCHEMA
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Like :meth:`locate`, but also read ``ids`` as little-endian unsigned 32-bit integers."""
        locations = self.locate(keys).hint("rebalance", "shard")
        sorted_locations = locations.sortWithinPartitions("shard", "offset")
        read_tokens = partial(_read_tokens, self.folder, self.id_type)
        return sorted_locations.mapInArrow(
            read_tokens, f"{_LOCATION_SCHEMA}, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    end_id: int,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    keys_per_part: int = 250_000,
) -> TokenStore:
    """Tokenize every row, append ``end_id`` to each, and write the store to a new directory.

    No other special tokens are added. Null or empty text is stored as just ``end_id``. Rows with
    the same ``doc_id`` are all stored, and null ids sort last. Each shuffle partition is streamed
    to one shard, and each index partition covers about ``keys_per_part`` documents.
    """
    spark = docs.sparkSession
    folder = create_output_dir(spark, output_dir)
    tokenizer = FragmentTokenizer(tokenizer_file)
    id_type = (
        "<u2" if max(end_id, *tokenizer.library.get_vocab().values()) < 2**16 else "<u4"
    )
    write_shard = partial(
        _write_shard, folder, broadcast(spark, tokenizer), id_type, end_id
    )
    id_order = col("doc_id").asc_nulls_last()
    texts = select_keyed_texts(docs).select("doc_id", "text")
    texts = texts.repartitionByRange(id_order, substring("text", 1, _SPLIT_CHARACTERS))
    with Workspace() as workspace:
        shard_locations = workspace.store(
            texts.sortWithinPartitions(id_order, "text").mapInArrow(
                write_shard, _WRITTEN_SCHEMA
            )
        )
        _add_global_offsets(shard_locations).write.parquet(f"{folder}/documents")

    locations = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{folder}/documents")
    n_docs = locations.count()
    n_partitions = get_task_count(n_docs, keys_per_part) if n_docs else 0
    _write_index(locations, folder, n_partitions)
    write_json(
        f"{folder}/store.json", {"id_type": id_type, "index_parts": n_partitions}
    )
    return TokenStore.open(spark, folder)


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shards/{shard_id:07d}.bin"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index/{partition_id:07d}.arrow"


def _index_partition(n_partitions: int) -> Column:
    """Return the index partition for a key, or null if the store is empty."""
    return pmod(xxhash64("doc_id", "copy"), lit(n_partitions or None).cast("bigint"))


def _encode_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Encode each key as two integers; the second also distinguishes a null ``doc_id`` from 0."""
    is_null = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
    doc_ids = rows["doc_id"].fill_null(0).to_numpy()
    return np.column_stack([doc_ids, 2 * rows["copy"].to_numpy() + is_null])


def _encode(tokenizer: FragmentTokenizer, id_type: np.dtype, fragment: str) -> bytes:
    return np.array(tokenizer.ids(fragment), id_type).tobytes()


def _write_shard(
    folder: str,
    tokenizer: Broadcast,
    id_type: str,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition to its shard and yield each document's location."""
    blocks = iter_text_blocks(batches, BLOCK_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    prev_doc_id, copy_number = object(), 0
    encode = partial(_encode, tokenizer.value, np.dtype(id_type))
    with created(_shard_path(folder, shard_id)) as shard_file:
        for block in chain([first_block], blocks):
            texts = Texts.of(block["text"])
            dictionary, fragment_codes, bounds = tokenizer.value.convert(texts, encode)
            encoded = Texts.of(dictionary.take(fragment_codes))
            token_ids = np.frombuffer(encoded.data, id_type)
            token_bounds = encoded.bounds[bounds] // token_ids.itemsize
            shard_file.write(np.insert(token_ids, token_bounds[1:], end_id).tobytes())
            copy_numbers = []
            for doc_id in block["doc_id"].to_pylist():
                prev_doc_id, copy_number = doc_id, (
                    copy_number + 1 if doc_id == prev_doc_id else 0
                )
                copy_numbers.append(copy_number)
            offsets = tokens_written + token_bounds + np.arange(len(token_bounds))
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "copy": copy_numbers,
                    "shard": np.full(len(block), shard_id),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )


def _add_global_offsets(shard_locations: DataFrame) -> DataFrame:
    """Add the global ``start`` offset and continue ``copy`` numbering for ids that span shards."""
    shard_stats = shard_locations.groupBy("shard").agg(
        F.sum("n_tokens").alias("size"),
        max_by("doc_id", "offset").alias("last_id"),
        (max_by("copy", "offset") + 1).alias("copies"),
    )
    # These windows are cheap because they process only one row per shard.
    window = Window.orderBy("shard")
    shard_stats = shard_stats.withColumn(
        "copies", F.sum("copies").over(window.partitionBy("last_id"))
    )
    shard_offsets = shard_stats.select(
        "shard",
        (F.sum("size").over(window) - col("size")).alias("before"),
        lag("last_id").over(window).alias("last_id"),
        lag("copies", default=0).over(window).alias("copies"),
    )
    copy_expr = "copy + IF(doc_id <=> last_id, copies, 0) AS copy"
    return shard_locations.join(shard_offsets, "shard").selectExpr(
        "doc_id", copy_expr, "shard", "offset", "n_tokens", "before + offset AS start"
    )


def _write_index(locations: DataFrame, folder: str, n_partitions: int) -> None:
    def write_partition(group_key: tuple, _: pa.Table, rows: pa.Table) -> pa.Table:
        keys = _encode_keys(rows)
        perfect_hash = PerfectHash.of(keys)
        slots = perfect_hash.slots(keys)
        fields = dict(zip(_LOCATION_COLUMNS, columns(rows, *_LOCATION_COLUMNS)))
        fields["fingerprint"] = hash_keys(keys, _FINGERPRINT_SEED)
        index = perfect_hash._asdict()
        for name, values in fields.items():
            # Add a trailing sentinel slot for lookup misses, which read index -1.
            index[name] = np.zeros(len(values) + 1, values.dtype)
            index[name][slots] = values
        write_arrays(_index_path(folder, group_key[0].as_py()), index)
        return pa.table({"keys": [len(keys)]})

    grouped_locations = locations.withColumn(
        "part", _index_partition(n_partitions)
    ).groupBy("part")
    all_partitions = (
        locations.sparkSession.range(n_partitions).toDF("part").groupBy("part")
    )
    key_counts = all_partitions.cogroup(grouped_locations).applyInArrow(
        write_partition, "keys bigint"
    )
    key_counts.write.format("noop").mode("append").save()


def _probe_index(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_partition = index = None
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        for start, end in pairwise(run_bounds(partition_ids)):
            if partition_ids[start] != current_partition:
                current_partition = partition_ids[start]
                index = mmap_arrays(_index_path(folder, current_partition))
            lookup_keys = batch.slice(start, end - start).select(["doc_id", "copy"])
            encoded_keys = _encode_keys(lookup_keys)
            slots = PerfectHash(*(index[name] for name in PerfectHash._fields)).slots(
                encoded_keys
            )
            is_match = index["fingerprint"][slots] == hash_keys(
                encoded_keys, _FINGERPRINT_SEED
            )
            matches = lookup_keys.filter(is_match)
            for name in _LOCATION_COLUMNS:
                matches = matches.append_column(
                    name, pa.array(index[name][slots[is_match]])
                )
            yield matches


def _read_tokens(
    folder: str, id_type: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    itemsize = np.dtype(id_type).itemsize
    for batch in batches:
        shard_ids, offsets, lengths = columns(batch, "shard", "offset", "n_tokens")
        output_batch_ids = lengths_to_bounds(lengths)[:-1] // _TOKENS_PER_BATCH
        for start, end in pairwise(run_bounds(shard_ids, output_batch_ids)):
            with open_random_access(
                _shard_path(folder, shard_ids[start])
            ) as shard_file:
                byte_ranges = zip(
                    itemsize * lengths[start:end], itemsize * offsets[start:end]
                )
                buffers = [
                    shard_file.read_at(size, position) for size, position in byte_ranges
                ]
            token_ids = [
                np.frombuffer(data, id_type).astype("<u4").tobytes() for data in buffers
            ]
            rows = batch.slice(start, end - start)
            yield rows.append_column("ids", pa.array(token_ids, pa.binary()))
