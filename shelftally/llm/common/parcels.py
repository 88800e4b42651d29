"""Efficient shuffles for large numbers of small records.

Shuffling one Spark row per token would cost several times as much disk and time as the corpus
itself. Instead, each task packs all records for an ``address`` into one compressed row (a packet).
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelftally.llm.common.arrays import copies, coalesce_arrays, mix64, run_bounds

PACKET_SCHEMA = "address bigint, sender bigint, payload binary"
RECORDS_PER_TASK = 1_000_000
_MIN_RECORDS_TO_COMPRESS = 64
_RAW, _COMPRESSED = b"r", b"z"
_SQL_TYPES = {"bool": "boolean", "int32": "int", "int64": "bigint"}


def get_task_count(total_size: int, per_task: int = RECORDS_PER_TASK) -> int:
    """Return the number of tasks needed for ``total_size`` at ``per_task`` each (at least 1)."""
    return max(1, -(-total_size // per_task))


def pack_records(records: np.ndarray) -> bytes:
    """Serialize fixed-size records, compressing by byte plane to keep similar bytes together."""
    if len(records) < _MIN_RECORDS_TO_COMPRESS:
        return _RAW + records.tobytes()
    stream = zstandard.ZstdCompressor(level=1).compressobj(records.nbytes)
    chunks = [_COMPRESSED]
    for plane in (
        np.ascontiguousarray(records).view(np.uint8).reshape(len(records), -1).T
    ):
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialize a payload produced by :func:`pack_records`."""
    if payload[:1] == _RAW:
        return np.frombuffer(payload[1:], dtype)
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8)
    return (
        np.stack(planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def build_packets(
    addresses: np.ndarray, records: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Build one :data:`PACKET_SCHEMA` row per address, preserving the order of its records."""
    addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(addresses, kind="stable")
    addresses, records = addresses[order], records.take(order)
    bounds = run_bounds(addresses)
    return pa.record_batch(
        {
            "address": addresses[bounds[:-1]].astype(np.int64),
            "sender": np.full(len(bounds) - 1, sender, np.int64),
            "payload": pa.array(
                [pack_records(records[a:b]) for a, b in pairwise(bounds)], pa.binary()
            ),
        }
    )


def unpack_packets(packets: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize one or more packets and concatenate their records."""
    return np.concatenate(
        [unpack_records(payload.as_py(), dtype) for payload in packets["payload"]]
    )


def process_requests(
    requests_df: DataFrame,
    dtype: np.dtype,
    create_handler: Callable[[int], Callable[[np.ndarray], np.ndarray]],
) -> DataFrame:
    """Transform each packet's records with the handler returned by ``create_handler(address)``.

    Each task creates one handler per address and unpacks one packet at a time. Adaptive query
    execution splits a skewed address across several tasks.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_address = handler = None
        for batch in batches:
            responses = []
            for address, payload in zip(batch["address"].to_pylist(), batch["payload"]):
                if address != current_address:
                    current_address = address
                    handler = create_handler(address)
                responses.append(
                    pack_records(handler(unpack_records(payload.as_py(), dtype)))
                )
            yield batch.set_column(2, "payload", pa.array(responses, pa.binary()))

    partitioned_df = requests_df.hint("rebalance", "address").sortWithinPartitions(
        "address"
    )
    return partitioned_df.mapInArrow(process_batches, PACKET_SCHEMA)


def find_duplicate_key_records(
    df: DataFrame,
    extract_records: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    dtype: np.dtype,
    expected_count: int,
) -> DataFrame:
    """Apply ``extract_records`` to ``df`` and return the records with a duplicate ``key``.

    ``expected_count`` estimates the number of extracted records. ``dtype`` has a hash ``key``, an
    ``id``, other signed integer or boolean fields, and a ``recurs`` flag that forces a record into
    the result. Records are shuffled by key. To avoid skew, a key already duplicated within a task
    sends only one representative to its address; the rest are salted by ``id`` and position.
    """
    num_addresses = np.uint64(get_task_count(expected_count))
    fields = [name for name in dtype.names if name != "recurs"]

    def partition_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in coalesce_arrays(extract_records(batches), RECORDS_PER_TASK):
            is_duplicate, needs_salt = copies(records["key"])
            records["recurs"] |= is_duplicate
            salts = (records["id"] + np.arange(len(records))) * needs_salt
            yield build_packets(mix64(records["key"] + salts) % num_addresses, records)

    def select_duplicates(packets: pa.Table) -> pa.Table:
        records = unpack_packets(packets, dtype)
        keep = records["recurs"] | copies(records["key"])[0]
        return pa.table({name: records[name][keep] for name in fields})

    # Sort so that a retried task picks the same representatives as its first attempt.
    packets_df = df.sortWithinPartitions(*df.columns).mapInArrow(
        partition_records, PACKET_SCHEMA
    )
    schema = ", ".join(f"{name} {_SQL_TYPES[dtype[name].name]}" for name in fields)
    return packets_df.groupBy("address").applyInArrow(select_duplicates, schema)
