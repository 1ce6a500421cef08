"""Looking up corpus-wide facts for every document without joining row by row.

Documents are dealt into *blocks* by a hash of their id. Each block sends the distinct
keys it holds (lines, words, signature parts) to *shards* by a hash of the key, packed as
arrays. A shard sees a key once per block, however many documents share it, so a very
common key costs no more than any other. It answers each block, and the block applies the
answers to its own documents.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
MESSAGE = "block long, shard long, keys binary, first binary, second binary"


def in_blocks(docs: DataFrame, by: str = "doc_id", rows: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """``docs`` with a column ``block``, and the number of blocks, which follows the row count."""
    blocks = max(1, ceil(docs.count() / rows))
    return docs.withColumn("block", F.pmod(F.xxhash64(by), F.lit(blocks))), blocks


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(20)) % np.uint64(shards)


def pieces(block: int, shards: int, keys: np.ndarray, *values: np.ndarray, sent: np.ndarray | None = None, first_shard: int = 0) -> pa.Table:
    """The block's keys, with up to two value arrays, as one :data:`MESSAGE` row per shard.
    ``sent`` goes in place of the keys; shards are numbered from ``first_shard``."""
    shard = shard_of(keys, shards).astype(np.min_scalar_type(shards))  # small numbers sort faster
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    filled = np.flatnonzero(cuts[1:] > cuts[:-1])
    ordered = [a[order] for a in (keys if sent is None else sent, *values)]
    parts = [[a[cuts[s] : cuts[s + 1]].tobytes() for s in filled] for a in ordered]
    parts += [[None] * len(filled)] * (3 - len(parts))
    return message([block] * len(filled), filled + first_shard, *parts)


def message(block: list, shard, keys: list, first: list, second: list) -> pa.Table:
    return pa.table({
        "block": pa.array(block, pa.int64()), "shard": pa.array(shard, pa.int64()), "keys": pa.array(keys, pa.binary()),
        "first": pa.array(first, pa.binary()), "second": pa.array(second, pa.binary()),
    })


def arrays(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    """Each packed value of the column as a numpy array."""
    return [np.frombuffer(x.as_buffer(), dtype=dtype) for x in column]


def joined(parts: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)


def in_key_order(keys: np.ndarray, shards: int, replies: pa.Table, dtype) -> np.ndarray:
    """The shards' replies (column ``first``, a value for each key asked) for the block's sorted keys."""
    parts = arrays(replies["first"], dtype)
    out = np.empty(len(keys), dtype=dtype)
    order = np.argsort(replies["shard"].to_numpy())
    out[np.argsort(shard_of(keys, shards), kind="stable")] = joined([parts[i] for i in order], dtype)
    return out
