"""Count n-grams across a corpus and join the counts back to its documents.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move several
times the size of the text. Instead, each task pre-aggregates the keys of a *block* of documents and
packs all entries for one *shard* of the count table into a single row, a *shard batch* (``parcels``
in the API). Keys are hash-partitioned on the full key and occur once per block, which limits skew:
a phrase found in every document yields only one entry per block. Blocks and shards are bounded in
size, and their number grows with the corpus.

At large scale, sending a batch from every block to every shard would produce too many rows. The
shuffle then takes two hops through a square grid of *relays*, each of which aggregates a subset of
the blocks and shards. A task's fan-out and fan-in per block are bounded by the grid's side length.

Keys and amounts are uint64 matrices with one row per entry.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repcadence.llm import varints
from repcadence.llm.words import combine_hashes

# Bytes of text a task processes at once. Its working arrays use about 30x as much memory.
BLOCK_BYTES = 6 << 20
# Above this shard count, batches go through relays. This affects routing only, never the totals.
MOST_DIRECT_SHARDS = 1 << 14
PARCELS = "shard long, entries long, keys binary, amounts binary"
_LOOKUP_REQUEST_SCHEMA = "shard long, entries long, keys binary, tally long, block long"
_LOOKUP_RESPONSE_SCHEMA = (
    "shard long, entries long, tally long, block long, amounts binary"
)

TotalsLookup = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShardedCounts:
    """A count table with ``width`` totals per key, stored as one batch per shard."""

    parcels: DataFrame
    shards: int
    width: int = 1


def estimate_row_bytes() -> Column:
    """Estimate row size as the text's bytes plus a fixed overhead, so empty texts count too."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 32


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def estimate_num_partitions(docs: DataFrame, size: int) -> int:
    """Return the number of blocks or shards for ``size`` bytes of text, at least one per core."""
    num_partitions = max(
        math.ceil(size / BLOCK_BYTES), docs.sparkSession.sparkContext.defaultParallelism
    )
    return (
        num_partitions
        if num_partitions <= MOST_DIRECT_SHARDS
        else (math.isqrt(num_partitions - 1) + 1) ** 2
    )


def _first_hop_fanout(num_shards: int) -> int:
    """Return the number of destinations per block: shards if direct, else relay grid columns."""
    grid_side = math.isqrt(num_shards)
    return (
        grid_side
        if num_shards > MOST_DIRECT_SHARDS and grid_side * grid_side == num_shards
        else num_shards
    )


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of consecutive rows of about ``block_bytes``, without a shuffle."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows_per_block = math.ceil(len(batch) / (batch.nbytes // block_bytes + 1))
            for start in range(0, len(batch), rows_per_block):
                yield from func(
                    pa.table(batch.slice(start, rows_per_block))
                ).to_batches()

    return rows.mapInArrow(map_partition, schema)


class _DistinctKeys:
    """The deduplicated rows of a key matrix, sorted by shard independently of input order."""

    def __init__(self, keys: np.ndarray, num_shards: int):
        hashes = combine_hashes(keys.T)
        self._rows = np.argsort(hashes)
        hashes = hashes[self._rows]
        is_first = np.ones(len(keys), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        self._firsts = np.flatnonzero(is_first)
        unique_keys = keys.take(self._rows[self._firsts], axis=0)

        # Sorting plain integers is several times faster than an argsort, so pack the shard, the
        # first key column (clamped to fit) and the row index into a single sort key.
        index_bits = len(unique_keys).bit_length()
        shard_shift = 64 - num_shards.bit_length()
        first_col = np.minimum(unique_keys[:, 0], (1 << shard_shift - index_bits) - 1)
        index = np.arange(len(unique_keys), dtype=np.uint64)
        sort_keys = np.sort(
            hashes[self._firsts] % num_shards << shard_shift
            | first_col << index_bits
            | index
        )
        self._order = (sort_keys & (1 << index_bits) - 1).view(np.int64)
        self.keys = unique_keys.take(self._order, axis=0)
        self.shard = (sort_keys >> shard_shift).view(np.int64)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one value per input row."""
        key_ranks = np.empty_like(self._order)
        inverse_indices = np.empty_like(self._rows)
        key_ranks[self._order] = np.arange(len(key_ranks))
        inverse_indices[self._rows] = np.repeat(
            key_ranks, np.diff(self._firsts, append=len(inverse_indices))
        )
        return values.take(inverse_indices, axis=0)

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        key_totals = np.add.reduceat(
            amounts.take(self._rows, axis=0), self._firsts, axis=0
        )
        return key_totals.take(self._order, axis=0)


def _encode_matrix(matrix: np.ndarray, entries: np.ndarray) -> pa.Array:
    return varints.encode(matrix.ravel(), entries * matrix.shape[1])


def _encode_key_batches(keys: np.ndarray, shard: np.ndarray) -> pa.Table:
    """Encode keys as one batch per shard, XOR-delta encoding the sorted first column."""
    shard_ids, entries = np.unique(shard, return_counts=True)
    deltas = keys.copy()
    deltas[1:, 0] ^= keys[:-1, 0] * (shard[1:] == shard[:-1])
    return pa.table(
        {
            "shard": shard_ids,
            "entries": entries,
            "keys": _encode_matrix(deltas, entries),
        }
    )


def _decode_matrix(parcels: pa.Table, name: str) -> np.ndarray:
    return varints.decode(parcels[name]).reshape(
        parcels["entries"].to_numpy().sum(), -1
    )


def keys_of(parcels: pa.Table) -> np.ndarray:
    keys = _decode_matrix(parcels, "keys")
    entries = parcels["entries"].to_numpy()
    prefix_xor = np.bitwise_xor.accumulate(np.insert(keys[:, 0], 0, 0))
    keys[:, 0] = prefix_xor[1:] ^ np.repeat(
        prefix_xor[varints.sizes_to_offsets(entries)[:-1]], entries
    )
    return keys


def decode_amounts(parcels: pa.Table) -> np.ndarray:
    return _decode_matrix(parcels, "amounts")


def _aggregate_by_key(
    keys: np.ndarray, amounts: np.ndarray, num_shards: int, least: int = 0
) -> pa.Table:
    """Sum the amounts by key, dropping keys whose first total is below ``least``."""
    distinct = _DistinctKeys(keys, num_shards)
    totals = distinct.totals(amounts)
    keep_indices = np.flatnonzero(totals[:, 0] >= least)
    batches = _encode_key_batches(
        distinct.keys.take(keep_indices, axis=0), distinct.shard[keep_indices]
    )
    encoded_totals = _encode_matrix(
        totals.take(keep_indices, axis=0), batches["entries"].to_numpy()
    )
    return batches.append_column("amounts", encoded_totals)


def to_shard_batches(
    keys: np.ndarray, amounts: np.ndarray, num_shards: int
) -> pa.Table:
    """Pre-aggregate a block's amounts by key into shard batches for ``merge_shard_totals``."""
    return _aggregate_by_key(keys, amounts, _first_hop_fanout(num_shards))


def count_keys(keys: np.ndarray, num_shards: int, width: int = 1) -> pa.Table:
    """Return shard batches with each key's count as the first amount and zeros for the rest."""
    one_hot = np.eye(1, width, dtype=np.uint64)
    return to_shard_batches(
        keys, np.broadcast_to(one_hot, (len(keys), width)), num_shards
    )


def merge_shard_totals(
    parcels: DataFrame, num_shards: int, least: int = 0
) -> DataFrame:
    """Sum each shard's batches by key, dropping keys whose first total is below ``least``."""

    def aggregate(grouped: GroupedData, least: int) -> DataFrame:
        def aggregate_group(group: pa.Table) -> pa.Table:
            return _aggregate_by_key(
                keys_of(group), decode_amounts(group), num_shards, least
            )

        return grouped.applyInArrow(aggregate_group, PARCELS)

    if (grid_side := _first_hop_fanout(num_shards)) < num_shards:
        grid_row = F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(grid_side))
        relay_df = parcels.withColumn(
            "relay", grid_row * grid_side + F.col("shard") % grid_side
        )
        parcels = aggregate(relay_df.groupBy("relay"), 0)
    return aggregate(parcels.groupBy("shard"), least)


def _lookup_direct(tallies: Sequence[ShardedCounts], questions: DataFrame) -> DataFrame:
    """Replace keys with their totals in lookup requests that each target a single shard."""
    widths = [table.width for table in tallies]

    def lookup_shard(requests: pa.Table, stored: pa.Table) -> pa.Table:
        entries = requests["entries"].to_numpy()
        width = widths[requests["tally"][0].as_py()] if len(requests) else 1
        totals = np.zeros((entries.sum(), width), np.uint64)
        if len(requests) and len(stored):
            indices = pd.Index(combine_hashes(keys_of(stored).T)).get_indexer(
                combine_hashes(keys_of(requests).T)
            )
            totals = (
                decode_amounts(stored).take(indices, axis=0) * (indices >= 0)[:, None]
            )
        return requests.drop_columns("keys").append_column(
            "amounts", _encode_matrix(totals, entries)
        )

    indexed_dfs = (
        table.parcels.withColumn("tally", F.lit(table_index).cast("long"))
        for table_index, table in enumerate(tallies)
    )
    stored = reduce(DataFrame.unionByName, indexed_dfs).groupBy("tally", "shard")
    return (
        questions.groupBy("tally", "shard")
        .cogroup(stored)
        .applyInArrow(lookup_shard, _LOOKUP_RESPONSE_SCHEMA)
    )


def _lookup_via_relays(
    tallies: Sequence[ShardedCounts], questions: DataFrame
) -> DataFrame:
    """Like ``_lookup_direct``, but via relays that each look up their requests as one block."""

    def extract_keys(parcels: pa.Table) -> list[tuple[int, np.ndarray]]:
        return [(parcels["tally"][0].as_py(), keys_of(parcels))]

    def build_responses(parcels: pa.Table, get_totals: TotalsLookup) -> pa.Table:
        encoded_totals = _encode_matrix(
            get_totals(*extract_keys(parcels)[0]), parcels["entries"].to_numpy()
        )
        headers = parcels.select(["shard", "entries", "tally", "asker"])
        return headers.rename_columns({"asker": "block"}).append_column(
            "amounts", encoded_totals
        )

    grid_side = max(_first_hop_fanout(table.shards) for table in tallies)
    relay_id = (F.col("tally") * grid_side + F.col("shard")) * grid_side + F.col(
        "block"
    ) % grid_side
    relay_df = questions.withColumns({"asker": F.col("block"), "block": relay_id})
    route = _LookupRoute(tallies, [table.shards for table in tallies], _lookup_direct)
    return route.exchange(
        relay_df, extract_keys, build_responses, _LOOKUP_RESPONSE_SCHEMA
    )


@dataclass(frozen=True)
class _LookupRoute:
    """Partitions keys across ``addresses[i]`` destinations for table ``i``; ``answer`` looks them up."""

    tallies: Sequence[ShardedCounts]
    addresses: Sequence[int]
    answer: Callable[[Sequence[ShardedCounts], DataFrame], DataFrame]

    def exchange(
        self,
        blocks: DataFrame,
        extract_keys: Callable[[pa.Table], Iterable[tuple[int, np.ndarray]]],
        build_result: Callable[[pa.Table, TotalsLookup], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        fanouts = self.addresses
        widths = [table.width for table in self.tallies]

        def build_requests(group_key: tuple, rows: pa.Table) -> pa.Table:
            requests = []
            for table_index, keys in extract_keys(rows):
                distinct = _DistinctKeys(keys, fanouts[table_index])
                batches = _encode_key_batches(distinct.keys, distinct.shard)
                for name, value in (
                    ("tally", table_index),
                    ("block", group_key[0].as_py()),
                ):
                    batches = batches.append_column(
                        name, [np.full(len(batches), value)]
                    )
                requests.append(batches)
            return pa.concat_tables(requests)

        def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            def get_totals(table_index: int, keys: np.ndarray) -> np.ndarray:
                if not len(keys):
                    return np.zeros((0, widths[table_index]), np.uint64)
                table_responses = responses.filter(
                    responses["tally"].to_numpy() == table_index
                ).sort_by("shard")
                return _DistinctKeys(keys, fanouts[table_index]).spread(
                    decode_amounts(table_responses)
                )

            return build_result(rows, get_totals)

        requests_df = blocks.groupBy("block").applyInArrow(
            build_requests, _LOOKUP_REQUEST_SCHEMA
        )
        responses_by_block = self.answer(self.tallies, requests_df).groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(apply_responses, schema)
        )


def lookup_totals(
    blocks: DataFrame,
    tallies: Sequence[ShardedCounts],
    extract_keys: Callable[[pa.Table], Sequence[np.ndarray]],
    build_result: Callable[[pa.Table, TotalsLookup], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Join totals to the rows of each ``block``, shuffling each distinct key once per block.

    ``extract_keys(rows)`` returns one key matrix per count table in ``tallies``.
    ``build_result(rows, get_totals)`` builds the block's output, where
    ``get_totals(table_index, keys)`` returns one row of that table's totals per key. It must be
    given the same keys that were extracted, in any order. Missing keys get totals of zero.
    """
    fanouts = [_first_hop_fanout(table.shards) for table in tallies]
    is_direct = fanouts == [table.shards for table in tallies]
    route = _LookupRoute(
        tallies, fanouts, _lookup_direct if is_direct else _lookup_via_relays
    )
    return route.exchange(
        blocks, lambda rows: enumerate(extract_keys(rows)), build_result, schema
    )
