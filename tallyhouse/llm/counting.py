"""Corpus-wide counts for every n-gram of every document, without shuffling one row per token.

Documents are stored as blocks of token hashes. Each block pre-aggregates its keys and sends packed count requests to
buckets partitioned by hash range. Each bucket sums the counts and responds in request order, so responses can omit
the keys. A block sends each key only once regardless of its frequency, which prevents skew across buckets.
When there are so many buckets that requests would shrink to single keys, intermediate stages partially aggregate the
requests from groups of blocks. This keeps requests large and bounds the number that any task receives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm.arrays import (
    run_start_mask,
    distinct,
    from_binary_array,
    mix64,
    to_binary_array,
)
from tallyhouse.llm.steps import ScratchSpace
from tallyhouse.llm.texts import (
    Columns,
    parse_arrow_schema,
    map_arrow_partitions,
    build_record_batch,
    slice_batches,
    split_words,
)
from tallyhouse.plans.sizing import get_core_count, spread

BLOCK_BYTES = 2 << 20
BUCKET_KEYS = 1 << 20
FAN_OUT = 1 << 15

# Each count takes one byte in ``small``. This sentinel means the count is the next int64 in ``large`` instead.
_ESCAPE = 255
_ANSWER = "bucket BIGINT, block BIGINT, marked BOOLEAN, small BINARY, large BINARY"
_QUESTION = f"{_ANSWER}, keys BINARY"


class TokenBlock(NamedTuple):
    """A batch of documents with their metadata columns, token hashes and per-document token offsets.

    Documents are numbered consecutively from ``first_row``, and these row IDs are unique across the corpus.
    """

    first_row: int
    marked: bool
    rows: pa.StructArray
    words: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def read(table: pa.Table | pa.RecordBatch, row: int = 0) -> TokenBlock:
        """Decode one row produced by :func:`build_token_blocks`."""
        vocabulary = np.frombuffer(table["vocabulary"][row].as_buffer(), np.uint64)
        byte_planes = np.frombuffer(table["codes"][row].as_buffer(), np.uint8).reshape(
            4, -1
        )
        token_hashes = vocabulary[byte_planes.T.ravel().view(np.int32)]
        rows = table["rows"][row].values
        offsets = table["offsets"][row].values.to_numpy()
        return TokenBlock(
            table["block"][row].as_py(),
            table["marked"][row].as_py(),
            rows,
            token_hashes,
            offsets,
        )


def build_token_blocks(
    docs_df: DataFrame, marked: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Pack documents into blocks of ASCII-lowercased token hashes, keeping every column except ``text``.

    Documents matching ``marked`` go into separate blocks so they can be processed on their own. Materialize the
    result before reusing it, because the assignment of documents to blocks may differ between scans.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_row = TaskContext.get().partitionId() << 33
        split_batches = (
            batch.filter(pc.equal(batch["marked"], is_marked))
            for batch in batches
            for is_marked in (False, True)
        )
        for rows, texts in slice_batches(split_batches, block_bytes):
            tokens = split_words([text.lower() for text in texts])
            encoded = pc.dictionary_encode(pa.array(tokens.hashes))
            # Split the dictionary codes into byte planes, because their high bytes compress well when contiguous.
            byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
            yield [
                [first_row],
                rows["marked"][:1],
                [len(tokens.hashes) + len(rows)],
                pa.ListArray.from_arrays(
                    [0, len(rows)],
                    rows.drop_columns(["text", "marked"]).to_struct_array(),
                ),
                [tokens.offsets],
                [encoded.dictionary.to_numpy().tobytes()],
                [byte_planes.tobytes()],
            ]
            first_row += len(rows)

    schema = f"""block BIGINT, marked BOOLEAN, n_tokens BIGINT, rows ARRAY<{docs_df.drop("text").schema.simpleString()}>,
        offsets ARRAY<BIGINT>, vocabulary BINARY, codes BINARY"""
    return map_arrow_partitions(
        spread(docs_df).withColumn("marked", lit(False) if marked is None else marked),
        encode_blocks,
        schema,
    )


def map_blocks(
    blocks_df: DataFrame, func: Callable[[TokenBlock], Columns], columns: str
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows with the schema ``columns``."""
    return map_arrow_partitions(
        blocks_df,
        lambda batches: (
            func(TokenBlock.read(batch, row))
            for batch in batches
            for row in range(len(batch))
        ),
        columns,
    )


class KeyCounts:
    """Corpus-wide key counts over the materialized output of :func:`build_token_blocks`.

    ``key_func(block)`` returns uniformly distributed 64-bit keys (one per occurrence, about ``keys_per_token`` per
    token) and a boolean matrix that selects the occurrences included in each count type. The keys are split
    into ``passes`` ranges and shuffled sequentially, which reduces shuffle disk usage by that factor.
    Each block or intermediate bucket writes to at most about ``fan_out`` buckets.
    """

    def __init__(
        self,
        blocks_df: DataFrame,
        key_func: Callable[[TokenBlock], tuple[np.ndarray, np.ndarray]],
        scratch: ScratchSpace,
        *,
        keys_per_token: int,
        passes: int,
        fan_out: int = FAN_OUT,
    ) -> None:
        n_keys = keys_per_token * (blocks_df.agg(F.sum("n_tokens")).first()[0] or 0)
        stages = _plan_hops(
            max(
                passes * get_core_count(blocks_df.sparkSession),
                math.ceil(n_keys / BUCKET_KEYS),
            ),
            fan_out,
        )
        n_ranges = passes * len(stages)
        key_ranges = pairwise((i << 64) // n_ranges for i in range(n_ranges + 1))
        request_dfs = (
            _build_count_requests(blocks_df, key_func, stages[0], start, stop - 1)
            for start, stop in key_ranges
        )
        response_dfs = (
            scratch.store(_resolve_count_requests(df, stages[1:])) for df in request_dfs
        )
        numbered_dfs = (
            df.withColumn("pass_number", lit(i)) for i, df in enumerate(response_dfs)
        )
        self._blocks = blocks_df
        self._answers = reduce(DataFrame.union, numbered_dfs)

    def map_blocks(
        self,
        func: Callable[[TokenBlock, np.ndarray], Columns],
        columns: str,
        *,
        only_marked: bool = False,
    ) -> DataFrame:
        """Apply ``func(block, counts)`` to each block; ``counts`` holds each distinct key's counts, in key order."""
        schema = parse_arrow_schema(columns)

        def process_block(rows: pa.Table) -> pa.Table:
            # A bucket that spans several passes responds once per pass, so both columns are needed to restore key order.
            # The block row is null in both, so it sorts after its responses.
            rows = rows.sort_by([("pass_number", "ascending"), ("bucket", "ascending")])
            return pa.table(
                build_record_batch(
                    func(
                        TokenBlock.read(rows, len(rows) - 1), _unpack_counts(rows[:-1])
                    ),
                    schema,
                )
            )

        combined_df = self._blocks.unionByName(self._answers, allowMissingColumns=True)
        selected_df = combined_df.filter("marked") if only_marked else combined_df
        # Blocks are few and large, so range partitioning balances them better than hash partitioning.
        return (
            selected_df.repartitionByRange("block")
            .groupBy("block")
            .applyInArrow(process_block, columns)
        )


class _ShuffleStage(NamedTuple):
    """A shuffle with one bucket per combination of key range (``n_ranges``) and sender group (``n_districts``)."""

    n_ranges: int
    n_districts: int

    def questions(
        self, sender_id: int, marked: bool, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Build a sender's per-bucket count requests from its sorted distinct keys and one row of counts per key."""
        range_ids = (keys // ((1 << 64) // self.n_ranges + 1)).view(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(range_ids)), len(keys))
        sender_group = mix64(np.array([sender_id], np.uint64)).item() % self.n_districts
        buckets = range_ids[offsets[:-1]] * self.n_districts + sender_group
        sender_ids = np.full(len(buckets), sender_id)
        marked_flags = np.full(len(buckets), marked)
        return [
            buckets,
            sender_ids,
            marked_flags,
            *_pack_counts(counts, offsets),
            to_binary_array(keys, offsets),
        ]


def _plan_hops(n_buckets: int, fan_out: int) -> list[_ShuffleStage]:
    """Plan shuffle stages with progressively more key ranges and fewer sender groups; the last yields global counts."""
    n_stages = math.ceil(math.log(n_buckets, fan_out))
    range_counts = (
        math.ceil(n_buckets ** (stage / n_stages)) for stage in range(1, n_stages + 1)
    )
    return [
        _ShuffleStage(n_ranges, math.ceil(n_buckets / n_ranges))
        for n_ranges in range_counts
    ]


def _build_count_requests(
    blocks_df: DataFrame,
    key_func: Callable,
    stage: _ShuffleStage,
    lowest: int,
    highest: int,
) -> DataFrame:
    def build_requests(block: TokenBlock) -> Columns:
        keys, count_masks = key_func(block)
        selected = np.flatnonzero((keys >= lowest) & (keys <= highest))
        first_indices, inverse = distinct(keys[selected])
        counts = np.column_stack(
            [
                np.bincount(inverse[mask[selected]], minlength=len(first_indices))
                for mask in count_masks
            ]
        )
        return stage.questions(
            block.first_row, block.marked, keys[selected[first_indices]], counts
        )

    return map_blocks(blocks_df, build_requests, _QUESTION)


def _resolve_count_requests(
    requests_df: DataFrame, remaining_stages: list[_ShuffleStage]
) -> DataFrame:
    """Respond to each bucket's requests with global counts, aggregating through any ``remaining_stages`` first."""
    request_schema = parse_arrow_schema(_QUESTION)
    response_schema = parse_arrow_schema(_ANSWER)

    def sum_by_key(requests: pa.Table, inverse: np.ndarray) -> np.ndarray:
        counts_by_type = _unpack_counts(requests).reshape(len(inverse), -1).T
        return np.column_stack(
            [np.bincount(inverse, weights) for weights in counts_by_type]
        ).astype(np.int64)

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, _ = from_binary_array(requests["keys"], np.uint64)
        first_indices, inverse = distinct(keys)
        next_requests = remaining_stages[0].questions(
            requests["bucket"][0].as_py(),
            False,
            keys[first_indices],
            sum_by_key(requests, inverse),
        )
        return pa.table(build_record_batch(next_requests, request_schema))

    def build_responses(
        requests: pa.Table, next_responses: pa.Table | None
    ) -> pa.Table:
        keys, offsets = from_binary_array(requests["keys"], np.uint64)
        first_indices, inverse = distinct(keys)
        totals = (
            sum_by_key(requests, inverse)
            if next_responses is None
            else _unpack_counts(next_responses.sort_by("bucket"))
        )
        counts = totals.reshape(len(first_indices), -1).take(inverse, axis=0)
        return pa.table(
            [
                *requests.select(["bucket", "block", "marked"]),
                *_pack_counts(counts, offsets),
            ],
            schema=response_schema,
        )

    by_bucket = requests_df.groupBy("bucket")
    if not remaining_stages:
        return by_bucket.applyInArrow(
            lambda requests: build_responses(requests, None), _ANSWER
        )
    next_responses_df = _resolve_count_requests(
        by_bucket.applyInArrow(forward_requests, _QUESTION), remaining_stages[1:]
    )
    return by_bucket.cogroup(next_responses_df.groupBy("block")).applyInArrow(
        build_responses, _ANSWER
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    flat_counts = counts.ravel()
    offsets = offsets * counts.shape[1]
    large_indices = np.flatnonzero(flat_counts >= _ESCAPE)
    small_counts = np.minimum(flat_counts, _ESCAPE).astype(np.uint8)
    return to_binary_array(small_counts, offsets), to_binary_array(
        flat_counts[large_indices], np.searchsorted(large_indices, offsets)
    )


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = from_binary_array(messages["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _ESCAPE] = from_binary_array(messages["large"], np.int64)[0]
    return counts
