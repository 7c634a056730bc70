"""Compute each document's set of word shingles, keeping only those that also occur in other documents.

Most shingles are unique to one document, so they add to its set size but not to any intersection. To identify them,
documents are hash-partitioned into blocks. Each block counts its shingles and sends the counts as packed arrays, via
``route_messages``, to the buckets that sum them; a bucket returns only totals greater than one.
Even a shingle that occurs in a third of the corpus therefore costs just one entry per block.

Within a bucket, shingles are counted by 32-bit fingerprint. A collision can only inflate a count, which adds a little
downstream work but does not affect results.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from reelsift.llm.batches import (
    make_record_batch_builder,
    to_large_binary_array,
    lengths_to_bounds,
    row_sums,
    get_utf8_buffer,
    iter_text_slices,
)
from reelsift.llm.relay import dealt, opened, route_messages
from reelsift.llm.words import hash_ngrams, split_on_spaces
from reelsift.operators.arrays import to_values
from reelsift.session import estimate_num_partitions

BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64

_COUNTS_SCHEMA = "block int, bucket int, fingerprints binary, counts binary"
_SETS_SCHEMA = "doc_id bigint, size bigint, shared binary, twin_key binary, anchor bigint, lowest_count bigint, rarest bigint"


def compute_shingle_sets(
    texts: pa.LargeStringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their bounds.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = split_on_spaces(texts)
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_bounds = lengths_to_bounds(lengths + padding)
    padded = np.insert(
        words.hashes("ascii_lower"), np.repeat(words.bounds[1:], padding), 0
    )
    shingles, positions = hash_ngrams(padded, word_bounds, width)
    shingles = shingles.view(np.int64)
    bounds = np.searchsorted(positions, word_bounds)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_bounds(is_first[:-1])[bounds]


def _pack_count_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits of a key and its fingerprint into the low 32 bits."""
    return (
        shingles >> 32 & 0xFFFFFFFF
    ) * num_buckets >> 32 << 32 | shingles & 0xFFFFFFFF


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = get_utf8_buffer(column.cast(pa.large_binary()).combine_chunks())
    return data.view(np.uint32), bounds // 4


def _count_block_shingles(docs: pa.Table, width: int, num_buckets: int) -> list:
    keys = [
        _pack_count_keys(compute_shingle_sets(texts, width)[0], num_buckets)
        for _, texts in iter_text_slices(docs["text"])
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bucket_starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    bounds = np.append(bucket_starts, len(keys))
    packed = (
        to_large_binary_array(values.astype(np.uint32), bounds)
        for values in (keys, counts)
    )
    return [
        np.full(len(bucket_starts), docs["block"][0].as_py()),
        keys[bucket_starts] >> 32,
        *packed,
    ]


def _sum_bucket_counts(entries: pa.Table) -> list:
    (fingerprints, bounds), (counts, _) = _unpack_uint32(
        entries["fingerprints"]
    ), _unpack_uint32(entries["counts"])
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << 32 | np.arange(len(counts), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    group_starts = np.flatnonzero(
        np.diff((sorted_keys >> 32).view(np.int64), prepend=-1)
    )
    sums = np.add.reduceat(counts[order], group_starts, dtype=np.int64).clip(
        max=np.iinfo(np.uint32).max
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(group_starts, append=len(counts)))
    shared = np.flatnonzero(totals > 1)
    packed = (
        to_large_binary_array(values[shared], np.searchsorted(shared, bounds))
        for values in (fingerprints, totals)
    )
    return [to_values(entries["block"]), to_values(entries["bucket"]), *packed]


def _summarize_shingle_set(
    shingles: np.ndarray, counts: np.ndarray, min_overlap: int
) -> tuple:
    order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
    shared = shingles[order]
    min_count = counts[order[0]]
    dedup_key = xxhash.xxh3_128_digest(shared, seed=len(shingles))
    return (
        shared.tobytes(),
        dedup_key,
        shared[-min_overlap:].min(),
        int(min_count),
        np.count_nonzero(counts == min_count),
    )


def _summarize_block_sets(
    docs: pa.Table, totals: pa.Table, width: int, num_buckets: int, threshold: Fraction
) -> Iterator[list]:
    totals = totals.sort_by("bucket")
    fingerprints, bounds = _unpack_uint32(totals["fingerprints"])
    shared_keys = (
        np.repeat(to_values(totals["bucket"]).astype(np.int64), np.diff(bounds)) << 32
        | fingerprints
    )
    shared_keys = np.append(shared_keys, num_buckets << 32)
    shared_counts = np.append(_unpack_uint32(totals["counts"])[0], 1)
    doc_ids = to_values(docs["doc_id"])
    for rows, texts in iter_text_slices(docs["text"]):
        shingles, bounds = compute_shingle_sets(texts, width)
        keys = _pack_count_keys(shingles, num_buckets)
        positions = np.searchsorted(shared_keys, keys)
        counts = np.where(shared_keys[positions] == keys, shared_counts[positions], 1)
        sizes = np.diff(bounds)
        min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
        summaries = [(None,) * 5] * len(sizes)
        for doc in np.flatnonzero(
            (sizes > 0) & (row_sums(counts > 1, bounds) >= min_overlaps)
        ):
            doc_slice = slice(bounds[doc], bounds[doc + 1])
            summaries[doc] = _summarize_shingle_set(
                shingles[doc_slice], counts[doc_slice], min_overlaps[doc]
            )
        yield [doc_ids[rows], sizes, *map(list, zip(*summaries))]


def find_shared_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per document with the ``size`` of its shingle set.

    The remaining columns are null unless enough of the set is shared to meet ``threshold``:

    - ``shared``: the hashes of its shared shingles, sorted by document frequency, then by value;
    - ``twin_key``: a deduplication key, equal for sets with the same size and shared shingles, which are equally
      similar to every other set;
    - ``anchor``: a MinHash of its most frequent shingles, which tends to match between highly similar sets;
    - ``lowest_count`` and ``rarest``: the first ``rarest`` shared shingles each occur in ``lowest_count`` documents.
    """
    (total_bytes,) = docs.selectExpr(
        f"coalesce(sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L), 0)"
    ).first()
    num_blocks = estimate_num_partitions(
        docs.sparkSession, total_bytes, BLOCK_BYTES, BLOCK_BYTES // 32
    )
    build_counts_batch = make_record_batch_builder(_COUNTS_SCHEMA)
    build_sets_batch = make_record_batch_builder(_SETS_SCHEMA)

    def count_block(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_counts_batch(_count_block_shingles(block, width, num_blocks))]
        )

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_counts_batch(_sum_bucket_counts(opened(bucket)))]
        )

    def summarize_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            map(
                build_sets_batch,
                _summarize_block_sets(
                    block, opened(totals), width, num_blocks, threshold
                ),
            )
        )

    blocks = dealt(
        docs.selectExpr(
            "doc_id", "text", f"int(pmod(xxhash64(doc_id), {num_blocks})) AS block"
        ),
        "block",
        num_blocks,
    )
    buckets = route_messages(
        blocks, count_block, _COUNTS_SCHEMA, "block", "bucket", num_blocks
    )
    return blocks.cogroup(
        route_messages(
            buckets, sum_bucket, _COUNTS_SCHEMA, "bucket", "block", num_blocks
        )
    ).applyInArrow(summarize_block, _SETS_SCHEMA)
