"""Convert documents to sets of hashed word shingles and count the shingles unique to each."""

import itertools
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import (
    to_list_array,
    run_offsets,
    run_ids,
    positions_in_runs,
    run_starts,
    splitmix64_hash,
    iter_text_slices,
)

FINGERPRINT = "struct<size: long, low: long, high: long>"
_SHINGLES_PER_BUCKET = 1 << 20
# Maximum number of shuffle destinations per sender, regardless of corpus size.
_FAN_OUT = 4_096


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes in one flat array, plus the set sizes."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Hash ASCII-lowercased shingles of `width` words. A shorter text forms one shingle."""
        word_hashes, word_counts = _hash_words(texts)
        # Zero-pad each text so that a short text still fills its single shingle.
        padded = np.zeros(len(word_hashes) + (len(word_counts) + 1) * width, np.uint64)
        starts = run_offsets(word_counts + width)[:-1]
        padded[np.repeat(starts, word_counts) + positions_in_runs(word_counts)] = (
            word_hashes
        )
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            window_hashes = splitmix64_hash(
                window_hashes + padded[offset : offset + len(window_hashes)]
            )

        sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        tokens = window_hashes[
            np.repeat(starts, sizes) + positions_in_runs(sizes)
        ].view(np.int64)
        for text_tokens in np.split(tokens, run_offsets(sizes)[1:-1]):
            text_tokens.sort()
        text_indices = run_ids(sizes)
        distinct = run_starts(text_indices, tokens)
        return cls(
            tokens[distinct], np.bincount(text_indices[distinct], minlength=len(sizes))
        )

    def fingerprints(self) -> pa.StructArray:
        """Return each set's `FINGERPRINT`: its size and a 128-bit hash."""
        tokens = self.tokens.view(np.uint64)
        offsets = run_offsets(self.sizes)
        prefix_sums = (
            np.cumsum(np.pad(values, (1, 0)))
            for values in (tokens, splitmix64_hash(tokens))
        )
        low, high = (np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums)
        return pa.StructArray.from_arrays(
            [self.sizes, low, high], ["size", "low", "high"]
        )


class Hop(NamedTuple):
    """One shuffle stage in routing shingles to `buckets`. Each payload targets `span` buckets."""

    buckets: int
    span: int

    @classmethod
    def route(cls, num_buckets: int) -> list["Hop"]:
        """Plan the fewest hops that reach individual buckets within the fan-out limit."""
        num_hops = next(n for n in itertools.count(1) if _FAN_OUT**n >= num_buckets)
        fan_out = next(
            width for width in itertools.count(1) if width**num_hops >= num_buckets
        )
        return [
            cls(num_buckets, fan_out**remaining)
            for remaining in reversed(range(num_hops))
        ]

    @property
    def columns(self) -> str:
        """The payload schema. The last hop needs no routing bits, so its hashes are 32-bit."""
        hash_type = "int" if self.span == 1 else "long"
        return f"bucket long, lane long, owners array<long>, counts array<int>, marks array<{hash_type}>"

    def credit_note(
        self, sender: int, ids: np.ndarray, unique_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a count-only row (null `marks`) of provisional unique-shingle counts per owner."""
        return pa.record_batch(
            {
                "bucket": self._address(ids[:1]),
                "lane": [sender % self.span],
                "owners": to_list_array(ids, [len(ids)]),
                "counts": to_list_array(unique_counts.astype(np.int32), [len(ids)]),
                "marks": pa.nulls(1, pa.list_(pa.from_numpy_dtype(self._mark))),
            }
        )

    def parcels(
        self, sender: int, ids: np.ndarray, tokens: np.ndarray, owners: np.ndarray
    ) -> pa.RecordBatch:
        """Build one payload per destination. `marks` holds `counts` hashes per owner, followed by
        those known to be shared. `owners` indexes into `ids`, with `len(ids)` meaning shared.
        """
        no_owner = len(ids)
        sort_keys = self._address(tokens >> 32) * (no_owner + 1) + owners
        order = np.argsort(sort_keys)
        starts = run_starts(sort_keys[order])
        counts = np.diff(starts, append=len(order))
        destinations, owners = np.divmod(sort_keys[order[starts]], no_owner + 1)
        bucket_ids, row_indices = np.unique(destinations, return_inverse=True)
        has_owner = owners != no_owner
        owner_counts = np.bincount(row_indices[has_owner], minlength=len(bucket_ids))
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "lane": np.full(len(bucket_ids), sender % self.span),
                "owners": to_list_array(ids[owners[has_owner]], owner_counts),
                "counts": to_list_array(
                    counts[has_owner].astype(np.int32), owner_counts
                ),
                "marks": to_list_array(
                    tokens[order].astype(self._mark), np.bincount(row_indices, counts)
                ),
            }
        )

    def relayed(self, table: pa.Table) -> pa.Table:
        """Repack one (bucket, lane) group from the previous hop into payloads for this hop."""
        sender, (count_rows, payloads) = table["lane"][
            0
        ].as_py(), _split_counts_and_payloads(table)
        ids, inverse = np.unique(
            _flatten_column(payloads, "owners"), return_inverse=True
        )
        tokens = _flatten_column(payloads, "marks")
        owners = np.full(len(tokens), len(ids))
        owners[_has_owner_mask(payloads)] = np.repeat(
            inverse, _flatten_column(payloads, "counts")
        )
        batches = [self.parcels(sender, ids, tokens, owners)]
        if len(count_rows):
            counted_ids, inverse = np.unique(
                _flatten_column(count_rows, "owners"), return_inverse=True
            )
            unique_counts = np.bincount(inverse, _flatten_column(count_rows, "counts"))
            batches.append(self.credit_note(sender, counted_ids, unique_counts))
        return pa.Table.from_batches(batches)

    @property
    def _mark(self) -> type:
        return np.int32 if self.span == 1 else np.int64

    def _address(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.buckets // self.span


def count_unique_shingles(docs: DataFrame, width: int, shingles: int) -> DataFrame:
    """Return (`doc_id`, `private`): a lower bound on the number of shingles found in no other row.

    `shingles` is the total shingle count of `docs`. Each slice of texts counts the locally unique
    shingles per document and deduplicates its shingles before shuffling them to buckets, so common
    passages and large duplicate groups cause no skew. Each bucket then decrements the counts for
    the minority of shingles that also occur in another slice. Shingles are compared by bucket id
    and 32 hash bits, so a collision only causes both to be counted as shared.

    With very many buckets, each payload would hold just one shingle. In that case payloads are
    first routed to bucket ranges, where each `lane` (a salt) forwards about one bucket of data.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_hop, *later_hops = Hop.route(
        max(math.ceil(shingles / _SHINGLES_PER_BUCKET), num_partitions)
    )

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids = batch["doc_id"][rows].to_numpy()
                yield from build_shuffle_payloads(
                    ids, ShingleSets.of(texts, width), first_hop
                )

    def apply_hop(payloads: DataFrame, hop: Hop) -> DataFrame:
        grouped = payloads.groupBy("bucket", "lane")
        return grouped.applyInArrow(lambda table: hop.relayed(table), hop.columns)

    return (
        reduce(apply_hop, later_hops, docs.mapInArrow(emit_payloads, first_hop.columns))
        .groupBy("bucket")
        .applyInArrow(_compute_count_deltas, "doc_id long, private long")
        .groupBy("doc_id")
        .agg(F.sum("private").alias("private"))
    )


def build_shuffle_payloads(
    ids: np.ndarray, sets: ShingleSets, hop: Hop
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's provisional unique counts and deduplicated shingles for the first `hop`."""
    order = np.argsort(sets.tokens)
    starts = run_starts(sets.tokens[order])
    is_unique = np.diff(starts, append=len(order)) == 1
    owners = np.where(is_unique, run_ids(sets.sizes)[order[starts]], len(ids))
    sender = xxhash.xxh32_intdigest(ids.tobytes())
    yield hop.credit_note(
        sender, ids, np.bincount(owners[is_unique], minlength=len(ids))
    )
    yield hop.parcels(sender, ids, sets.tokens[order[starts]], owners)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    text_indices = run_ids(pc.list_value_length(word_lists).to_numpy())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()[is_nonempty]], np.bincount(
        text_indices[is_nonempty], minlength=len(texts)
    )


def _compute_count_deltas(table: pa.Table) -> pa.Table:
    count_rows, payloads = _split_counts_and_payloads(table)
    hashes = _flatten_column(payloads, "marks")
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    is_shared = np.ones(len(hashes), bool)
    is_shared[order[starts[np.diff(starts, append=len(order)) == 1]]] = False
    ids_to_decrement = np.repeat(
        _flatten_column(payloads, "owners"), _flatten_column(payloads, "counts")
    )[is_shared[_has_owner_mask(payloads)]]
    return pa.table(
        {
            "doc_id": np.append(
                _flatten_column(count_rows, "owners"), ids_to_decrement
            ),
            "private": np.append(
                _flatten_column(count_rows, "counts"),
                np.full(len(ids_to_decrement), -1),
            ),
        }
    )


def _split_counts_and_payloads(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    return table.filter(pc.field("marks").is_null()), table.drop_null()


def _has_owner_mask(payloads: pa.Table) -> np.ndarray:
    """Return a mask over the flattened `marks` that is true where a hash has an owning document."""
    hash_counts, owner_counts = (
        pc.list_value_length(payloads[name]).to_numpy() for name in ("marks", "counts")
    )
    owned_hash_counts = np.bincount(
        run_ids(owner_counts), _flatten_column(payloads, "counts"), len(hash_counts)
    )
    return positions_in_runs(hash_counts) < np.repeat(owned_hash_counts, hash_counts)


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
