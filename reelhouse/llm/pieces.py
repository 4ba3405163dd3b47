"""SentencePiece encoding through a lookup table of distinct chunks, and decoding.

SentencePiece represents a space with the marker ▁. If no piece has a marker after another
character, no piece crosses a word boundary, and a text's token ids are the concatenated ids of its
*chunks*: each word with its leading markers. Each chunk is therefore encoded once, and its ids are
joined back to every occurrence.

1. Each task splits each *block* of its texts into chunks and dictionary-encodes them per block.
2. The blocks' distinct chunks are shuffled, and each distinct chunk in the corpus is encoded once.
   Chunks are deduplicated within each block, so common words do not become hot keys.
3. The token ids are shuffled back to their blocks and expanded using the dictionary indices.

The lookup table has no size limit and stays on the executors. Step 2 runs in sequential *waves*,
each covering one hash bucket of chunks, so that only one wave's shuffle files exist at a time.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelhouse.llm.batches import (
    to_list_array,
    run_offsets,
    configure_arrow_batch_size,
    iter_text_slices,
    utf8_bytes,
)
from reelhouse.session import eager_shuffle_cleanup
from reelhouse.sources.storage import Scratch

WORD_START_MARKER = "▁"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Each block has one part per wave, numbered from 0. Its chunk-to-wave mapping sorts before these
# parts, and its row slices sort after them.
_WAVE_LIST, _SLICE = -1, 256
_PART_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "part": pa.int32(),
        "packed": pa.binary(),
        "chunks": pa.list_(pa.utf8()),
    }
)
_PACKED_PART_SCHEMA = "block long, part int, packed binary"
_PART_SCHEMA = f"{_PACKED_PART_SCHEMA}, chunks array<string>"


class _Codec:
    """A task-local wrapper around a SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts; return the chunks and `len(texts) + 1` offsets into them."""
        normalized = pa.array(
            [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        data, offsets = utf8_bytes(normalized)
        marker = WORD_START_MARKER.encode()
        markers = np.flatnonzero(data == marker[0])
        markers = markers[
            (data[markers + 1] == marker[1]) & (data[markers + 2] == marker[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + len(marker)] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(boundaries, offsets)

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as token ids. SentencePiece prepends a marker to non-empty input."""
        encoded = self._model.encode(
            pc.utf8_slice_codeunits(chunks, 1).to_pylist(), num_threads=1
        )
        marker_ids = [self._model.piece_to_id(WORD_START_MARKER)]
        return pa.array([ids or marker_ids for ids in encoded], _TOKEN_IDS_TYPE)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        arrays = token_ids.to_numpy(zero_copy_only=False)
        texts = [
            self._model.decode(ids) if ids is not None and len(ids) else ""
            for ids in arrays
        ]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame,
    model_file: str,
    *,
    round_trip: bool = False,
    block_bytes: int = 32 << 20,
    waves: int = 4,
) -> DataFrame:
    """Replace the `text` column of `docs` with its token `ids`, without BOS or EOS tokens.

    With `round_trip`, also add the text `decoded` from the ids. The ids match SentencePiece's
    exactly, regardless of `block_bytes` and `waves`. `model_file` is read on the driver.

    Null and empty texts produce no ids, and long texts are never truncated. All rows are kept,
    including duplicates, and empty input gives empty output. Existing `ids` and `decoded` columns
    are dropped; all other columns are preserved.
    """
    if not 0 < waves <= _SLICE:
        raise ValueError(f"There must be from 1 to {_SLICE} waves")
    spark = docs.sparkSession
    model = Path(model_file).read_bytes()
    _require_separable_words(SentencePieceProcessor(model_proto=model))
    configure_arrow_batch_size(spark)
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    rows = docs.drop("ids", "decoded").select(row, "text")

    chunk_scratch = Scratch(spark, "chunks")
    token_scratch = Scratch(spark, "pieces")
    metrics = Observation()
    parts = rows.mapInArrow(
        partial(_pretokenize_blocks, model, block_bytes, waves), _PART_SCHEMA
    )
    observed = parts.observe(
        metrics, F.count_if(F.col("part") == _WAVE_LIST).alias("blocks")
    )
    observed.write.parquet(
        chunk_scratch.path, "append", partitionBy="part", compression="zstd"
    )
    parts = spark.read.schema(parts.schema).parquet(chunk_scratch.path)
    encoded_waves = []
    with eager_shuffle_cleanup(spark):
        for wave in range(waves):
            encoded_waves.append(
                token_scratch.keep(
                    _encode_requested_chunks(parts.where(F.col("part") == wave), model)
                )
            )
            chunk_scratch.discard(f"part={wave}")

    index_parts = parts.where(F.col("part").isin(_WAVE_LIST, _SLICE)).drop("chunks")
    output_columns = [
        F.array(F.lit(None).cast("int")).alias("ids"),
        F.col("text").alias("decoded"),
    ]
    schema = rows.select("row", *output_columns[: 1 + round_trip]).schema
    return (
        reduce(DataFrame.unionByName, encoded_waves, index_parts)
        .repartitionByRange(max(metrics.get["blocks"], 1), "block")
        .sortWithinPartitions("block", "part")
        .mapInArrow(partial(_reassemble_blocks, model, schema.names), schema)
        .select("row.*", *schema.names[1:])
        .drop("text")
    )


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """Decode arrays of token ids to text, skipping null ids and treating null arrays as empty."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Codec(model).decode, batches)

    return decode(F.array_compact(ids))


def _pretokenize_blocks(
    model: bytes, block_bytes: int, waves: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `_PART_ARROW_SCHEMA` rows for a task's blocks, deduplicating texts in each slice."""
    codec = _Codec(model)

    def iter_slices() -> Iterator[tuple]:
        first_block = TaskContext.get().partitionId() << 32
        bytes_read = 0
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                rows = batch["row"][row_slice]
                distinct = texts.dictionary_encode()
                block = first_block + bytes_read // block_bytes
                yield block, rows, distinct.indices, *codec.cut(distinct.dictionary)
                bytes_read += rows.nbytes + texts.nbytes

    for block, block_slices in groupby(iter_slices(), itemgetter(0)):
        _, rows, text_indices, chunks, text_offsets = zip(*block_slices)
        dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        chunk_indices = np.split(
            dict_encoded.indices.to_numpy(), run_offsets([*map(len, chunks)])[1:-1]
        )
        hashes = map(
            xxhash.xxh3_64_intdigest,
            dict_encoded.dictionary.cast(pa.binary()).to_numpy(False),
        )
        chunk_waves = (np.fromiter(hashes, np.uint64) % waves).astype(np.uint8)

        packed, num_seen = [(_WAVE_LIST, _serialize_arrays(chunk_waves))], 0
        for *arrays, indices in zip(rows, text_indices, text_offsets, chunk_indices):
            packed.append(
                (
                    _SLICE,
                    _serialize_arrays(
                        *arrays, [num_seen], *_encode_variable_width(indices, num_seen)
                    ),
                )
            )
            num_seen = max(num_seen, int(indices.max(initial=-1)) + 1)
        records = [
            {"block": block, "part": part, "packed": data} for part, data in packed
        ]
        yield pa.RecordBatch.from_pylist(records, _PART_ARROW_SCHEMA)
        for wave in range(waves):
            requested = dict_encoded.dictionary.filter(chunk_waves == wave)
            columns = (
                [block],
                [wave],
                [None],
                to_list_array(requested, [len(requested)]),
            )
            yield pa.record_batch(list(columns), schema=_PART_ARROW_SCHEMA)


def _encode_requested_chunks(wave_parts: DataFrame, model: bytes) -> DataFrame:
    """Encode one wave's chunks, returning one row per block with its token ids in `packed`."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model)
        last_chunk = pa.array([], pa.string())
        last_ids = pa.array([], _TOKEN_IDS_TYPE)
        for batch in batches:
            # Chunks are sorted, so only the last chunk of a batch can recur in the next batch.
            dict_encoded = pa.concat_arrays(
                [last_chunk, batch["chunk"]]
            ).dictionary_encode()
            lookup = pa.concat_arrays(
                [last_ids, codec.segment(dict_encoded.dictionary[len(last_ids) :])]
            )
            ids = lookup.take(dict_encoded.indices[len(last_ids) :])
            yield batch.drop_columns("chunk").append_column("ids", ids)
            last_chunk = dict_encoded.dictionary[-1:]
            last_ids = lookup[-1:]

    def serialize_block(encoded: pa.Table) -> pa.Table:
        ids = encoded.sort_by("place")["ids"].combine_chunks()
        flat_ids = ids.flatten().to_numpy()
        lengths = pc.list_value_length(ids).to_numpy()
        packed = _serialize_arrays(
            *(
                array.astype(np.min_scalar_type(array.max()))
                for array in (flat_ids, lengths)
            )
        )
        return encoded.select(["block", "part"])[:1].append_column("packed", [[packed]])

    return (
        wave_parts.select(
            "block", "part", F.posexplode("chunks").alias("place", "chunk")
        )
        .repartition("chunk")
        .sortWithinPartitions(F.xxhash64("chunk"), "chunk")
        .mapInArrow(encode_partition, "block long, part int, place int, ids array<int>")
        .groupBy("block")
        .applyInArrow(serialize_block, _PACKED_PART_SCHEMA)
    )


def _reassemble_blocks(
    model: bytes, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebuild rows with their token ids. Input must be complete blocks with parts in order."""
    codec = _Codec(model)
    parts = (
        row
        for batch in batches
        for row in zip(batch["part"].to_pylist(), batch["packed"])
    )
    for part, packed in parts:
        arrays = _deserialize_arrays(packed.as_buffer())
        if part == _WAVE_LIST:
            encoded_waves = [pa.array([], _TOKEN_IDS_TYPE)]
            lookup = None
            inverse_order = np.argsort(np.argsort(arrays[0].to_numpy(), kind="stable"))
        elif part != _SLICE:
            encoded_waves.append(
                to_list_array(arrays[0].cast(pa.int32()), arrays[1].to_numpy())
            )
        else:
            lookup = (
                pa.concat_arrays(encoded_waves).take(inverse_order)
                if lookup is None
                else lookup
            )
            rows, text_indices, text_offsets, num_seen, *encoded_indices = arrays
            chunk_tokens = lookup.take(
                _decode_variable_width(
                    [array.to_numpy() for array in encoded_indices], num_seen[0].as_py()
                )
            )
            token_offsets = run_offsets(pc.list_value_length(chunk_tokens).to_numpy())
            ids = to_list_array(
                chunk_tokens.flatten(), np.diff(token_offsets[text_offsets.to_numpy()])
            )
            outputs = [ids, codec.decode(ids)] if "decoded" in names else [ids]
            yield pa.record_batch(
                [rows, *(column.take(text_indices) for column in outputs)], names
            )


def _encode_variable_width(indices: np.ndarray, num_seen: int) -> Iterator[np.ndarray]:
    """Encode chunk indices as uint8, uint16 and uint32 arrays.

    Each dtype's maximum is an escape value meaning that the index is in the next array. Chunks are
    indexed by first occurrence, so common ones mostly have small indices. `num_seen` distinct
    chunks occurred earlier. The index of a first occurrence is implicit, so it is written as 0.
    """
    is_new = indices > np.maximum.accumulate(np.append(num_seen - 1, indices))[:-1]
    remaining = np.where(is_new, 0, indices.astype(np.int64) + 1)
    for int_info in map(np.iinfo, (np.uint8, np.uint16, np.uint32)):
        yield np.minimum(remaining, int_info.max).astype(int_info.dtype)
        remaining = remaining[remaining >= int_info.max]


def _decode_variable_width(
    encoded_indices: list[np.ndarray], num_seen: int
) -> np.ndarray:
    """Decode the chunk indices written by `_encode_variable_width`."""
    values = np.arange(0)
    for array in reversed(encoded_indices):
        overflow, values = values, array.astype(np.int64)
        values[array == np.iinfo(array.dtype).max] = overflow
    return np.where(values == 0, num_seen + np.cumsum(values == 0), values) - 1


def _serialize_arrays(*arrays) -> bytes:
    """Serialize arrays as compressed Arrow IPC, which is far smaller to shuffle than Spark arrays."""
    columns = [to_list_array(array, [len(array)]) for array in arrays]
    batch = pa.record_batch(columns, [*map(str, range(len(arrays)))])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(packed: pa.Buffer) -> list[pa.Array]:
    return [
        column.flatten()
        for column in pa.ipc.open_stream(packed).read_next_batch().columns
    ]


def _require_separable_words(model: SentencePieceProcessor) -> None:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any(WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in pieces):
        raise ValueError(
            "This model has pieces that span words, so words cannot be encoded apart"
        )
    if model.normalize("a b") != f"{WORD_START_MARKER}a{WORD_START_MARKER}b":
        raise ValueError(
            "This model does not start every word, the first included, with a marker"
        )
