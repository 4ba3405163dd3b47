"""Tokenize documents and pack them into fixed-length sequences."""

import base64
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import iter_text_slices
from reelhouse.llm.expressions import text_or_empty

# Documents are hashed into buckets (lanes) of about this many text bytes, up to MAX_LANES buckets.
LANE_BYTES = 1 << 20
MAX_LANES = 1 << 18

# The standard pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Tokenization time is quadratic in word length, and an extremely long word crashes the tokenizer.
MAX_WORD_CHARS = 1 << 15
_ENDLESS_WORD = "|".join(
    f"(?<!{char_class}){char_class}{{{MAX_WORD_CHARS},}}+"
    for char_class in (r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]", r"\s")
)
_SEQUENCE = pa.struct(
    {
        "lane": pa.int64(),
        "place": pa.int64(),
        "n_tokens": pa.int64(),
        "tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary from a rank file, with end-of-text and padding ids appended."""

    ranks: bytes

    @classmethod
    def read(cls, rank_file: str) -> "Vocabulary":
        """Load the rank file on the driver; executors do not need a copy of it."""
        return cls(Path(rank_file).read_bytes())

    @property
    def end_id(self) -> int:
        return len(self.ranks.splitlines())

    @property
    def padding_id(self) -> int:
        return self.end_id + 1

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype that holds every token id."""
        return "<u2" if self.padding_id < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.ranks.splitlines())
        return tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in lines
            },
            special_tokens={"<|endoftext|>": self.end_id},
        )

    def tokenize(self, text: Column) -> Column:
        """Encode each text as binary token ids, followed by the end-of-text id.

        Special tokens in the input are treated as ordinary text. The ids match the tokenizer's for
        texts of any length, except that a run of more than `MAX_WORD_CHARS` letters, digits,
        symbols or whitespace is encoded in chunks of that length, which still decode losslessly.
        """

        @F.arrow_udf("binary")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoding().encode_to_numpy
            dtype = self.dtype
            end_token = np.array([self.end_id], dtype)

            def encode_text(text: str) -> bytes:
                parts = [
                    encode(part, disallowed_special=()) for part in _split_text(text)
                ]
                return np.concatenate([*parts, end_token]).astype(dtype).tobytes()

            for batch in batches:
                for _, texts in iter_text_slices(batch):
                    yield pa.array(map(encode_text, texts.to_pylist()), pa.binary())

        return tokenize(text)


def pack(docs: DataFrame, vocabulary: Vocabulary, seq_len: int) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and pack them into sequences of `seq_len` token ids.

    Returns `lane` (hash bucket), `place` (0-based index in the lane), `n_tokens` and `tokens`.

    Each lane's documents are concatenated in id order and may span sequences, so nothing is
    truncated and only a lane's last sequence is padded. The result does not depend on partitioning.
    Null and empty texts are dropped, duplicate rows and rows with a null id are kept, and other
    columns are ignored. A long text fills as many sequences as it needs and is encoded as described
    in `Vocabulary.tokenize`.
    """
    docs = docs.select("doc_id", "text").where(text_or_empty() != "")
    text_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_lanes = min(max(math.ceil(text_bytes / LANE_BYTES), 1), MAX_LANES)
    padding = np.array(vocabulary.padding_id, vocabulary.dtype).tobytes()

    def iter_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int, bytes]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["lane"].to_pylist(), batch["tokens"])
        )
        for lane, lane_rows in groupby(rows, key=lambda row: row[0]):
            stream = (tokens.as_py() for _, tokens in lane_rows)
            for index, ids in enumerate(_rechunk_bytes(stream, seq_len * len(padding))):
                num_tokens = len(ids) // len(padding)
                yield lane, index, num_tokens, ids + padding * (seq_len - num_tokens)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences in batched(iter_sequences(batches), 512):
            yield pa.RecordBatch.from_struct_array(pa.array(sequences, _SEQUENCE))

    lane = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_lanes)).alias("lane")
    return (
        docs.select(lane, "doc_id", vocabulary.tokenize(F.col("text")).alias("tokens"))
        .repartition("lane")
        .sortWithinPartitions("lane", "doc_id", "tokens")
        .mapInArrow(
            pack_partition, "lane long, place long, n_tokens long, tokens binary"
        )
    )


def _split_text(text: str) -> Iterator[str]:
    """Yield the text in chunks, splitting only inside words longer than `MAX_WORD_CHARS`."""
    start = 0
    for word in (
        regex.finditer(_ENDLESS_WORD, text) if len(text) > MAX_WORD_CHARS else ()
    ):
        for end in range(word.start() + MAX_WORD_CHARS, word.end(), MAX_WORD_CHARS):
            yield text[start:end]
            start = end
    yield text[start:]


def _rechunk_bytes(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Rechunk a byte stream into chunks of `size` bytes; only the last may be shorter."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        aligned_end = len(buffer) - len(buffer) % size
        yield from (
            buffer[start : start + size] for start in range(0, aligned_end, size)
        )
        buffer = buffer[aligned_end:]
    if buffer:
        yield buffer
