"""Queries that run each operator on the full corpus tables and return one summary row per item."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    embedding_dedup,
    jaccard,
    licenses,
    mixing,
    pieces,
    quality_net,
    quality_rules,
    sharding,
    toxicity,
    training_order,
)
from reelhouse.llm.corpus import read_documents, read_table
from reelhouse.llm.expressions import text_or_empty
from reelhouse.llm.flow import Source
from reelhouse.llm.packing import Vocabulary
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import Scratch, materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
# Classification threshold: scores at or above this value predict label 1.
DECISION_SCORE = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a file in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def graded_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 5, 2, 1 to `sources` in order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def toxicity_holdout() -> Column:
    """Return a predicate for the third of the documents held out for toxicity evaluation."""
    return _fold_id(3) == 1


def quality_holdout() -> Column:
    """Return a predicate for the quarter of the documents held out for quality evaluation."""
    return _fold_id(4) == 2


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled token shards and read back one row per sequence."""
    vocabulary = Vocabulary.read(tokenizer_file(BYTE_PAIR_RANKS))
    output_path = Scratch(spark, "shards").path
    shards = training_order.write_shards(
        read_documents(spark, folder), output_path, vocabulary
    )
    return shards.read(spark, with_ids=False)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count, component and keep flag at cosine similarity >= 0.95."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return licenses.scan(read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, excluding the holdout from training."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity_holdout()))
    return _score_held_out(docs, toxicity_holdout(), model.score())


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return pieces.encode(docs, tokenizer_file(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture, including repeats."""
    docs = read_documents(spark, folder)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    mixture = mixing.plan(doc_sizes, graded_weights, size=F.col("size"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return lookup_join(
        mixture.with_copies(doc_sizes), F.broadcast(mixture.sources), ["source"]
    ).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it passes its language's quality rules."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.screen_documents(docs, labels)
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "broken_rules")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of high quality, excluding the holdout from training."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    model = quality_net.fit(docs, labels.where(~quality_holdout()))
    return _score_held_out(docs, quality_holdout(), model.score())


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component at Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard.near_duplicates(read_documents(spark, folder)).drop("n_rows")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into eight evenly sized shards.

    The full documents are written as shard files, and the result summarizes their contents.
    `size` is the text's byte length plus one, and `text_crc32` is its checksum. `law` is 'rows',
    meaning shards are balanced by row count. `grown_shard` is always null, because changing the
    shard count reshuffles all rows.
    """
    docs = read_table(spark, folder, "documents")
    text = text_or_empty()
    return sharding.write(docs, f"{Scratch(spark, 'documents').path}/shards", 8).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _score_held_out(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_SCORE).cast("int")
    )
