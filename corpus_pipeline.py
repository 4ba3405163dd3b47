"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenized corpus.

Each stage takes the previous stage's output and the corpus directory that holds the labels. All
stages process texts of any length without truncation, pass through extra columns of any name (the
last stage keeps only id and source), and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import jaccard, mixing, pieces, quality_rules, queries, toxicity
from reelhouse.llm.corpus import read_documents, read_table
from reelhouse.sources.storage import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier predicts to be toxic.

    The score depends only on the text, so duplicates get the same result. Null text scores as empty.
    """
    labels = read_table(spark, sf_dir, "labels").where(~queries.toxicity_holdout())
    return docs.where(toxicity.fit(docs, labels).score() < queries.DECISION_SCORE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified for their language.

    Null and blank texts fail the ten-word minimum. A null language is treated as its own group.
    """
    return quality_rules.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts never count as duplicates. Rows with a null id are kept, and rows that
    share an id are reduced to one.
    """
    return jaccard.remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that word counts per source follow the source weights.

    A null source is its own group, null text has zero words, and rows that share an id are sampled
    together.
    """
    return mixing.plan(docs, queries.graded_weights).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece `ids` and flag whether the round trip is lossless.

    All rows are kept, and duplicates from upsampling are encoded only once. Null text produces no
    ids and decodes to an empty string, so it is not lossless.
    """
    hashed_docs = docs.select(
        "doc_id", "source", "text", F.sha2("text", 256).alias("digest")
    )
    return pieces.encode(
        hashed_docs, queries.tokenizer_file(queries.PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).eqNullSafe(F.col("digest")).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixture", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to the shared directory.

    Each intermediate result is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    previous_scratch = None
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        scratch = Scratch(spark, name)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.drop()
        previous_scratch = scratch
    return final_stage(spark, docs, sf_dir)
