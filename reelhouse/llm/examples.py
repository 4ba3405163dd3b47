"""Size-limited sampling of labelled texts for classifier training."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.llm.batches import configure_arrow_batch_size
from reelhouse.llm.expressions import text_or_empty
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import staged


@dataclass(frozen=True)
class Examples:
    """Training texts and their boolean labels.

    `totals` holds the distinct text counts for labels 0 and 1 before sampling.
    """

    texts: pa.Array
    labels: np.ndarray
    totals: tuple[int, int]

    @property
    def prior_log_odds(self) -> float:
        """The smoothed log-odds of label 1 among all labelled texts; 0 if there are none."""
        return math.log((self.totals[1] + 1) / (self.totals[0] + 1))

    @property
    def has_both_labels(self) -> bool:
        return bool(self.labels.any() and not self.labels.all())

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(self.texts.filter(mask), self.labels[mask], self.totals)


def get_unambiguous_labels(labels_df: DataFrame, name: str) -> DataFrame:
    """Return (`doc_id`, boolean `label`) for documents whose 0/1 labels in column `name` agree."""
    valid_df = labels_df.where(F.col("doc_id").isNotNull() & F.col(name).isin(0, 1))
    ranges_df = valid_df.groupBy("doc_id").agg(
        F.min(name).alias("low"), F.max(name).alias("high")
    )
    return ranges_df.where("low = high").select(
        "doc_id", (F.col("low") == 1).alias("label")
    )


def sample_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    name: str,
    max_texts: int,
    max_bytes: int,
    seed: int,
) -> Examples:
    """Sample untruncated texts, up to `max_texts` and `max_bytes` per label.

    Duplicate texts count once. Texts are selected in seeded hash order, so the sample does not
    depend on partitioning.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    text = text_or_empty()
    hashed_df = docs_df.select(
        "doc_id", text.alias("text"), F.xxhash64(F.lit(seed), text).alias("key")
    )
    sizes_df = hashed_df.select("doc_id", "key", F.octet_length("text").alias("bytes"))
    distinct_df = (
        lookup_join(
            sizes_df, get_unambiguous_labels(labels_df, name), ["doc_id"], "inner"
        )
        .groupBy("label", "key", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    totals, sampled_rows = Observation(), []
    counts = [
        F.count_if(F.col("label") == label).alias(str(label)) for label in (False, True)
    ]
    with staged(distinct_df.observe(totals, *counts)) as candidates_df:
        for label in (False, True):
            # Hash keys are uniform, so the smallest fall below this cutoff and tasks can filter
            # out the rest before sending results.
            fraction = min((2 * max_texts + 100) / max(totals.get[str(label)], 1), 1)
            prefilter = (F.col("label") == label) & (
                F.col("key") <= (2 * fraction - 1) * 2.0**63
            )
            remaining_bytes = max_bytes
            for row in candidates_df.where(prefilter).orderBy("key").take(max_texts):
                if row.bytes <= remaining_bytes:
                    remaining_bytes -= row.bytes
                    sampled_rows.append(row.asDict())

    schema = pa.schema({"doc_id": pa.int64(), "key": pa.int64(), "label": pa.bool_()})
    sample_keys_df = docs_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, schema)
    )
    sample_table = (
        hashed_df.join(F.broadcast(sample_keys_df), ["doc_id", "key"])
        .distinct()
        .toArrow()
    )
    sample_table = sample_table.sort_by([("key", "ascending"), ("label", "ascending")])
    return Examples(
        sample_table["text"].combine_chunks(),
        sample_table["label"].to_numpy(),
        (totals.get["False"], totals.get["True"]),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
