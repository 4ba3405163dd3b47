import math
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries, queries_sql, sharding
from reelhouse.llm.hypergeometric import CommunicationMatrix, sample_multivariate
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [len(range(shard, len(rows), num_shards)) for shard in range(num_shards)]
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def chi_square_is_plausible(
    observed: np.ndarray, expected: np.ndarray, dof: int
) -> bool:
    return abs(((observed - expected) ** 2 / expected).sum() - dof) < 4 * math.sqrt(
        2 * dof
    )


def test_matrix_distribution_matches_uniform_permutations():
    row_sums = np.array([3, 1, 2])
    column_sums = np.array([2, 2, 2])
    trials = 6_000
    matrices = (
        CommunicationMatrix(row_sums, column_sums, seed) for seed in range(trials)
    )
    observed = Counter(
        tuple(np.concatenate([*map(matrix.row, range(3))])) for matrix in matrices
    )

    def compute_probability(cells: tuple) -> float:
        numerator = math.prod(map(math.factorial, [*row_sums, *column_sums]))
        return numerator / math.prod(map(math.factorial, [row_sums.sum(), *cells]))

    expected = trials * np.array([*map(compute_probability, observed)])
    assert expected.sum() == pytest.approx(trials)
    assert chi_square_is_plausible(
        np.array([*observed.values()]), expected, len(observed) - 1
    )


def test_separately_sampled_rows_have_exact_marginals_for_a_trillion_items():
    row_sums = np.random.default_rng(0).integers(0, 4 * 10**10, 50)
    column_sums = sharding.cell_sizes(int(row_sums.sum()), 8, 25).ravel()
    matrix = np.array(
        [CommunicationMatrix(row_sums, column_sums, -1).row(row) for row in range(50)]
    )
    assert np.array_equal(matrix.sum(axis=1), row_sums) and np.array_equal(
        matrix.sum(axis=0), column_sums
    )
    assert chi_square_is_plausible(
        matrix, np.outer(row_sums / row_sums.sum(), column_sums), 49 * 199
    )


def test_sample_multivariate_handles_empty_and_full_samples():
    rng = np.random.default_rng(0)
    population = np.array([0, 5, 2])
    assert sample_multivariate(rng, population, 0).tolist() == [
        0,
        0,
        0,
    ] and sample_multivariate(rng, population, 7).tolist() == [0, 5, 2]


def test_output_position_is_independent_of_input_partition_and_adjacent_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_SENDER_BITS", 10)
    skewed_df = spark.range(16_000, numPartitions=1).union(
        spark.range(16_000, 24_003, 1, 9)
    )
    rows = sorted(sharding.shuffle(skewed_df, 8, cell_bytes=10_000).collect())
    assert [row.id for row in rows] == list(range(24_003))
    assert_balanced_and_contiguous(rows, 8)

    output_bins = np.array([row.shard * 4 + min(row.slot // 750, 3) for row in rows])[
        :24_000
    ]
    for predictor_bins in (
        np.arange(24_000) // 750,
        np.arange(24_000) % 32,
        np.roll(output_bins, 1),
    ):
        observed = np.bincount(predictor_bins * 32 + output_bins, minlength=32 * 32)
        assert chi_square_is_plausible(
            observed, np.full(len(observed), observed.mean()), 31 * 31
        )


def test_shuffle_is_deterministic_per_seed_and_uses_one_exchange(spark):
    first_df, same_seed_df, other_seed_df = (
        sharding.shuffle(spark.range(500), 3, seed=seed) for seed in (1, 1, 2)
    )
    assert (
        sorted(first_df.collect())
        == sorted(same_seed_df.collect())
        != sorted(other_seed_df.collect())
    )
    plan = (
        first_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("Exchange") == 1


def test_shuffle_of_nondeterministic_input_is_stable_across_actions(spark):
    random_col = F.expr("reflect('java.lang.Math', 'random')").cast("double")
    shuffled_df = sharding.shuffle(spark.range(900).where(random_col < 0.5), 4)
    rows = shuffled_df.collect()
    assert_balanced_and_contiguous(rows, 4)
    assert sorted(shuffled_df.select("*").collect()) == sorted(rows)


@pytest.mark.parametrize("count", [0, 1, 5, 23])
def test_edge_case_rows_are_preserved_exactly_once(spark, count):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, None)] * 3,
    ][:count]
    extra_columns = {
        name: F.lit(name)
        for name in ("origin", "cell", "carried_0", "a.b", "shard", "slot")
    }
    docs = make_df(spark, input_rows, "doc_id long, text string").withColumns(
        extra_columns
    )
    shuffled_df = sharding.shuffle(docs, 8)
    rows = shuffled_df.collect()
    assert shuffled_df.columns == docs.columns
    assert Counter(row[:-2] for row in rows) == Counter(
        (*row, *extra_columns)[:-2] for row in input_rows
    )
    assert_balanced_and_contiguous(rows, 8)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharding.write(spark.range(1_001), str(tmp_path / "shards"), 2)
    for shard, size in enumerate([501, 500]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) == 4 and slots == list(range(size))


def test_sample_data_is_sharded_without_data_loss(spark, data_root):
    folder = data_root / "sf0.01"
    result_df = queries.document_shards(spark, str(folder))
    assert_matches_sql(
        result_df.select("doc_id", "size"), queries_sql.DOCUMENT_SIZES, str(folder)
    )
    rows = result_df.collect()
    docs = pq.read_table(folder / "documents.parquet").to_pylist()
    assert_balanced_and_contiguous(rows, 8)
    checksums = {doc["doc_id"]: zlib.crc32(doc["text"].encode()) for doc in docs}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 3, []], ids=["odd", "none"])
def test_shard_files_contain_full_documents_and_match_summary(spark, tmp_path, texts):
    docs = make_documents(spark, texts).withColumn("source", F.lit("web"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.document_shards(spark, str(tmp_path))
    stored_docs = [
        {**doc, "folder": file.parent.name}
        for file in (Path(urlparse(uri).path) for uri in result_df.inputFiles())
        for doc in pq.ParquetFile(file).read().to_pylist()
    ]
    stored_counts = Counter(
        (doc.get("doc_id"), doc.get("text"), doc.get("source")) for doc in stored_docs
    )
    assert stored_counts == Counter((*doc, "web") for doc in enumerate(texts))

    def build_summary_row(doc: dict) -> tuple:
        text = (doc["text"] or "").encode()
        shard = int(doc["folder"].removeprefix("shard="))
        return (
            doc["doc_id"],
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            shard,
            doc["slot"],
            None,
        )

    rows = result_df.collect()
    assert sorted(rows) == sorted(map(build_summary_row, stored_docs))
    assert_balanced_and_contiguous(rows, 8)
