import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import quality_rules, queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    uses_python_workers,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def spammy(text: str) -> str:
    """Create synthetic spam by inserting dollar signs before each space."""
    return text.replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. Symbols mark spam except in "prices"; "rare" has few labels."""
    specs = [("en", str, 1, 2_500), ("en", spammy, 0, 1_500), (None, str, 1, 300)]
    specs += [(None, spammy, 0, 20), ("rare", str, 1, 30), ("rare", spammy, 0, 5)]
    specs += [("prices", str, 1, 300), ("prices", spammy, 1, 15)]
    rows = [spec[:3] for spec in specs for _ in range(spec[3])]
    docs = [
        (i, transform(generate_text(i, 40)), lang)
        for i, (lang, transform, _) in enumerate(rows)
    ]
    return make_df(spark, docs, DOCS_SCHEMA), make_df(
        spark, ((i, r[2]) for i, r in enumerate(rows)), LABELS_SCHEMA
    )


def test_thresholds_apply_only_to_strata_validated_on_holdout(labelled):
    docs, labels = labelled
    rejected = (
        quality_rules.screen_documents(docs, labels)
        .where("NOT kept")
        .join(labels, "doc_id")
        .collect()
    )
    counts = Counter((row.stratum, row.quality) for row in rejected)
    assert (counts["en", 0], counts[None, 0]) == (1_500, 20)
    assert counts["en", 1] <= 25 and counts[None, 1] <= 3
    assert not any(stratum in ("rare", "prices") for stratum, _ in counts)


def test_calibration_applies_bonferroni_correction(labelled):
    docs, labels = labelled
    thresholds = quality_rules.calibrate(
        quality_rules.compute_metrics(docs), labels, 0.05, 0.05
    ).collect()
    assert {row.stratum for row in thresholds} == {"en", None}
    assert all(
        row.p_value <= 0.05 / (4 * len(quality_rules.PENALTY_WEIGHTS))
        for row in thresholds
    )


@pytest.mark.parametrize(
    ("k", "n"), [(0, 0), (0, 100), (3, 100), (900, 20_000), (7, 7)]
)
def test_binomial_cdf_matches_exact_value(spark, k, n):
    expected = Fraction(
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
    )
    actual = (
        spark.range(1)
        .select(quality_rules.binomial_cdf(F.lit(k), F.lit(n), 0.05))
        .first()[0]
    )
    assert actual == pytest.approx(float(expected), rel=1e-9)


def test_filtering_preserves_columns_and_does_not_require_labels(spark):
    valid_text = generate_text(0, 50)
    rows = [
        (1, valid_text, "en"),
        (1, valid_text, "en"),
        (1, "short", "en"),
        (None, valid_text, None),
        (2, None, ""),
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        {n: F.lit(0) for n in ("kept", "stratum", "row")}
    )
    labels = make_df(spark, [(1, 0), (1, 1), (2, None), (None, 1)], LABELS_SCHEMA)
    filtered_df = quality_rules.drop_rejected(docs, labels)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}
    assert (
        quality_rules.screen_documents(docs.limit(0), labels.limit(0)).collect() == []
    )


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_base_counts_match_sql(spark, data_root, tmp_path, corpus):
    folder = str(data_root / "sf0.01" if corpus == "sample" else tmp_path)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e f",
        "l\n\n \n \nl\nl\r\nl <#>",
    ]
    texts += [
        f"a b c d e {generate_text(1, num_words)} a b c d e" for num_words in (39, 40)
    ]
    docs = make_documents(spark, texts).withColumn("lang", F.lit("en"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    counts_df = queries.rule_verdicts(spark, folder).drop("kept", "broken_rules")
    assert_matches_sql(counts_df, queries_sql.BASE_RULE_COUNTS, folder)


def test_metrics_cover_entire_long_text_without_python_workers(spark):
    text = F.repeat(F.lit("one two three four five six\n"), 60_000).alias("text")
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), text, F.lit("en").alias("lang")
    )
    metrics_df = quality_rules.compute_metrics(docs)
    assert not uses_python_workers(metrics_df)
    row = metrics_df.first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (
        360_000,
        360_000,
        59_999,
    )
