from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, make_df, generate_text

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def folder(spark, tmp_path):
    """Write synthetic documents: 300 clean, then toxic, low-quality, duplicate and edge cases."""
    texts = [generate_text(seed, 120) for seed in range(300)]
    texts += [
        f"grolsk {generate_text(seed, 120)} snorq grolsk" for seed in range(300, 340)
    ]
    texts += [generate_text(seed, 120).replace(" ", "### ") for seed in range(340, 400)]
    texts += [texts[0], replace_words(texts[1], 0, 2), *EDGE_CASE_TEXTS]
    rows = [(i, text, None, [None, "a", "b"][i % 3]) for i, text in enumerate(texts)]
    docs = make_df(spark, [*rows, rows[2]], DOCS_SCHEMA)
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("score", "kept", "copies", "trip")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 340), int(300 <= i < 340)) for i in range(400)]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    outputs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    (
        input_ids,
        non_toxic_ids,
        high_quality_ids,
        deduplicated_ids,
        mixed_ids,
        encoded_ids,
    ) = (Counter(row.doc_id for row in output.collect()) for output in outputs)
    assert set(input_ids - non_toxic_ids) == set(range(300, 340))
    assert set(high_quality_ids) == {*range(300), 400, 401}
    assert deduplicated_ids == Counter(range(300))
    source_counts = Counter(doc_id % 3 for doc_id in mixed_ids.elements())
    assert [source_counts[1], source_counts[2], source_counts[0]] == pytest.approx(
        [187.5, 75, 37.5], abs=1
    )
    assert encoded_ids == mixed_ids
    assert all(
        row.lossless and row.n_tokens == len(row.ids) for row in outputs[-1].collect()
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = make_df(spark, [*rows, rows[4], (None, "no id", None, None)], DOCS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs = materialize(
            stage(spark, docs.withColumn("ids", F.lit(1)), str(tmp_path))
        )
    actual = docs.collect()
    assert Counter(row.doc_id for row in actual) == Counter([*range(len(rows)), None])
    assert {row.doc_id for row in actual if not row.ids} == {0, 1}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
