import pytest
from pyspark.sql import functions as F

from reelhouse.llm import licenses, queries, queries_sql
from reelhouse.llm.license_texts import Template
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    uses_python_workers,
)

WORDS = [f"w{number}" for number in range(20)]
NOTICE = Template("notice", " ".join(WORDS), 0.7)


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    variants = [
        ["x", *WORDS, *WORDS],
        ["x", "x", *WORDS[:8], "added", "words", *WORDS[8:14], *WORDS[15:]],
        [*WORDS[:10], "other", *WORDS[11:]],
        WORDS[:12],
        [*WORDS[:10], *["gap"] * 30, *WORDS[10:]],
        [*WORDS[10:], *WORDS[:10]],
    ]
    spans_df = licenses.find_spans(
        make_documents(spark, map(" ".join, variants)), [NOTICE]
    )
    assert sorted(spans_df.drop("label").collect()) == [
        (0, 1, 20, 1.0, True),
        (0, 21, 40, 1.0, True),
        (1, 2, 22, 19 / 21, False),
        (2, 0, 19, 19 / 20, False),
    ]


def test_scan_keeps_base_labels_and_adds_extended_labels(spark):
    # The last text is a synthetic, reworded license notice.
    texts = [
        "CC BY-NC cc_by.nc; UNDER the\nMIT license. All rights reserved",
        "under the MIT licenses, Apache License Version 20, cc by ncé",
        "Permission is hereby granted, free of charge, to any company obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ]
    first, second, third = sorted(licenses.scan(make_documents(spark, texts)).collect())
    assert first == (
        0,
        13,
        3,
        0,
        6,
        "cc-by-nc,mit",
        "all-rights-reserved,cc-by-nc,mit",
        1.0,
    )
    assert second == (1, 11, 0, None, None, "", "", 0.0)
    assert (third.base_labels, third.labels) == ("", "mit") and 0.7 < third.score < 1


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "cc by nc"), (1, "cc by nc"), (1, "nothing"), (None, "a cc by nc")]
    docs = make_df(spark, rows, "doc_id long, text string")
    scanned_df = licenses.scan(
        docs.withColumns({name: F.lit(9) for name in ("label", "n_words")})
    )
    actual = [(row.doc_id, row.n_words, row.n_base) for row in scanned_df.collect()]
    assert sorted(actual, key=str) == [(1, 1, 0), (1, 3, 1), (None, 4, 1)]
    assert licenses.scan(docs.limit(0)).collect() == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 words"):
        licenses.find_spans(make_documents(spark, []), [Template("mit", "MIT license")])


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_base_license_positions_match_sql(spark, data_root, tmp_path, corpus):
    folder = str(data_root / "sf0.01" if corpus == "sample" else tmp_path)
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 500,
        generate_text(0, 5_000) + "Apache License, Version 2.0",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    scanned_df = queries.license_scan(spark, folder)
    assert not uses_python_workers(scanned_df)
    assert_matches_sql(
        scanned_df.drop("labels", "score"), queries_sql.BASE_LICENSE_PLACES, folder
    )


def test_finds_license_at_end_of_long_text(spark):
    row = licenses.scan(
        make_documents(spark, [generate_text(0, 400_000) + "cc by nc"])
    ).first()
    assert (row.n_words, row.first_word) == (400_003, 400_000)
