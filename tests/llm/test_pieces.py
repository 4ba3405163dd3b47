import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelhouse.llm import pieces, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 1_000, "waves": 2}], ids=str)
def test_token_ids_match_sentencepiece_regardless_of_batching(
    spark, settings, model_file, library, options
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(0)
    fragments = [*" ▁\n\t.1é🎬‖", "  ", " " * 17, "the", "ing", "\ufffd"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2_000)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    extra_columns = {
        name: F.lit(name) for name in ("chunk", "block", "row", "a.b", "ids", "decoded")
    }
    encoded_df = pieces.encode(
        make_documents(spark, texts).withColumns(extra_columns), model_file, **options
    )
    assert encoded_df.columns == ["doc_id", "chunk", "block", "row", "a.b", "ids"]
    rows = sorted(
        encoded_df.select(
            "doc_id", "ids", pieces.decode_ids("ids", model_file)
        ).collect()
    )
    expected = library.encode([text or "" for text in texts])
    assert [row[1] for row in rows] == expected
    assert [row[2] for row in rows] == [
        library.decode(ids) if ids else "" for ids in expected
    ]


def test_each_distinct_chunk_is_segmented_once(
    spark, settings, model_file, tmp_path, monkeypatch
):
    def spy_segment(codec, chunks):
        with open(log_path, "a") as file:
            file.write(f"{len(chunks)}\n")
        return original_segment(codec, chunks)

    log_path = tmp_path / "segmented"
    original_segment = pieces._Codec.segment
    monkeypatch.setattr(pieces._Codec, "segment", spy_segment)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [" ".join(generate_text(seed, 40).split()) for seed in range(60)]
    pieces.encode(make_documents(spark, texts), model_file, block_bytes=1, waves=2)
    assert sum(map(int, log_path.read_text().split())) == len(
        {*" ".join(texts).split()}
    )


def test_handles_empty_input_and_null_or_empty_text(spark, model_file):
    assert pieces.encode(make_documents(spark, []), model_file, waves=1).collect() == []
    blank_df = make_documents(spark, [None, ""]).select("text")
    encoded_df = pieces.encode(blank_df, model_file, round_trip=True, waves=1)
    decoded_null = pieces.decode_ids(F.lit(None).cast("array<int>"), model_file)
    assert encoded_df.select("*", decoded_null).collect() == [([], "", "")] * 2


def test_sample_data_digests_match_sentencepiece(spark, data_root, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        ids = library.encode(doc["text"])
        digests = sha256_hex(",".join(map(str, ids))), sha256_hex(library.decode(ids))
        expected.append((doc["doc_id"], len(ids), *digests))
    actual = queries.piece_digests(spark, str(data_root / "sf0.01")).collect()
    assert sorted(actual) == sorted(expected)
