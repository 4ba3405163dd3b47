from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelhouse.llm import packing, queries, training_order
from reelhouse.llm.feistel import Permutation
from reelhouse.llm.training_order import Shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 40_000),
    *(generate_text(seed, 300) for seed in range(1, 200)),
]
LAYOUT = {"sequence_length": 128, "shard_sequences": 200}


@pytest.fixture(scope="module")
def vocabulary():
    return packing.Vocabulary.read(queries.tokenizer_file(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module", autouse=True)
def several_lanes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packing, "LANE_BYTES", 50_000)
        yield


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (4, "word"), (4, "other"), (None, "no id")]
    return make_df(spark, rows, "doc_id long, text string").withColumn(
        "lane", F.lit("extra")
    )


@pytest.fixture(scope="module")
def shards(docs, vocabulary, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shards") / "with blank")
    write_shards(docs, output_dir, vocabulary, **LAYOUT)
    return Shards.open(output_dir)


def read_shards(shards: Shards, start: int = 0) -> np.ndarray:
    return np.concatenate([block for _, block in shards.blocks(start)])


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.backward(slots), indices)


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (Permutation(10**15, key).forward(indices) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b]) - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        Permutation(10, "a").forward(np.array([10]))


def test_unshuffling_recovers_every_text(shards, vocabulary):
    token_ids = read_shards(shards)[
        shards.permutation.forward(np.arange(shards.sequences))
    ].ravel()
    token_ids = token_ids[token_ids != shards.padding_id]
    end_offsets = np.flatnonzero(token_ids == shards.end_id) + 1
    recovered_docs = [
        tuple(doc_tokens[:-1]) for doc_tokens in np.split(token_ids, end_offsets)[:-1]
    ]
    encoding = vocabulary.encoding()
    texts = [text for text in [*TEXTS, "word", "other", "no id"] if text]
    assert Counter(map(encoding.decode, recovered_docs)) == Counter(texts)
    assert tuple(encoding.encode_ordinary(generate_text(0, 40_000))) in recovered_docs


def test_reading_resumes_at_any_slot(spark, shards):
    all_sequences = read_shards(shards)
    assert shards.count > 3 and len(all_sequences) == shards.sequences
    for start in (1, 200, 399, shards.sequences - 1):
        assert np.array_equal(read_shards(shards, start), all_sequences[start:])
    rows = sorted(shards.read(spark, 399).collect())
    assert [row.ids for row in rows] == all_sequences[399:].tolist()
    assert [row[:3] for row in rows[:2]] == [(399, 1, 199 * 256), (400, 2, 0)]


def test_shard_bytes_are_independent_of_partitioning_and_wave_count(
    docs, vocabulary, shards, tmp_path
):
    new_shards = write_shards(
        docs.repartition(3), str(tmp_path), vocabulary, waves=1, **LAYOUT
    )
    assert np.array_equal(read_shards(new_shards), read_shards(shards))
    sizes = [path.stat().st_size for path in sorted(tmp_path.glob("shard-*"))]
    assert sizes == [
        len(new_shards.slots(shard)) * new_shards.stride
        for shard in range(new_shards.count)
    ]
    with pytest.raises(FileExistsError):
        write_shards(docs, str(tmp_path), vocabulary)


def test_task_failure_during_write_leaves_no_corrupt_shard(
    docs, vocabulary, shards, tmp_path, monkeypatch
):
    publish = training_order._publish

    def fail_on_first_attempt(parts):
        for index, part in enumerate(parts):
            if index == 5 and TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            yield part

    monkeypatch.setattr(
        training_order,
        "_publish",
        lambda uri, parts: publish(uri, fail_on_first_attempt(parts)),
    )
    new_shards = write_shards(docs, str(tmp_path), vocabulary, waves=1, **LAYOUT)
    assert list(tmp_path.glob("*.partial")) and np.array_equal(
        read_shards(new_shards), read_shards(shards)
    )
    assert len(list(tmp_path.glob("shard-*"))) == new_shards.count


def test_long_text_token_ids_match_tokenizer_for_any_separator(spark, vocabulary):
    words = generate_text(1, 30_000).replace(".", "").split()
    encoding = vocabulary.encoding()
    texts = [
        separator.join(words) for separator in ("\n", "\t", "。", "'s", "7", "\r\n ")
    ]
    long_run_text = f"start {'ab' * 50_000}{' ' * 40_000}end"
    tokenized_df = make_documents(spark, [*texts, long_run_text]).select(
        "doc_id", vocabulary.tokenize(F.col("text"))
    )
    *token_ids, long_run_ids = (
        np.frombuffer(row[1], vocabulary.dtype)[:-1]
        for row in sorted(tokenized_df.collect())
    )
    assert [doc_tokens.tolist() for doc_tokens in token_ids] == [
        encoding.encode_ordinary(text) for text in texts
    ]
    assert encoding.decode(long_run_ids.tolist()) == long_run_text


def test_empty_input_writes_manifest_without_shards(spark, vocabulary, tmp_path):
    empty_shards = write_shards(make_documents(spark, []), str(tmp_path), vocabulary)
    assert (
        Shards.open(str(tmp_path)).count == 0
        and empty_shards.read(spark).collect() == []
    )


def test_sample_dataset_fills_every_slot_once(spark, data_root, vocabulary):
    rows = queries.training_shards(spark, str(data_root / "sf0.001")).collect()
    documents = spark.read.parquet(
        str(data_root / "sf0.001" / "documents.parquet")
    ).collect()
    encode = vocabulary.encoding().encode_ordinary
    for column in ("slot", "sequence_id"):
        assert sorted(row[column] for row in rows) == list(range(len(rows)))
    assert sum(row.n_tokens for row in rows) == sum(
        len(encode(doc.text)) + 1 for doc in documents
    )
