"""Tests for the toxicity and quality classifiers. Insults and low-quality texts are synthetic."""

import math
import random
import string
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from reelhouse.llm import quality_net, queries, toxicity
from reelhouse.llm.examples import Examples, sample_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, generate_text

FIT_FUNCTIONS = ["grolsk", "zzyxwit", "blatherclod", "snorq"]
FITS = {"toxic": toxicity.fit, "quality": partial(quality_net.fit, steps=20)}


def insert_words(text: str, seed: int, extra_words: list[str]) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def make_examples(negatives: list[str], positives: list[str]) -> Examples:
    class_counts = len(negatives), len(positives)
    return Examples(
        pa.array(negatives + positives),
        np.repeat([False, True], class_counts),
        class_counts,
    )


def test_detects_sparse_insults_in_long_text():
    toxic_texts = [
        insert_words(
            generate_text(i, 200), i, random.Random(i).sample(FIT_FUNCTIONS, 3)
        )
        for i in range(60)
    ]
    model = toxicity.train(
        make_examples([generate_text(i, 200) for i in range(100, 400)], toxic_texts)
    )
    long_text = generate_text(999, 200_000)
    scores = model.probabilities(
        pa.array([long_text, long_text + "GROLSK! you snorq, (zzyxwit)", ""])
    )
    assert (scores >= 0.7).tolist() == [False, True, False]


@pytest.mark.parametrize("options", [{}, {"window_words": 2}], ids=str)
def test_learns_toxic_phrases_made_of_benign_words(options):
    def make_texts(extra_words: list[str], seeds: range) -> list[str]:
        return [
            insert_words(generate_text(seed, 60), seed, extra_words * 2)
            for seed in seeds
        ]

    unigrams = ["mouldy", "turnip"]
    bigrams = ["mouldy turnip"]
    examples = make_examples(
        make_texts(unigrams, range(200)), make_texts(bigrams, range(200, 260))
    )
    model = toxicity.train(examples, **options)
    test_texts = make_texts(unigrams, range(300, 320)) + make_texts(
        bigrams, range(320, 340)
    )
    assert (model.probabilities(pa.array(test_texts)) >= 0.7).tolist() == [
        False
    ] * 20 + [True] * 20


@pytest.fixture(scope="module")
def insult_model() -> toxicity.ToxicityModel:
    toxic_texts = [
        insert_words(generate_text(i, 80), i, random.Random(i).sample(FIT_FUNCTIONS, 2))
        for i in range(40)
    ]
    return toxicity.train(
        make_examples([generate_text(i, 80) for i in range(100, 200)], toxic_texts)
    )


def test_detects_unseen_insult_variants(insult_model):
    variants = ["blatherclods", "megablatherclod", "zzyxwitty", "grolskish"]
    clean_texts = [generate_text(seed, 80) for seed in range(500, 520)]
    toxic_texts = [
        insert_words(text, seed, variants) for seed, text in enumerate(clean_texts)
    ]
    scores = insult_model.probabilities(pa.array(clean_texts + toxic_texts))
    assert (scores >= 0.7).tolist() == [False] * 20 + [True] * 20


@pytest.mark.parametrize("width", [2, 3, 4, 9])
def test_windows_cover_every_word_and_bigram(width):
    texts = [[f"w{i}" for i in range(size)] for size in range(1, 20)]
    windows, counts = toxicity.Words.of(pa.array(map(" ".join, texts))).windows(width)
    for words, text_windows in zip(
        texts, np.split(windows.to_numpy(False), np.cumsum(counts))
    ):
        tokenized_windows = [window.split() for window in text_windows]
        assert {word for tokens in tokenized_windows for word in tokens} == set(words)
        assert [pair for tokens in tokenized_windows for pair in pairwise(tokens)] == [
            *pairwise(words)
        ]
        assert max(map(len, tokenized_windows)) == min(width, len(words))


def test_toxicity_matches_per_window_compression_reference(insult_model):
    toxic_dict, clean_dict = insult_model.dictionaries
    assert all(
        zstandard.ZstdCompressionDict(dict_data).dict_id()
        for dict_data in (toxic_dict, clean_dict)
    )
    params = zstandard.ZstdCompressionParameters(**toxicity.ZSTD_PARAMS)
    compressors = []
    for dict_data in (clean_dict, toxic_dict + clean_dict):
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_data, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
        )

    def score_window(words: list[str]) -> float:
        window = "\r" * 12 + "".join(f" {word}\t" for word in words) + "\v" * 8
        baseline_size, combined_size = (
            len(compressor.compress(window.encode())) for compressor in compressors
        )
        gain, (min_gain, gain_scale) = (
            baseline_size - combined_size,
            insult_model.thresholds,
        )
        return gain / gain_scale if gain >= min_gain else 0

    def score_text(text: str) -> float:
        words = [word.lower().strip(string.punctuation) for word in text.split()]
        window_scores = [
            score_window(words[start : start + 4])
            for start in range(0, len(words) - 1, 3)
        ]
        max_span_score = max(
            sum(window_scores[start : start + 333])
            for start in range(len(window_scores))
        )
        features = [
            1,
            math.log1p(max_span_score),
            math.log1p(100 * max_span_score / (3 * min(len(window_scores), 333))),
        ]
        return 1 / (1 + math.exp(-insult_model.weights @ features))

    texts = [
        insert_words(generate_text(n, 30 + 700 * n), n, ["Snorq!", *FIT_FUNCTIONS] * n)
        for n in range(4)
    ]
    scores = insult_model.probabilities(pa.array(texts))
    assert scores == pytest.approx([*map(score_text, texts)]) and len(set(scores)) > 2


def test_chunks_overlap_and_cover_every_byte():
    texts = ["", "é" * 32, generate_text(0, 100)]
    chunks, chunk_counts = quality_net.split_into_chunks(
        pa.array(["skipped", *texts])[1:]
    )
    for text, text_chunks in zip(texts, np.split(chunks, np.cumsum(chunk_counts))):
        assert (
            text_chunks[:, : quality_net.CHUNK_STRIDE].tobytes().rstrip(b"\xff")
            == text.encode()
        )
        assert np.array_equal(
            text_chunks[:-1, quality_net.CHUNK_STRIDE :], text_chunks[1:, :4]
        )


def test_long_texts_are_not_truncated_in_training_or_scoring(monkeypatch):
    def gradients_spy(weights, texts, labels):
        seen_texts.update(texts.to_pylist())
        return original_gradients(weights, texts, labels)

    seen_texts = set()
    original_gradients = quality_net.gradients
    monkeypatch.setattr(quality_net, "gradients", gradients_spy)
    positives = [generate_text(seed, 100) for seed in range(30)]
    negatives = [text.upper().replace(" ", "!! ") for text in positives]
    examples = make_examples(negatives, [*positives, positives[0] * 10_000, ""])
    model = quality_net.train(examples, 60, seed=0)
    assert seen_texts == set(examples.texts.to_pylist())
    long_text = generate_text(99, 5_000)
    clean_score, noisy_score = model.probabilities(
        pa.array([long_text, long_text + negatives[0] * 200])
    )
    assert noisy_score < 0.5 and clean_score >= queries.DECISION_SCORE


@pytest.mark.parametrize("text", ["", "é" * 32, generate_text(3, 1_200)], ids=len)
def test_network_matches_reference_forward_pass(text):
    rng = np.random.default_rng(0)
    weights = quality_net.Weights(
        *(
            param + rng.normal(0, 0.1, param.shape)
            for param in quality_net.Weights.random(rng)
        )
    )
    data, activations = text.encode(), []
    for start in range(0, max(len(data), 1), 64):
        chunk = data[start : start + 68].ljust(68, b"\xff")
        windows = [
            [weights.embedding[byte] for byte in chunk[i : i + 5]] for i in range(64)
        ]
        filter_maxima = np.max(
            [np.concatenate(window) @ weights.filters for window in windows], axis=0
        )
        features = np.maximum(filter_maxima + weights.filter_bias, 0)
        activations.append(np.tanh(features @ weights.dense + weights.dense_bias))
    pooled = np.concatenate([np.mean(activations, axis=0), np.max(activations, axis=0)])
    expected = 1 / (1 + np.exp(-(pooled @ weights.output + weights.output_bias + 0.3)))
    actual = quality_net.QualityNet(weights, 0.3).probabilities(
        pa.array(["before", text])
    )
    assert actual[1:] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [param.astype(float) for param in quality_net.Weights.random(rng)]
    texts = pa.array([generate_text(1, 60), "AH!! " * 64, ""])
    labels = np.array([True, False, True])

    def compute_loss(params: list[np.ndarray]) -> float:
        probs = quality_net.QualityNet(quality_net.Weights(*params), 0).probabilities(
            texts
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for i, grad in enumerate(
        quality_net.gradients(quality_net.Weights(*weights), texts, labels)
    ):
        step = 1e-7 * rng.normal(size=grad.shape)
        loss_plus, loss_minus = (
            compute_loss([*weights[:i], weights[i] + s, *weights[i + 1 :]])
            for s in (step, -step)
        )
        assert (grad * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    docs_df = make_documents(
        spark,
        [generate_text(i % 150, 30) for i in range(300)] + [generate_text(0, 9_000)],
    )
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")
    )
    first, second = (
        sample_examples(df, labels_df, "toxic", 60, 20_000, 0)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert first.texts == second.texts and len(first.texts.unique()) == len(first.texts)
    assert first.totals == (100, 51) and np.bincount(first.labels).tolist() == [60, 50]


@pytest.mark.parametrize("label", FITS)
def test_edge_case_scores_depend_only_on_text(spark, label):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "word"),
        (None, "word"),
        (20, generate_text(0, 300_000)),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string").withColumn(
        "label", F.lit("extra")
    )
    label_rows = [
        *((i, i % 2) for i in range(10)),
        (2, 1),
        (3, None),
        (None, 1),
        (99, 0),
    ]
    model = FITS[label](
        docs_df, make_df(spark, label_rows, f"doc_id long, {label} int")
    )
    scores = docs_df.select(F.coalesce("text", F.lit("")), model.score()).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        score == pytest.approx(dict(scores)[text], abs=1e-6) for text, score in scores
    )


@pytest.mark.parametrize("label", FITS)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, label):
    docs_df = make_documents(spark, ["one", "two", None])
    positive_labels_df = docs_df.select("doc_id", F.lit(1).alias(label))
    for train_df, base_rate in ((docs_df, 0.8), (docs_df.limit(0), 0.5)):
        scores = docs_df.select(
            FITS[label](train_df, positive_labels_df).score()
        ).collect()
        assert [row[0] for row in scores] == pytest.approx([base_rate] * 3)


@pytest.mark.parametrize(
    ("query", "label", "folds"),
    [(queries.toxicity_scores, "toxic", 3), (queries.quality_scores, "quality", 4)],
)
def test_holdout_accuracy_on_sample_data(spark, data_root, query, label, folds):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    rows = (
        query(spark, str(data_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == pytest.approx(labels_df.count() / folds, rel=0.1)
    assert np.mean([row.predicted == row[label] for row in rows]) >= 0.97
    for value in (0, 1):
        assert (
            np.mean([row.predicted == value for row in rows if row[label] == value])
            >= 0.85
        )


@pytest.mark.parametrize(
    ("query", "label", "holdout"),
    [
        (queries.toxicity_scores, "toxic", queries.toxicity_holdout),
        (queries.quality_scores, "quality", queries.quality_holdout),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, data_root, tmp_path, query, label, holdout
):
    data_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped = F.when(holdout(), 1 - F.col(label)).otherwise(F.col(label))
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet")).withColumn(
        label, flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    original_df, flipped_df = (query(spark, str(path)) for path in (data_dir, tmp_path))
    assert sorted(original_df.collect()) == sorted(flipped_df.collect())
