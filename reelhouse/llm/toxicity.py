"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each window of several
words is compressed twice, and its *gain* is the number of bytes saved by the toxic dictionary.
The gain thresholds and the mapping from gains to a probability are calibrated on labelled texts.

Abuse is often two or three words among hundreds, so a toxic document is mostly ordinary text.
The toxic dictionary is therefore trained only on words and phrases that distinguish toxic
documents. It is also combined with the ordinary dictionary rather than replacing it, so benign
words cost the same in both passes; noise between two unrelated dictionaries would exceed the gain
from an insult. Substring matches also produce a gain, so inflected and compound insults count.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from reelhouse.llm.batches import (
    to_list_array,
    run_offsets,
    map_text_slices,
    run_ids,
    positions_in_runs,
    run_starts,
)
from reelhouse.llm.examples import Examples, sample_examples, sigmoid

# Gains are summed over the highest-gain passage of this many words, so a long text neither
# dilutes the signal nor accumulates noise.
PASSAGE_WORDS = 1_000

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¡¿…"
# Each word is wrapped in these delimiters so that matches can include word boundaries.
_OPEN, _CLOSE = " ", "\t"
# Padding: zstandard leaves input uncompressed if the saving is small, and never starts a match in
# the last eight bytes.
_HEAD, _TAIL = "\r" * 12, "\v" * 8
# A deep greedy search takes the longest match, so a larger dictionary rarely increases output size.
ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 8,
    "hash_log": 18,
    "chain_log": 19,
    "window_log": 21,
}
_DICTIONARY_BYTES = 256 << 10
# A larger ordinary dictionary could compress insults almost as well using its own substrings.
_COMMON_WORDS = 1_000
# The dictionary trainer requires at least five samples, so these are always appended.
_BLANK_SAMPLES = [b"\n" * 8] * 5
_FOLDS = 3


class Thresholds(NamedTuple):
    """The minimum gain for a window to count (`least`) and the gain divisor (`unit`), in bytes."""

    least: int
    unit: int


class Words(NamedTuple):
    """Flattened lowercase `words` with punctuation trimmed, and word counts per text (`sizes`)."""

    words: pa.Array
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_lower(pc.utf8_trim_whitespace(texts))
        )
        sizes = pc.list_value_length(word_lists).to_numpy()
        return cls(pc.utf8_trim(word_lists.flatten(), _PUNCTUATION), sizes)

    def windows(self, width: int) -> tuple[pa.Array, np.ndarray]:
        """Return sliding windows of `width` words and the window count per text (at least one).

        Consecutive windows overlap by one word, so every bigram falls within a window.
        """
        window_counts = np.maximum(-((1 - self.sizes) // (width - 1)), 1)
        offsets = positions_in_runs(window_counts) * (width - 1)
        widths = np.minimum(np.repeat(self.sizes, window_counts) - offsets, width)
        starts = np.repeat(run_offsets(self.sizes)[:-1], window_counts) + offsets
        words = self.words.take(np.repeat(starts, widths) + positions_in_runs(widths))
        return _join_delimited_words(to_list_array(words, widths)), window_counts


class Spans(NamedTuple):
    """Dictionary-encoded unigrams and bigrams (spans), with the `vocabulary` words numbered first.

    `pairs` has one row of two word codes per bigram. Text `texts[i]` contains span `codes[i]`;
    spans are deduplicated within each text.
    """

    vocabulary: pa.Array
    pairs: np.ndarray
    texts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Spans":
        unigrams = words.words.dictionary_encode()
        text_ids = run_ids(words.sizes)
        vocab_size = len(unigrams.dictionary)
        word_codes = unigrams.indices.to_numpy()
        same_text = text_ids[:-1] == text_ids[1:]
        bigram_keys = (
            word_codes[:-1][same_text] * np.int64(vocab_size)
            + word_codes[1:][same_text]
        )
        bigrams = _sorted_unique(bigram_keys)
        n_spans = vocab_size + len(bigrams)
        text_bigram_keys = _sorted_unique(
            text_ids[1:][same_text] * n_spans
            + vocab_size
            + np.searchsorted(bigrams, bigram_keys)
        )
        text_span_keys = np.concatenate(
            [_sorted_unique(text_ids * n_spans + word_codes), text_bigram_keys]
        )
        texts = (text_span_keys // n_spans).astype(np.int32)
        codes = (text_span_keys % n_spans).astype(np.int32)
        return cls(
            unigrams.dictionary,
            np.column_stack(np.divmod(bigrams, vocab_size)),
            texts,
            codes,
        )

    def written(self, codes: np.ndarray) -> pa.Array:
        """Decode span codes to strings, delimited in the same way as windows."""
        is_bigram = codes >= len(self.vocabulary)
        word_codes = np.repeat(codes, 1 + is_bigram)
        word_codes[np.repeat(is_bigram, 1 + is_bigram)] = self.pairs[
            codes[is_bigram] - len(self.vocabulary)
        ].flat
        return _join_delimited_words(
            to_list_array(self.vocabulary.take(word_codes), 1 + is_bigram)
        )

    def where(self, text_mask: np.ndarray) -> "Spans":
        span_mask = text_mask[self.texts]
        return self._replace(texts=self.texts[span_mask], codes=self.codes[span_mask])

    def counts(self) -> np.ndarray:
        """Return the document frequency of each span."""
        return np.bincount(self.codes, minlength=len(self.vocabulary) + len(self.pairs))


class Dictionaries(NamedTuple):
    """The zstandard dictionaries for toxic and ordinary text."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, toxic: Spans, ordinary: Spans) -> "Dictionaries":
        """Train the dictionaries on spans identified as toxic and the most frequent ordinary words.

        The ordinary dictionary is then retrained with the false positives added: all benign words
        that had a positive gain under the initial dictionaries.
        """
        counts = ordinary.counts()
        attribution = _attribute_toxicity(toxic, counts)
        benign_codes = np.flatnonzero(
            ((counts > 0) & (attribution == 0))[: len(ordinary.vocabulary)]
        )
        common_codes = benign_codes[
            np.argsort(counts[benign_codes], kind="stable")[-_COMMON_WORDS:]
        ]
        toxic_codes = np.flatnonzero(attribution)
        initial = cls(
            _train_dictionary(toxic, toxic_codes, attribution),
            _train_dictionary(ordinary, common_codes, counts),
        )
        false_positives = benign_codes[
            initial.gains(ordinary.written(benign_codes)) > 0
        ]
        return initial._replace(
            ordinary=_train_dictionary(
                ordinary, np.union1d(common_codes, false_positives), counts
            )
        )

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by adding the toxic dictionary to the ordinary one."""
        padded = pc.binary_join_element_wise(_HEAD, windows, _TAIL, "").cast(
            pa.binary()
        )
        payloads = padded.to_numpy(zero_copy_only=False)
        return _compressed_sizes(payloads, self.ordinary) - _compressed_sizes(
            payloads, self.toxic + self.ordinary
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, gain thresholds and logistic regression weights."""

    dictionaries: Dictionaries
    window_words: int
    thresholds: Thresholds
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return each text's toxicity probability, without truncation. Null is treated as empty."""
        return map_text_slices(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        windows, window_counts = Words.of(texts).windows(self.window_words)
        gains = self.dictionaries.gains(windows)
        features = _build_features(
            gains, window_counts, self.thresholds, self.window_words
        )
        return sigmoid((features * self.weights).sum(axis=1))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    window_words: int = 4,
    max_texts: int = 3_000,
    max_bytes: int = 6 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on `docs` (doc_id, text) and their `labels` (doc_id, toxic as 0 or 1).

    The model is fitted on a sample of at most `max_texts` whole texts and `max_bytes` per label.
    Null or conflicting labels, null ids and extra columns are ignored, and texts are deduplicated.
    If either class has no examples, every text is scored with the proportion of toxic labels.
    """
    return train(
        sample_examples(docs, labels, "toxic", max_texts, max_bytes, seed), window_words
    )


def train(examples: Examples, window_words: int = 4) -> ToxicityModel:
    """Train the dictionaries and calibrate the model on out-of-fold gains."""
    if not 2 <= window_words <= PASSAGE_WORDS:
        raise ValueError(f"A window must have from 2 to {PASSAGE_WORDS} words")
    prior = np.array([examples.prior_log_odds, 0, 0])
    if not examples.has_both_labels:
        return ToxicityModel(
            Dictionaries(b"", b""), window_words, Thresholds(1, 1), prior
        )

    spans = Spans.of(Words.of(examples.texts))
    toxic = examples.labels
    fold_results = []
    for fold in range(min(_FOLDS, len(toxic))):
        is_train = np.arange(len(toxic)) % _FOLDS != fold
        fold_dictionaries = Dictionaries.train(
            spans.where(is_train & toxic), spans.where(is_train & ~toxic)
        )
        windows, window_counts = Words.of(examples.texts.filter(~is_train)).windows(
            window_words
        )
        fold_results.append(
            (fold_dictionaries.gains(windows), window_counts, toxic[~is_train])
        )
    gains, window_counts, labels = map(np.concatenate, zip(*fold_results))
    # Arrow would otherwise retain this memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()

    candidates = [
        Thresholds(min_gain, unit) for min_gain in range(1, 5) for unit in (1, 3, 6)
    ]
    fits = {
        c: _fit_logistic_regression(
            _build_features(gains, window_counts, c, window_words), labels
        )
        for c in candidates
    }
    best = min(fits, key=lambda thresholds: fits[thresholds][0])
    dictionaries = Dictionaries.train(spans.where(toxic), spans.where(~toxic))
    return ToxicityModel(dictionaries, window_words, best, fits[best][1] + prior)


def _attribute_toxicity(toxic: Spans, ordinary: np.ndarray) -> np.ndarray:
    """Return the fractional number of toxic texts attributed to each span, or 0 if below 0.5.

    Candidate spans are over ten times as frequent in toxic texts as in the `ordinary` counts.
    Bigrams need a higher minimum count than unigrams and are excluded if either word is a
    candidate. Each text distributes a total weight of 1 among its candidates, so near-duplicates
    of a toxic text do not cause its rare words to be marked toxic.
    """
    counts = toxic.counts()
    is_candidate = (counts >= 2) & (
        counts * ordinary.sum() > 10 * ordinary * counts.sum()
    )
    bigrams = slice(len(toxic.vocabulary), None)
    is_candidate[bigrams] &= (counts[bigrams] >= 5) & ~is_candidate[toxic.pairs].any(
        axis=1
    )
    text_ids = toxic.texts[is_candidate[toxic.codes]]
    codes = toxic.codes[is_candidate[toxic.codes]]
    attribution = is_candidate.astype(float)
    for _ in range(2):
        weights = (
            attribution[codes] / np.bincount(text_ids, attribution[codes])[text_ids]
        )
        attribution = np.bincount(codes, weights, len(ordinary))
    return np.where(attribution >= 0.5, attribution, 0)


def _join_delimited_words(word_lists: pa.ListArray) -> pa.Array:
    """Join each list of words into one string, wrapping every word in boundary delimiters."""
    return pc.binary_join_element_wise(
        _OPEN, pc.binary_join(word_lists, _CLOSE + _OPEN), _CLOSE, ""
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting uses far less memory than a hash table."""
    values = np.sort(values)
    return values[run_starts(values)]


def _train_dictionary(spans: Spans, codes: np.ndarray, weights: np.ndarray) -> bytes:
    """Train a dictionary on the spans in `codes`, one per line so matches cannot cross spans."""
    codes = codes[np.argsort(weights[codes], kind="stable")]
    samples = [
        f"{span}\n".encode() for span in spans.written(codes).to_pylist()
    ] + _BLANK_SAMPLES
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=1_024, d=8, split_point=1.0, level=1
    ).as_bytes()


def _compressed_sizes(windows: np.ndarray, dictionary_bytes: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(**ZSTD_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _build_features(
    gains: np.ndarray,
    window_counts: np.ndarray,
    thresholds: Thresholds,
    window_words: int,
) -> np.ndarray:
    """Build one feature row per text: an intercept, and the log1p of its maximum passage gain,
    both in total and per 100 words."""
    passage_windows = PASSAGE_WORDS // (window_words - 1)
    offsets = run_offsets(window_counts)
    hit_indices = np.flatnonzero(gains >= thresholds.least)
    text_ids = np.searchsorted(offsets[1:], hit_indices, "right")
    passage_ends = np.searchsorted(
        hit_indices, np.minimum(hit_indices + passage_windows, offsets[text_ids + 1])
    )
    prefix_sums = run_offsets(gains[hit_indices])
    max_gains = np.zeros(len(window_counts))
    np.maximum.at(
        max_gains,
        text_ids,
        (prefix_sums[passage_ends] - prefix_sums[:-1]) / thresholds.unit,
    )
    density = (
        100
        * max_gains
        / (np.minimum(window_counts, passage_windows) * (window_words - 1))
    )
    return np.column_stack(
        [np.ones(len(window_counts)), np.log1p(max_gains), np.log1p(density)]
    )


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a class-balanced ridge logistic regression and return its loss and weights."""
    sample_weights = 0.5 / np.where(toxic, toxic.mean(), 1 - toxic.mean())
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.1
    for _ in range(20):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - toxic)) + l2_penalty * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return (
        sample_weights @ np.logaddexp(0, np.where(toxic, -1, 1) * (features @ weights)),
        weights,
    )
