"""Quality rules with a guaranteed bound on false rejections, using only DataFrame operations.

Fixed base rules reject very short or repetitive texts. Cutoffs for the other rules are calibrated
following Angelopoulos et al., "Learn then Test" (2021). A quarter of the labelled texts is used to
fit a few candidate cutoff sets, from strict to lenient. The rest form the holdout set: each stratum
gets the strictest candidate whose false rejection rate on the holdout passes an exact binomial
test. A Bonferroni correction controls the family-wise error rate across the tests.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelhouse.llm.corpus import join_narrow
from reelhouse.llm.examples import get_unambiguous_labels
from reelhouse.llm.expressions import (
    WORD,
    indices,
    let,
    safe_ratio,
    text_or_empty,
    extract_words,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import materialize, staged

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Each rule rejects a text if the ratio of these two counts exceeds the rule's cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Bad texts a rule must reject to offset one false rejection. Each weight yields one candidate set.
PENALTY_WEIGHTS = (3, 15, 75)

# Base of the log-scale histogram bins. Cutoffs are powers of this number.
_HISTOGRAM_BIN_RATIO = 2 ** (1 / 8)


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Apply rules calibrated on `labels` (doc_id, quality 0/1) to `docs` (doc_id, text, `stratum`).

    Returns the `compute_metrics` columns plus `broken_rules` and `kept`. With probability
    1 - `error`, in all strata simultaneously, the learned rules reject at most a fraction `risk` of
    the good texts that pass the base rules. Strata with too few labels use only the base rules.

    Null texts have no words and are rejected. Null is treated as its own stratum. Duplicate rows
    get the same result but count once in calibration, which excludes null ids and null or
    conflicting labels. Texts are never truncated, and a ratio equal to its cutoff passes. Extra
    columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(compute_metrics(docs, stratum))
    return apply_cutoffs(metrics, calibrate(metrics, labels, risk, error))


def drop_rejected(
    docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", **limits: float
) -> DataFrame:
    """Return the rows of `docs` that pass `screen_documents`, preserving all columns."""
    rejected = screen_documents(docs, labels, stratum=stratum, **limits).where(
        ~F.col("kept")
    )
    join_keys = ["text_key", "stratum"]
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _text_key(), F.col(stratum).alias("stratum")
    )
    return join_narrow(
        keyed_docs, rejected.select(*join_keys).distinct(), join_keys, "anti"
    ).select("row.*")


def compute_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return doc_id, stratum, `text_key`, the counts used by `RULES` and `base_failed` per row.

    Words are delimited by ASCII whitespace. `n_lines` counts the non-blank lines, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts the words covered by a 5-gram that
    occurs more than once in the text.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in values.items()]
        )

    counts = let(
        extract_words(text),
        lambda words: let(lines, lambda text_lines: build_counts(words, text_lines)),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return docs.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        _text_key(),
        F.inline(F.array(counts)),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)


def calibrate(
    metrics: DataFrame, labels: DataFrame, risk: float, error: float
) -> DataFrame:
    """Return each stratum's strictest passing `cutoffs`, if any, with their test statistics."""
    if not (0 < risk < 1 and 0 < error < 0.5):
        raise ValueError(
            "The risk must lie between 0 and 1, and the error between 0 and 0.5"
        )
    base_passed = metrics.where(~F.col("base_failed"))
    labelled = lookup_join(
        base_passed, get_unambiguous_labels(labels, "quality"), ["doc_id"], "inner"
    )
    with staged(labelled.drop("doc_id").distinct()) as examples:
        is_train = F.pmod("text_key.low", F.lit(4)) == 0
        holdout = examples.where(~is_train & F.col("label"))
        num_tests = len(PENALTY_WEIGHTS) * max(
            holdout.select("stratum").distinct().count(), 1
        )
        is_rejected = reduce(operator.or_, _rule_violations().values())
        test_results = (
            holdout.select("*", F.inline(_candidate_cutoffs(examples.where(is_train))))
            .groupBy("stratum", "price", "cutoffs")
            .agg(
                F.count("*").alias("n_good"),
                F.count_if(is_rejected).alias("n_rejected"),
            )
            .withColumn(
                "p_value", binomial_cdf(F.col("n_rejected"), F.col("n_good"), risk)
            )
        )
        strictest = F.min(
            F.struct("price", "cutoffs", "n_good", "n_rejected", "p_value")
        )
        significant = test_results.where(F.col("p_value") <= error / num_tests)
        selected = significant.groupBy("stratum").agg(strictest.alias("trial"))
        return materialize(selected.select("stratum", "trial.*"))


def apply_cutoffs(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add `broken_rules` (comma-separated) and `kept`, using the cutoffs for each row's stratum."""
    violated_rules = [
        F.when(is_violated, F.lit(name))
        for name, is_violated in _rule_violations().items()
    ]
    return (
        lookup_join(metrics, calibration.select("stratum", "cutoffs"), ["stratum"])
        .withColumn("broken_rules", F.concat_ws(",", *violated_rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("broken_rules") == ""))
        .drop("cutoffs")
    )


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Compute the exact probability of at most `successes` in `trials`, summing in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((trials - k) / (k + 1)) + math.log(p / (1 - p))
        total = F.greatest(acc["total"], term) + F.log1p(
            F.exp(-F.abs(acc["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_prob_zero = trials * math.log1p(-p)
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return F.exp(F.aggregate(indices(successes), initial, add_term)["total"])


def _text_key() -> Column:
    hashes = [
        F.xxhash64(F.lit(name), text_or_empty()).alias(name) for name in ("low", "high")
    ]
    return F.struct(*hashes).alias("text_key")


def _rule_violations() -> dict[str, Column]:
    return {
        name: safe_ratio(*counts) > F.col("cutoffs")[name]
        for name, counts in RULES.items()
    }


def _count_words_in_repeats(words: Column) -> Column:
    """Count words in repeated n-grams, sorting 64-bit hashes to find duplicates in O(n log n)."""

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            previous = F.get(ngrams, i - 1)
            following = F.get(ngrams, i + 1)
            return (ngram["hash"] == previous["hash"]) | (
                ngram["hash"] == following["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        num_repeated = let(
            let(F.sort_array(ngrams), find_repeat_starts), count_covered_words
        )
        return F.when(all_distinct, 0).otherwise(num_repeated)

    hashes = F.transform(
        indices(F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.xxhash64(*[words[start + k] for k in range(REPEAT_WINDOW)]),
    )
    return let(hashes, count_from_hashes)


def _candidate_cutoffs(examples: DataFrame) -> Column:
    """Build an array of (price, cutoffs) from histograms of at most a few hundred bins per rule."""
    histogram = (
        examples.select(
            "label",
            *[safe_ratio(*counts).alias(name) for name, counts in RULES.items()],
        )
        .unpivot("label", list(RULES), "rule", "value")
        .where("value > 0")
        .groupBy("rule", F.ceil(F.log(_HISTOGRAM_BIN_RATIO, "value")).alias("step"))
        .agg(
            F.count_if("label").alias("good"), F.count_if(~F.col("label")).alias("bad")
        )
        .collect()
    )
    bins_by_rule = {
        name: [row for row in histogram if row.rule == name] for name in RULES
    }

    def build_candidate(penalty: int) -> Column:
        cutoffs = [
            F.lit(_find_best_cutoff(bins_by_rule[name], penalty)).alias(name)
            for name in RULES
        ]
        return F.struct(
            F.lit(penalty).alias("price"), F.struct(*cutoffs).alias("cutoffs")
        )

    return F.array(*map(build_candidate, PENALTY_WEIGHTS))


def _find_best_cutoff(histogram: Sequence[Row], penalty: int) -> float:
    """Return the highest-gain cutoff, midway between bins, or infinity if no gain is positive."""
    bins = sorted(histogram, key=lambda row: -row.step)
    cutoff, gain, best_gain = math.inf, 0, 0
    for row, lower_bin in zip(bins, [*(row.step for row in bins[1:]), None]):
        gain += row.bad - penalty * row.good
        if gain > best_gain:
            edge = row.step - 1
            cutoff = _HISTOGRAM_BIN_RATIO ** (
                edge if lower_bin is None else (edge + lower_bin) / 2
            )
            best_gain = gain
    return cutoff
