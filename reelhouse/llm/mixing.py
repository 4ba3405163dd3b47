"""Mix sources to target weights, where a document may belong to several sources.

Spark sums the sizes per membership pattern, and a min-cost flow (see `flow`) allocates each
pattern's words to its sources. A pattern's documents form a hash ring, ordered by a seeded hash
(the `ticket` column). Its sources sample consecutive ranges of whole documents from that ring. The
last source skips documents that do not fit and fills its remaining gap with the best-fitting later
documents (*fillers*). Within a pattern, every document is used in an epoch before the next begins.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import flow
from reelhouse.llm.corpus import MAX_BROADCAST_ROWS
from reelhouse.llm.expressions import WORD, indices, text_or_empty
from reelhouse.llm.flow import Pattern, Source
from reelhouse.operators.ordered import with_running_values
from reelhouse.sources.storage import Scratch, staged

Weights = Mapping[Source, float]

# Each pattern's running totals are computed in 4,096 buckets, keyed by the hash's top 12 bits.
_SECTION_SHIFT = 52
# Gap filling searches all subsets of up to this many selected and this many skipped documents.
_MAX_FILL_CANDIDATES = 8
_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)
_BOUNDARIES_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "source": pa.string(),
        "laps": pa.int64(),
        "rest": pa.int64(),
        "final": pa.bool_(),
    }
)


def word_count(name: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(text_or_empty(name), F.lit(WORD)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture. Its DataFrames are broadcast only if verified to be small.

    `sources` has one row per source: its `source_size`, its `target`, and the words `routed` to it,
    which fall short only if the targets of sources that share documents cannot all be met.
    """

    sources: DataFrame
    _circles: DataFrame
    _fillers: DataFrame
    _pattern: Column
    _ticket: Column

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add `copies`, each row's sample count, and `draws`, an array of (source, copies).

        Existing columns with those names are replaced, and all others are preserved. The rows' ids
        and sources are required, but their sizes are not.
        """
        boundaries = F.col("stops")

        def cumulative_copies(boundary: Column) -> Column:
            in_partial_epoch = (F.col("ticket") <= boundary["last"]) | (
                boundary["final"] & F.col("is_filler")
            )
            return F.zeroifnull(boundary["laps"]) + F.when(
                in_partial_epoch, 1
            ).otherwise(0)

        def build_draw(boundary: Column, index: Column) -> Column:
            copies = cumulative_copies(boundary) - cumulative_copies(
                F.get(boundaries, index - 1)
            )
            return F.struct(boundary["source"].alias("source"), copies.alias("copies"))

        draws = F.filter(
            F.transform(boundaries, build_draw), lambda draw: draw["copies"] > 0
        )
        row = (
            F.col("row")
            .withField(
                "copies", cumulative_copies(F.try_element_at(boundaries, F.lit(-1)))
            )
            .withField("draws", F.coalesce(draws, F.array()))
        )
        rows = docs.select(F.struct("*").alias("row"), self._pattern, self._ticket)
        joined = rows.join(F.broadcast(self._circles), "pattern", "left")
        joined = joined.join(self._fillers, ["pattern", "ticket"], "left")
        return joined.select(row.alias("row")).select("row.*")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row of `docs` by its sample count."""
        with_original = docs.withColumn("_original", F.struct("*"))
        repeats = F.explode(indices(F.col("copies")))
        return (
            self.with_copies(with_original)
            .select("_original", repeats)
            .select("_original.*")
        )


def plan(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    sources: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> Mixture:
    """Plan a mix of `share` times the size of `docs`, using no document over `max_epochs` times.

    `sources` is an array of each row's sources (by default just its `source`) and `size` its size
    (by default the word count of its `text`). `weights` maps sources to weights, or is a callable
    that builds that mapping from the observed sources, sorted by code point with null last. Sources
    without a weight contribute nothing. Each target is capped at `max_epochs` times its source's
    size, and the excess is redistributed to the other sources. More than `max_patterns` membership
    patterns raise ValueError, since the flow is solved in memory.

    Null is a valid source, and a null size counts as 0. Rows with the same sources and `doc_id`,
    including null, all count and are sampled together, as are rows whose hashes collide. Texts are
    never truncated, regardless of length. The plan does not depend on partitioning. Empty input
    produces a plan that has no sources and samples nothing.
    """
    sources = F.array("source") if sources is None else F.coalesce(sources, F.array())
    distinct_sources = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    pattern = F.to_json(distinct_sources).alias("pattern")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id").alias("ticket")
    words = F.zeroifnull(F.sum(word_count() if size is None else size)).alias("words")

    spark = docs.sparkSession
    with staged(docs.groupBy(pattern, doc_hash).agg(words)) as doc_sizes:
        pattern_totals = (
            doc_sizes.groupBy("pattern").agg(F.sum("words")).take(max_patterns + 1)
        )
        if len(pattern_totals) > max_patterns:
            raise ValueError(
                f"The documents have more than {max_patterns} membership patterns"
            )
        pattern_keys = {tuple(json.loads(key)): key for key, _ in pattern_totals}
        sizes = {tuple(json.loads(key)): words for key, words in sorted(pattern_totals)}
        summary, flows = _solve_allocation(sizes, weights, share, max_epochs)
        boundaries = spark.createDataFrame(
            _compute_source_boundaries(flows, sizes, pattern_keys)
        )
        scratch = Scratch(spark, "mixture")
        cutoffs = scratch.keep(_with_cutoffs(doc_sizes, boundaries))
        fillers = scratch.keep(_fillers(doc_sizes, cutoffs))
    boundary = F.struct("laps", "rest", "last", "final", "source")
    rings = cutoffs.groupBy("pattern").agg(
        F.sort_array(F.collect_list(boundary)).alias("stops")
    )
    fillers = F.broadcast(fillers) if fillers.count() <= MAX_BROADCAST_ROWS else fillers
    return Mixture(spark.createDataFrame(summary), rings, fillers, pattern, doc_hash)


def select_closest_subset(sizes: np.ndarray, gap: int) -> np.ndarray:
    """Return a mask selecting documents whose `sizes`, given in hash order, sum to about `gap`.

    A greedy pass selects each document that still fits. An exhaustive search then reconsiders the
    last selected and the smallest skipped documents. Ties favor earlier documents.
    """
    selected = np.zeros(len(sizes), bool)
    for index, size in enumerate(sizes.tolist()):
        if size <= gap:
            selected[index], gap = True, gap - size
    last_selected = np.flatnonzero(selected)[-_MAX_FILL_CANDIDATES:]
    skipped = np.flatnonzero(~selected)
    candidates = np.union1d(
        last_selected,
        skipped[np.argsort(sizes[skipped], kind="stable")[:_MAX_FILL_CANDIDATES]],
    )
    residuals = np.array([gap + sizes[last_selected].sum()])
    for size in sizes[candidates]:
        residuals = np.append(residuals, residuals - size)
    selected[candidates] = np.abs(residuals).argmin() >> np.arange(len(candidates)) & 1
    return selected


def _solve_allocation(
    sizes: Mapping[Pattern, int],
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float,
    max_epochs: int,
) -> tuple[pa.Table, dict[Source, dict[Pattern, int]]]:
    totals = Counter()
    for pattern, words in sizes.items():
        totals.update(dict.fromkeys(pattern, words))
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    source_weights = weights(sorted_sources) if callable(weights) else weights
    targets = flow.allocate_capped_shares(
        Fraction(share) * sum(sizes.values()),
        {source: source_weights.get(source, 0) for source in sorted_sources},
        {source: max_epochs * totals[source] for source in sorted_sources},
    )
    flows = flow.solve_min_cost_flow(
        sizes, {s: round(t) for s, t in targets.items()}, max_epochs
    )
    rows = [
        (s, totals[s], float(targets[s]), sum(flows[s].values()))
        for s in sorted_sources
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SOURCES_SCHEMA))), flows


def _compute_source_boundaries(
    flows: Mapping[Source, Mapping[Pattern, int]],
    sizes: Mapping[Pattern, int],
    pattern_keys: Mapping[Pattern, str],
) -> pa.Table:
    """Compute each source's end offset per pattern, as full epochs (`laps`) plus `rest` words."""
    last_source = {
        pattern: source for source, inflow in flows.items() for pattern in inflow
    }
    allocated, rows = Counter(), []
    for source, inflow in flows.items():
        allocated.update(inflow)
        for pattern in inflow:
            epochs, remainder = divmod(allocated[pattern], sizes[pattern])
            rows.append(
                (
                    pattern_keys[pattern],
                    source,
                    epochs,
                    remainder,
                    last_source[pattern] == source,
                )
            )
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_BOUNDARIES_SCHEMA)))


def _with_cutoffs(doc_sizes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the `last` hash that fits in each boundary's partial epoch, and the remaining `gap`."""
    remaining = F.col("rest") - F.col("before") - F.col("words")
    return (
        _with_cumulative_words(doc_sizes, ["pattern"])
        .join(F.broadcast(boundaries), "pattern")
        .groupBy(*boundaries.columns)
        .agg(
            F.max(F.when(remaining >= 0, F.col("ticket"))).alias("last"),
            F.coalesce(F.min(F.when(remaining >= 0, remaining)), "rest").alias("gap"),
        )
    )


def _fillers(doc_sizes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Select documents past each final cutoff to fill its gap: (`pattern`, `ticket`, `is_filler`).

    Each power-of-two size bucket contributes only enough candidates to cover the gap, plus a few
    more. A gap is smaller than one document, so this bounds the rows per pattern even under skew.
    """

    def fill_gap(group: pa.Table) -> pa.Table:
        group = group.sort_by("ticket")
        selected = select_closest_subset(
            group["words"].to_numpy(), group["gap"][0].as_py()
        )
        return group.select(["pattern", "ticket"]).filter(selected)

    doc_hash = F.col("ticket")
    words = F.col("words")
    gap = F.col("gap")
    after_cutoff = F.col("last").isNull() | (doc_hash > F.col("last"))
    candidates = (
        doc_sizes.join(F.broadcast(cutoffs.where("final")), "pattern")
        .where(after_cutoff & (words > 0) & (words < 2 * gap))
        .select(
            "pattern", doc_hash, words, gap, F.length(F.bin(words)).alias("magnitude")
        )
    )
    return (
        _with_cumulative_words(candidates, ["pattern", "magnitude"])
        .where(F.col("before") < gap + _MAX_FILL_CANDIDATES * F.pow(2, "magnitude"))
        .groupBy("pattern")
        .applyInArrow(fill_gap, "pattern string, ticket long")
        .withColumn("is_filler", F.lit(True))
    )


def _with_cumulative_words(doc_sizes: DataFrame, keys: list[str]) -> DataFrame:
    doc_hash = F.col("ticket")
    bucket = F.shiftright(doc_hash, _SECTION_SHIFT)
    return with_running_values(
        doc_sizes, keys, doc_hash, bucket, totals={"before": F.col("words")}
    )
