"""An exact Jaccard similarity self-join of shingle sets, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Deduplicate identical sets, and prune sets with too many shingles that occur nowhere else.
2. Partition the rest into bounded groups of similar sets. Each group stores its token union.
3. Use the token-group matrix to find each set's candidate groups. A set's overlap with a group's
   union bounds its overlap with every member, so members are compared only if that bound meets the
   threshold. Groups are compared in tiles (see `shelves`) rather than pair by pair.

No step is probabilistic, apart from assuming that hashes of 64 bits or more do not collide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import shelves
from reelhouse.llm.batches import (
    to_list_array,
    map_text_slices,
    configure_arrow_batch_size,
    iter_text_slices,
)
from reelhouse.llm.corpus import join_narrow
from reelhouse.llm.expressions import let
from reelhouse.llm.links import STAR_EDGE_SCHEMA, find_components, sum_link_counts
from reelhouse.llm.shingles import FINGERPRINT, ShingleSets, count_unique_shingles
from reelhouse.llm.token_groups import GROUP_SCHEMA, Group
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import Scratch, materialize

# Approximate cap on tokens per group, summed over its members. A single large set may exceed it.
_GROUP_TOKENS = 200_000
# Bottom-k sample size. A set's smallest hashes are a random sample that similar sets mostly share.
_SAMPLE = 16
# Target number of groups per salt bucket (`lane`) when pairing groups that probe the same token.
_LANE_GROUPS = 256


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 75,
    count_links: bool = False,
    group_size: int = 256,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) whose shingle sets have a Jaccard index of at least `percent`.

    Returns one row per id: `doc_id`, `n_shingles`, `component_id` (the smallest id reachable by
    links) and `n_rows` (rows with that id). `count_links` adds `n_links`, the number of directly
    linked documents. This requires comparing all near duplicates of a text pairwise; otherwise,
    comparisons between groups that are already connected are skipped.

    A text of fewer than `shingle_words` words is one shingle. A null or blank text has no shingles
    and no links. Rows with a null id are dropped; for duplicate ids, the text with the most
    shingles is used. Long texts are not truncated, and the threshold is inclusive. Other columns
    are ignored, and empty input gives an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    configure_arrow_batch_size(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        members = scratch.keep(
            _with_duplicate_classes(
                scratch.keep(_fingerprint_documents(docs, shingle_words))
            )
        )
        sets = scratch.keep(_find_candidate_sets(docs, members, shingle_words, percent))
        groups = scratch.keep(
            _group_by_anchor(sets, scratch.keep(_select_anchors(sets)), group_size)
        )
        components = _find_linked_components(groups, percent, count_links, scratch)

        size = F.col("fingerprint.size")
        columns = ["doc_id", size.alias("n_shingles")]
        columns += [F.coalesce("component_id", "id").alias("component_id"), "n_rows"]
        if count_links:
            columns.append(
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
            )
        return materialize(lookup_join(members, components, ["id"]).select(*columns))


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each component and all rows with a null id.

    `options` are passed to `near_duplicates`. If several rows share a retained id, the one with the
    greatest text is kept, with ties broken by the row's JSON representation.
    """
    components = near_duplicates(docs, **options)
    is_canonical = F.col("doc_id") == F.col("component_id")
    is_duplicate_id = F.col("n_rows") > 1
    unique_docs = join_narrow(
        docs,
        components.where(~is_canonical | is_duplicate_id).select("doc_id"),
        ["doc_id"],
        "anti",
    )
    duplicate_ids = components.where(is_canonical & is_duplicate_id).select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    candidates = join_narrow(docs, duplicate_ids, ["doc_id"], "semi").select(
        F.struct("*").alias("row")
    )
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    return unique_docs.union(
        candidates.groupBy("row.doc_id").agg(max_row).select("row.*")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the shingle set `fingerprint` and row count `n_rows` for each doc_id."""
    fingerprint = map_text_slices(
        "text",
        lambda texts: ShingleSets.of(texts, shingle_words).fingerprints(),
        FINGERPRINT,
    )
    return (
        docs.select("doc_id", fingerprint.alias("fingerprint"))
        .groupBy("doc_id")
        .agg(F.max("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows"))
    )


def _with_duplicate_classes(fingerprints: DataFrame) -> DataFrame:
    """Add the smallest `id` and the count (`copies`) of the documents with the same shingle set."""
    duplicates = (
        fingerprints.where("fingerprint.size > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(fingerprints, duplicates, ["fingerprint"]).withColumns(
        {"id": F.coalesce("id", "doc_id"), "copies": F.coalesce("copies", F.lit(1))}
    )


def _find_candidate_sets(
    docs: DataFrame, members: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return (id, copies, tokens) for distinct sets with enough shared shingles to have a match."""
    size = F.col("fingerprint.size")
    total_shingles = members.agg(F.zeroifnull(F.sum(size))).first()[0]
    # For an id with several rows, the count mixes their texts, so it cannot be used for pruning.
    unique_count = F.when(F.col("n_rows") == 1, F.zeroifnull("private")).otherwise(0)
    candidates = (
        members.where((F.col("doc_id") == F.col("id")) & (size > 0))
        .join(
            count_unique_shingles(docs, shingle_words, total_shingles), "doc_id", "left"
        )
        .where(100 * (size - unique_count) >= percent * size)
        .select("doc_id", "copies", "fingerprint.low")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                chunk = batch[rows]
                sets = ShingleSets.of(texts, shingle_words)
                columns = {
                    "id": chunk["doc_id"],
                    "copies": chunk["copies"],
                    "tokens": to_list_array(*sets),
                }
                matches_fingerprint = pc.equal(
                    sets.fingerprints().field("low"), chunk["low"]
                )
                yield pa.record_batch(columns).filter(matches_fingerprint)

    texts = join_narrow(docs, candidates, ["doc_id"], "inner")
    return texts.mapInArrow(tokenize, "id long, copies long, tokens array<long>")


def _select_anchors(sets: DataFrame) -> DataFrame:
    """Return each set's id, size, `anchor` (its smallest sampled token of near-median frequency)
    and `rarest` (the least frequent sampled (count, token) that it shares with another set).

    Near duplicates get the same anchor, because tokens from their edits are too rare to qualify and
    boilerplate shared with unrelated documents is too common. The choice affects only performance.
    """
    sample = F.explode(F.slice("tokens", 1, _SAMPLE)).alias("token")
    sampled = sets.select("id", F.size("tokens").alias("size"), sample)
    with_counts = lookup_join(
        sampled, sampled.groupBy("token").count(), ["token"], "inner"
    )
    tokens = F.sort_array(F.collect_set(F.struct("count", "token"))).alias("tokens")
    near_median_tokens = let(
        F.get("tokens", (F.size("tokens") / 2).cast("int"))["count"],
        lambda median: F.filter(
            "tokens", lambda t: t["count"].between(0.6 * median, 2 * median)
        ),
    )
    anchor = F.array_min(near_median_tokens["token"]).alias("anchor")
    rarest = F.get(F.filter("tokens", lambda t: t["count"] > 1), 0).alias("rarest")
    return (
        with_counts.groupBy("id", "size")
        .agg(tokens)
        .select("id", "size", anchor, rarest)
    )


def _group_by_anchor(sets: DataFrame, anchors: DataFrame, group_size: int) -> DataFrame:
    """Hash-partition each anchor's sets into groups of bounded size, as (group_id, group).

    The few sets that share a rare token are co-located, so that their links stay within a group.
    """
    fill_ratio = F.greatest(F.col("size") / _GROUP_TOKENS, F.lit(1 / group_size))
    partition_counts = anchors.groupBy("anchor").agg(
        F.ceil(F.sum(fill_ratio.cast("decimal(18, 9)"))).alias("parts")
    )
    partition_key = F.when(
        F.col("rarest.count") * fill_ratio <= 0.25, F.col("rarest.token")
    ).otherwise(F.col("id"))
    assignments = lookup_join(anchors, partition_counts, ["anchor"], "inner").select(
        "id",
        "anchor",
        F.pmod(F.xxhash64(partition_key), F.col("parts").cast("long")).alias("part"),
    )
    return (
        sets.join(assignments, "id")
        .groupBy("anchor", "part")
        .applyInArrow(lambda members: Group.of_members(members).as_row(), GROUP_SCHEMA)
        .select(F.col("ids")[0].alias("group_id"), F.struct("*").alias("group"))
    )


def _find_linked_components(
    groups: DataFrame, percent: int, count_links: bool, scratch: Scratch
) -> DataFrame:
    """Return (id, component_id) for each linked set, plus `links` if `count_links` is true.

    The first pass compares each group only with the lowest-id group that probes the same token.
    This connects a large cluster of near duplicates at linear cost. The second pass compares the
    groups that are still disconnected, so no link between two components is missed.
    """
    group_probes = scratch.keep(_build_probes(groups, percent))
    probes = _explode_probes(group_probes)
    representatives = (
        probes.where("early").groupBy("token").agg(F.min("group_id").alias("rival_id"))
    )
    initial_pairs = scratch.keep(
        _deduplicate_pairs(lookup_join(probes, representatives, ["token"], "inner"))
    )
    inter_group_edges = _links_between(initial_pairs, groups, percent, scratch)
    edges = scratch.keep(
        _find_intra_group_links(groups, percent).union(inter_group_edges)
    )

    def find_remaining_links(clustered_probes: DataFrame) -> DataFrame:
        candidate_pairs = _find_cross_cluster_pairs(
            scratch.keep(_filter_cross_cluster_probes(clustered_probes))
        )
        pairs = scratch.keep(
            candidate_pairs.join(initial_pairs, ["low", "high"], "anti")
        )
        if pairs.isEmpty():
            return edges.limit(0)
        return scratch.keep(_links_between(pairs, groups, percent, scratch))

    if count_links:
        edges = edges.union(
            find_remaining_links(group_probes.withColumn("camp", F.col("group_id")))
        )
        return find_components(edges).join(sum_link_counts(edges), "id")
    components = find_components(edges)
    new_edges = find_remaining_links(
        scratch.keep(_with_probe_clusters(group_probes, components))
    ).drop("links")
    return (
        components
        if new_edges.isEmpty()
        else find_components(new_edges.union(components))
    )


def _build_probes(groups: DataFrame, percent: int) -> DataFrame:
    """Return group_id and the `ids`, `token` and `early` arrays of non-empty `Group.probes`."""
    matrix = groups.select(
        "group_id", F.posexplode("group.tokens").alias("row", "token")
    )
    shared_tokens = (
        matrix.groupBy("token").agg(F.count("*").alias("spread")).where("spread > 1")
    )
    shared_by_group = (
        lookup_join(matrix, shared_tokens, ["token"], "inner")
        .groupBy("group_id")
        .agg(F.collect_list(F.struct("row", "spread")).alias("shared"))
    )

    def compute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = []
            for value, shared in zip(batch["group"], batch["shared"]):
                group, (rows, counts) = Group.of_value(value), shared.values.flatten()
                group_frequency = np.ones(len(group.tokens), np.int64)
                group_frequency[rows.to_numpy()] = counts.to_numpy()
                probes.append(group.probes(group_frequency, percent))
            columns = [
                to_list_array(np.concatenate(rows), [*map(len, rows)])
                for rows in zip(*probes)
            ]
            names = ["group_id", "ids", "token", "early"]
            yield pa.record_batch([batch["group_id"], *columns], names)

    probe_schema = (
        "group_id long, ids array<long>, token array<long>, early array<boolean>"
    )
    return (
        groups.join(shared_by_group, "group_id")
        .where(
            100 * F.size("shared").cast("long") >= percent * F.array_min("group.sizes")
        )
        .mapInArrow(compute_probes, probe_schema)
        .where(F.size("ids") > 0)
    )


def _with_probe_clusters(group_probes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the cluster key `camp`, shared by groups whose probing members are in one component."""
    component = F.coalesce("component_id", "id")
    spans_components = F.min(component) != F.max(component)
    cluster_id = F.when(spans_components, F.col("group_id")).otherwise(F.min(component))
    cluster_key = F.struct(spans_components.alias("mixed"), cluster_id.alias("name"))
    members = group_probes.select("group_id", F.explode("ids").alias("id")).join(
        components, "id", "left"
    )
    return group_probes.join(
        members.groupBy("group_id").agg(cluster_key.alias("camp")), "group_id"
    )


def _filter_cross_cluster_probes(clustered_probes: DataFrame) -> DataFrame:
    """Keep probes whose token spans multiple clusters, and add its salt bucket count as `lanes`.

    The tokens of a shared passage are mostly probed by the same groups and would generate duplicate
    candidate pairs, so only the smallest of those tokens is kept.
    """
    probes = _explode_probes(clustered_probes, "camp")
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "group_id", "early"))
        for half in ("low", "high")
    ]
    tokens = (
        probes.groupBy("token")
        .agg(
            F.array(*hash_halves).alias("probed_by"),
            F.ceil(F.count("*") / _LANE_GROUPS).alias("lanes"),
            (F.bool_or("early") & (F.min("camp") != F.max("camp"))).alias("telling"),
        )
        .where("telling")
        .groupBy("probed_by", "lanes")
        .agg(F.min("token").alias("token"))
    )
    return lookup_join(probes, tokens.drop("probed_by"), ["token"], "inner")


def _find_cross_cluster_pairs(probes: DataFrame) -> DataFrame:
    """Pair groups from different clusters that probe the same token, at least one as `early`."""
    renames = {"group_id": "rival_id", "camp": "rival_camp"}
    early_probes = probes.where("early").withColumnsRenamed(renames)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    clusters = early_probes.select("token", "rival_camp", "lanes").distinct()
    return _deduplicate_pairs(
        probes.withColumn("lane", F.pmod(F.xxhash64("group_id"), "lanes"))
        .join(clusters.select("token", "rival_camp", all_salts), ["token", "lane"])
        .where("camp <> rival_camp")
        .join(
            early_probes.select("token", "rival_camp", "rival_id"),
            ["token", "rival_camp"],
        )
    )


def _explode_probes(group_probes: DataFrame, *extra_columns: str) -> DataFrame:
    return group_probes.select(
        "group_id", *extra_columns, F.inline(F.arrays_zip("token", "early"))
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    low = F.least("group_id", "rival_id")
    high = F.greatest("group_id", "rival_id")
    return (
        pairs.where(low < high).select(low.alias("low"), high.alias("high")).distinct()
    )


def _find_intra_group_links(groups: DataFrame, percent: int) -> DataFrame:
    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                Group.of_value(value).links_inside(percent) for value in batch["group"]
            ]
            yield from pa.concat_tables(edges).combine_chunks().to_batches()

    return groups.where(F.size("group.ids") > 1).mapInArrow(
        compare_members, STAR_EDGE_SCHEMA
    )


def _links_between(
    pairs: DataFrame, groups: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    return shelves.links(shelves.assign_tiles(pairs, groups, scratch), groups, percent)
