"""ID registries that track the first seen date and source lists of each movie or show."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import leading_date
from reelhouse.functions.dates import earliest_date
from reelhouse.functions.text import add_tags, lookup_value
from reelhouse.operators import history
from reelhouse.plans import layout
from reelhouse.plans.lake import Lake
from reelhouse.sources import feeds, pages
from reelhouse.sources.feeds import Feed
from reelhouse.sources.tables import TableSpec

_SIGHTING = {"id": "bigint", "run_date": "date", "tag": "string"}


@dataclass(frozen=True)
class Registry:
    """A registry table and its mapping of feed names to source tags.

    Every update rewrites the full table. When several lists are loaded, each writes its IDs to its
    own staging table with `note`, and `merge_noted` then merges them all in a single rewrite.
    """

    spec: TableSpec
    tags: Mapping[str, str]

    @property
    def name(self) -> str:
        return self.spec.name.rpartition("/")[2]

    @property
    def feeds(self) -> list[Feed]:
        """The feeds whose IDs this registry tracks."""
        return [feed for feed in feeds.LISTS if feed.name in self.tags]

    def read(self, lake: Lake) -> DataFrame:
        """Read the registry and parse its dates. Only a missing table is treated as empty."""
        stored = lake.table(self.spec).read_or_empty()
        return stored.withColumn(
            "insertion_date", leading_date(F.col("insertion_date"))
        )

    def sightings(self, parsed_pages: DataFrame) -> DataFrame:
        """Return an (`id`, `run_date`, `tag`) observation for each page item with a non-null ID."""
        items = pages.items(parsed_pages).where(F.col("id").isNotNull())
        return items.select(
            "id", "run_date", lookup_value(F.col("feed"), self.tags).alias("tag")
        )

    def register(self, lake: Lake, parsed_pages: DataFrame) -> None:
        """Upsert the IDs on these pages. The operation is idempotent and order-independent."""
        with lake.drafting(self.spec) as draft:
            self._rewrite(draft, self.sightings(parsed_pages))

    def inbox(self, feed: Feed) -> TableSpec:
        """Return the spec of the staging table that holds a feed's unmerged observations."""
        return TableSpec(f"bronze/sightings/{feed.name}", _SIGHTING, versioned=True)

    def note(self, lake: Lake, feed: Feed, parsed_pages: DataFrame) -> None:
        """Stage a feed's deduplicated IDs for the next `merge_noted` call from any application."""
        deduped = history.first_seen(
            self.sightings(parsed_pages), ["id", "tag"], "run_date", "day"
        )
        lake.table(self.inbox(feed)).append(
            deduped.withColumnRenamed("day", "run_date")
        )

    def merge_noted(self, lake: Lake) -> None:
        """Merge all staged observations in a single rewrite, or do nothing if there are none.

        Staging tables are cleared only after the registry is published. A failure in between is
        safe, because merging an observation is idempotent.
        """
        pending_specs = [
            spec for spec in map(self.inbox, self.feeds) if lake.table(spec).files()
        ]
        if not pending_specs:
            return
        with lake.drafting(self.spec, *pending_specs) as draft:
            staging_tables = [draft.table(spec) for spec in pending_specs]
            self._rewrite(
                draft,
                reduce(DataFrame.union, [table.read() for table in staging_tables]),
            )
            for table in staging_tables:
                table.clear()

    def update(self, lake: Lake, day: date | None = None) -> None:
        """Merge the accepted pulls of all the registry's feeds in a single rewrite."""
        pulls = pages.read_pulls(lake.pages(self.feeds, day), feeds.ID_ITEM)
        self.register(lake, pages.get_accepted_pages(pulls))

    def _rewrite(self, lake: Lake, observations: DataFrame) -> None:
        lake.table(self.spec).replace(merge_sightings(self.read(lake), observations))


MOVIES = Registry(
    layout.MOVIE_REGISTRY,
    {
        "favorite_movies": "favorites",
        "rated_movies": "rated",
        "now_playing": "now_playing",
        "upcoming": "upcoming",
    },
)
SHOWS = Registry(
    layout.TV_REGISTRY,
    {
        "favorite_tv": "favorites_tv",
        "rated_tv": "rated_tv",
        "watchlist_tv": "watchlist_tv",
    },
)


def get_registry(feed: Feed) -> Registry | None:
    """Return the registry for a feed's IDs, if any. The movie watchlist and episodes have none."""
    return next(
        (registry for registry in (MOVIES, SHOWS) if feed.name in registry.tags), None
    )


def merge_sightings(registry: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert (`id`, `run_date`, `tag`) observations into a registry.

    New IDs are inserted with their first seen date and tags. Existing IDs gain the new tags and
    keep the earlier date. Rows with no matching observation are unchanged.
    """
    updates = observations.groupBy("id").agg(
        F.min("run_date").alias("first_seen"), F.collect_set("tag").alias("tags")
    )
    return entries(
        registry.withColumn("known", F.lit(True)).join(updates, "id", "full")
    )


def entries(joined: DataFrame) -> DataFrame:
    """Build registry rows by merging `first_seen` and `tags` with the stored values, if `known`."""
    first_seen = F.col("first_seen")
    tags = F.col("tags")
    stored_tags = F.col("source_types")
    return joined.select(
        "id",
        F.when(F.col("known"), earliest_date(F.col("insertion_date"), first_seen))
        .otherwise(first_seen)
        .alias("insertion_date"),
        F.when(tags.isNull(), stored_tags)
        .otherwise(add_tags(stored_tags, tags))
        .alias("source_types"),
    )
