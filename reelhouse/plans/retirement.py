"""Move movies deleted or flagged as adult at the source from the dimension to a quarantine table.

Bronze and silver retain these movies as a record of what was fetched. The dashboard reads the
dimension, so a retired movie is hidden until a later request for it succeeds.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import extract, layout
from reelhouse.plans.lake import Lake
from reelhouse.sources import documents
from reelhouse.sources.storage import staged

RETIREMENT_REASONS = (documents.NOT_FOUND, documents.ADULT)


def retire_movies(lake: Lake, day: date) -> None:
    """Move rows between the dimension and quarantine tables based on the day's request outcomes.

    An outcome in `RETIREMENT_REASONS` retires a movie unless it is already retired, and a valid
    document restores it. Failed requests are inconclusive and are ignored.

    Rows are copied before they are deleted, so an interruption can leave a row in both tables but
    never loses it. Rerunning completes the move, and the operation is idempotent.
    """
    dimension = lake.table(layout.GOLD_DIM_MOVIE).open()
    quarantine = lake.table(layout.GOLD_RETIRED_MOVIES).open()
    outcomes = documents.classify_requests(extract.read_landed_details(lake, day))
    conclusive = outcomes.where(
        F.col("outcome").isin(documents.OK, *RETIREMENT_REASONS)
    )
    with staged(
        conclusive.select("movie_id", "outcome").toDF("id", "reason")
    ) as updates:
        should_retire = F.col("reason").isin(*RETIREMENT_REASONS)
        to_retire = dimension.read().join(updates.where(should_retire), "id")
        quarantine.insert_new(to_retire.withColumn("retired_on", F.lit(day)), ["id"])
        if quarantine.files():
            retired = quarantine.read()
            valid_ids = updates.where(~should_retire).select("id")
            dimension.replace_keys(
                retired.select("id"), retired.join(valid_ids, "id", "left_semi")
            )
            quarantine.delete(valid_ids)


def exclude_retired(lake: Lake, movies: DataFrame) -> DataFrame:
    """Return the `movies` whose id is not in the quarantine table."""
    retired = lake.table(layout.GOLD_RETIRED_MOVIES).read_or_empty()
    return movies.join(retired.select("id"), "id", "left_anti")


def read_movie_states(lake: Lake) -> DataFrame:
    """Union the dimension and quarantine tables, with `state` set to 'published' or 'retired'."""
    specs_by_state = {
        "published": layout.GOLD_DIM_MOVIE,
        "retired": layout.GOLD_RETIRED_MOVIES,
    }
    published, retired = (
        lake.table(spec).read_or_empty().withColumn("state", F.lit(state))
        for state, spec in specs_by_state.items()
    )
    return published.unionByName(retired, allowMissingColumns=True)
