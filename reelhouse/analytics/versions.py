"""Movie version history analytics: validity periods, vote growth and late-arriving rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import utc_day, epoch_minute, week_start
from reelhouse.operators.history import latest_per_key
from reelhouse.operators.joins import lookup_join, with_match_flag
from reelhouse.operators.ordered import with_running_values
from reelhouse.plans.catalog import VERSION_ORDER, current_versions
from reelhouse.sources.storage import materialize

TRACKED_COLUMNS = ["title", "status", "release_date", "budget", "revenue"]


def build_validity_periods(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods (`valid_from` to `valid_to`) for each movie's `TRACKED_COLUMNS`.

    The current period has a null `valid_to`. `versions` counts the fetches within each period.
    """
    movies = bronze.where(F.col("id").isNotNull()).withColumnRenamed(
        "updated_date", "valid_from"
    )
    deduped = latest_per_key(movies, ["id", "valid_from"], ["row_id"])
    versions = materialize(
        deduped.select("id", "valid_from", F.struct(*TRACKED_COLUMNS).alias("state"))
    )
    valid_from = F.col("valid_from")
    with_previous = with_running_values(
        versions,
        ["id"],
        valid_from,
        epoch_minute(valid_from),
        totals={"position": F.lit(1)},
        previous={"state_before": F.col("state")},
    )
    period_starts = materialize(
        with_previous.where(~F.col("state").eqNullSafe(F.col("state_before"))).drop(
            "state_before"
        )
    )
    # Sort descending so that the previous row holds the start of the next period.
    periods = with_running_values(
        period_starts,
        ["id"],
        -F.unix_micros(valid_from),
        -epoch_minute(valid_from),
        previous={"next": F.struct(valid_from, "position")},
    )
    version_counts = versions.groupBy("id").agg(F.count("*").alias("total"))
    return lookup_join(periods, version_counts, ["id"], "inner").select(
        "id",
        valid_from,
        F.col("next.valid_from").alias("valid_to"),
        "state.*",
        (F.coalesce("next.position", "total") - F.col("position")).alias("versions"),
    )


def compute_vote_growth(bronze: DataFrame) -> DataFrame:
    """Compute the change in each movie's vote count between consecutive observed weeks."""
    votes = bronze.where(F.col("id").isNotNull() & F.col("vote_count").isNotNull())
    votes = votes.withColumn("week_start", week_start(utc_day(F.col("updated_date"))))
    # Deduplicating to one row per movie and week bounds the size of each window partition.
    weekly_votes = latest_per_key(votes, ["id", "week_start"], VERSION_ORDER)
    window = Window.partitionBy("id").orderBy("week_start")
    return weekly_votes.select(
        "id",
        "week_start",
        F.lag("week_start").over(window).alias("previous_week"),
        F.col("vote_count").alias("votos"),
        (F.col("vote_count") - F.lag("vote_count").over(window)).alias("votes_gained"),
        F.col("vote_average").alias("media_votos"),
    ).where(F.col("previous_week").isNotNull())


def find_late_arriving_rows(bronze: DataFrame) -> DataFrame:
    """Return rows below the high-water mark of earlier days, which a daily incremental load misses.

    `leaves_stale` flags rows that are the latest version of their movie.
    """
    movies = bronze.where(F.col("id").isNotNull()).withColumn(
        "day", utc_day(F.col("landed_at"))
    )
    # One row per calendar day keeps both the unpartitioned window and the broadcast small.
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = (
        movies.groupBy("day")
        .agg(F.max("updated_date").alias("newest"))
        .select("day", F.max("newest").over(prior_days_window).alias("high_mark"))
    )
    late_rows = movies.join(F.broadcast(watermarks), "day").where(
        F.col("updated_date") < F.col("high_mark")
    )
    late_rows = late_rows.select("row_id", "id", "updated_date", "high_mark")
    return with_match_flag(
        late_rows, current_versions(bronze), ["row_id"], "leaves_stale"
    )
