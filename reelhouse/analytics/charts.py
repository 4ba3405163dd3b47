"""Positions, ranks and trends in the popularity series. `charts` has its bronze columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import utc_day
from reelhouse.operators.history import latest_per_key
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordered import as_of_join, with_rank
from reelhouse.plans.catalog import REPORTING_NAMES, VERSION_ORDER
from reelhouse.plans.popular import extract_chart_entries
from reelhouse.sources.storage import materialize

BASELINE_DAYS = 7


def assign_feed_positions(pulls: DataFrame) -> DataFrame:
    """Number each chart pull's distinct rows in the order of their first appearance."""
    pull = ["owner_id", "job_date"]
    values = ["id", "title", "popularity"]
    # A pull has a fixed number of pages at most, so each can be handled by one task.
    entries = extract_chart_entries(pulls).repartition(*pull)
    firsts = entries.groupBy(*pull, *values).agg(
        F.min(F.struct("page", "place")).alias("first")
    )
    position = F.row_number().over(Window.partitionBy(*pull).orderBy("first"))
    return firsts.select(*pull, position.cast("bigint").alias("feed_position"), *values)


def filter_complete_rows(charts: DataFrame) -> DataFrame:
    """The rows that have an id, a popularity and a time, with their UTC day as `chart_date`."""
    known = F.col("id").isNotNull() & F.col("popularity").isNotNull()
    dated = charts.where(known & F.col("job_date").isNotNull())
    return dated.withColumn("chart_date", utc_day(F.col("job_date")))


def get_daily_popularity(charts: DataFrame) -> DataFrame:
    """Each movie's last popularity per region and day. A movie has one row per day and region."""
    key = ["owner_id", "id", "chart_date"]
    latest = latest_per_key(
        filter_complete_rows(charts), key, ["job_date", "popularity"]
    )
    return latest.select(*key, F.col("popularity").alias("popularidade"))


def compute_rank_changes(charts: DataFrame) -> DataFrame:
    """Each region's daily ranking, with every movie's rank on the region's previous chart day."""
    chart = ["owner_id", "chart_date"]
    readings = materialize(get_daily_popularity(charts))
    region_days = Window.partitionBy("owner_id").orderBy("chart_date")
    previous_chart = F.lag("chart_date").over(region_days).alias("previous_chart")
    # Written, the calendar has a known size; if that is small, joining it needs no shuffle.
    calendar = materialize(
        readings.select(*chart).distinct().select(*chart, previous_chart)
    )
    ranked = lookup_join(
        with_rank(readings, chart, "popularidade", "rank"), calendar, chart, "inner"
    )

    movie_days = Window.partitionBy("owner_id", "id").orderBy("chart_date")
    rank = F.col("rank").cast("int")
    last_charted = F.lag("chart_date").over(movie_days)
    stayed = last_charted == F.col("previous_chart")
    return ranked.select(
        *chart,
        "id",
        "popularidade",
        rank.alias("chart_rank"),
        F.when(stayed, F.lag(rank).over(movie_days)).alias("previous_rank"),
        last_charted.isNull().alias("is_debut"),
    )


def compute_popularity_trend(charts: DataFrame) -> DataFrame:
    """Each daily reading beside the mean of the preceding week, and their ratio as `surge`."""
    week_before = (
        Window.partitionBy("owner_id", "id")
        .orderBy("day_number")
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    return (
        get_daily_popularity(charts)
        .withColumn("day_number", F.unix_date("chart_date"))
        .select(
            "*",
            F.count("*").over(week_before).cast("int").alias("baseline_days"),
            F.avg("popularidade").over(week_before).alias("baseline_mean"),
        )
        .withColumn("surge", F.try_divide("popularidade", "baseline_mean"))
        .drop("day_number")
    )


def with_details_as_of(charts: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each chart row with its movie's status, votes and revenue as last fetched by then."""
    rows = charts.where(F.col("id").isNotNull() & F.col("job_date").isNotNull())
    rows = rows.select("owner_id", "id", "job_date", "popularity")
    versions = bronze.select("id", *VERSION_ORDER, "status", "vote_count", "revenue")
    joined = as_of_join(rows, versions, ["id"], "job_date", VERSION_ORDER)
    return joined.drop("row_id").withColumnsRenamed(REPORTING_NAMES)
