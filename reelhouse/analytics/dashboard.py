"""Dashboard datasets, built only from the lake's gold tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics import profit
from reelhouse.functions.dates import utc_day
from reelhouse.operators.ordered import with_row_number
from reelhouse.plans import layout
from reelhouse.plans.lake import Lake
from reelhouse.sources.tables import TableSpec

_DISPLAY_COLUMNS = [
    "titulo",
    "generos",
    "nome_colecao",
    "data_lancamento",
    "duracao",
    "orcamento",
    "receita",
]
_MEASURES = ["votos", "media_votos", "popularidade"]


def build_dataset(
    lake: Lake,
    released: tuple[date, date] | None = None,
    collections: profit.IdFilter | None = None,
    ids: profit.IdFilter | None = None,
) -> DataFrame:
    """Build the dashboard dataset, with one row per movie that matches the optional filters.

    Each row has the movie's attributes, profit, profit rank among the filtered movies, and latest
    votes and popularity. It also counts the regions with the movie on today's chart and the
    accounts that have ever had it on a watchlist.
    """
    dim_movie = lake.table(layout.GOLD_DIM_MOVIE).read_or_empty()
    movies = profit.with_profit(
        profit.filter_movies(dim_movie, released, collections, ids)
    )
    ranks = with_row_number(
        movies.select("id", "lucro").dropna(), "lucro", "id", "profit_rank"
    )
    owner_count_specs = {
        "popular_regions": layout.GOLD_POPULAR,
        "watchlist_accounts": layout.GOLD_WATCHLIST,
    }

    dataset = movies.join(ranks.drop("lucro"), "id", "left").join(
        _read_latest_facts(lake), "id", "left"
    )
    for name, spec in owner_count_specs.items():
        dataset = dataset.join(_count_owners(lake, spec, name), "id", "left")
    return dataset.fillna(0, list(owner_count_specs)).select(
        "id", *_DISPLAY_COLUMNS, "lucro", "profit_rank", *_MEASURES, *owner_count_specs
    )


def build_period_report(lake: Lake, start_date: date, end_date: date) -> DataFrame:
    """Aggregate votes and popularity per movie over a date range, reading only those partitions."""
    run_ts = F.col("job_date")
    popularity = F.col("popularidade")
    peak_sort_key = F.when(popularity.isNotNull(), F.struct(-popularity, run_ts))
    period_stats = (
        lake.table(layout.GOLD_FACT_MOVIE)
        .read_days(start_date, end_date)
        .groupBy("id")
        .agg(
            F.count("*").alias("snapshots"),
            F.max_by("votos", run_ts).alias("votos"),
            F.max_by("media_votos", run_ts).alias("media_votos"),
            (F.max_by("votos", run_ts) - F.min_by("votos", run_ts)).alias(
                "votes_gained"
            ),
            F.avg(popularity).alias("mean_popularity"),
            F.max(popularity).alias("peak_popularity"),
            utc_day(F.min_by(run_ts, peak_sort_key)).alias("peak_date"),
        )
    )
    titles = (
        lake.table(layout.GOLD_DIM_MOVIE)
        .read_or_empty()
        .select("id", "titulo", "nome_colecao")
    )
    return titles.join(period_stats, "id", "right")


def _read_latest_facts(lake: Lake) -> DataFrame:
    """Read the latest measures for each movie.

    Every run appends a row per movie and none is ever deleted, so the last partition is sufficient.
    """
    facts = lake.table(layout.GOLD_FACT_MOVIE)
    latest_measures = [F.max_by(name, "job_date").alias(name) for name in _MEASURES]
    return facts.read(facts.partitions()[-1:]).groupBy("id").agg(*latest_measures)


def _count_owners(lake: Lake, spec: TableSpec, name: str) -> DataFrame:
    return lake.table(spec).read_or_empty().groupBy("id").agg(F.count("*").alias(name))
