"""The dashboard's profit reports. `movies` has one row per movie, as in the gold dimension."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import split_genres
from reelhouse.operators.history import top_n_per_key
from reelhouse.operators.joins import semi_join

IdFilter = DataFrame | Collection[int]
"""Ids to filter by: a single-column DataFrame of any size, or a small collection of literals."""

_MONEY_COLUMNS = ("orcamento", "receita", "lucro")


def with_profit(movies: DataFrame) -> DataFrame:
    """Add `lucro`, revenue minus budget. An unknown amount stored as 0 counts as 0."""
    return movies.withColumn("lucro", F.col("receita") - F.col("orcamento"))


def build_profit_table(movies: DataFrame) -> DataFrame:
    """Build the dashboard's profit table for all movies."""
    columns = ["id", "titulo", "generos", "orcamento", "receita", "duracao", "lucro"]
    return with_profit(movies).select(*columns)


def filter_movies(
    movies: DataFrame,
    released: tuple[date, date] | None = None,
    collections: IdFilter | None = None,
    ids: IdFilter | None = None,
) -> DataFrame:
    """Apply the dashboard's optional filters. The `released` date range is inclusive."""
    if released is not None:
        movies = movies.where(F.col("data_lancamento").between(*released))
    for column, id_filter in (("id_colecao", collections), ("id", ids)):
        if isinstance(id_filter, DataFrame):
            movies = semi_join(movies, id_filter.toDF(column).dropna(), [column])
        elif id_filter is not None:
            movies = movies.where(F.col(column).isin(list(id_filter)))
    return movies


def slice_movies(
    movies: DataFrame,
    released: tuple[date, date] | None = None,
    collections: IdFilter | None = None,
    ids: IdFilter | None = None,
) -> DataFrame:
    """Apply `filter_movies` and return each movie's collection, release date and profit."""
    columns = ["id", "titulo", "id_colecao", "nome_colecao", "data_lancamento", "lucro"]
    return with_profit(filter_movies(movies, released, collections, ids)).select(
        *columns
    )


def find_multi_movie_collections(movies: DataFrame) -> DataFrame:
    """Return the `id_colecao` of each collection with at least two movies."""
    movie_counts = (
        movies.where(F.col("id_colecao").isNotNull()).groupBy("id_colecao").count()
    )
    return movie_counts.where(F.col("count") > 1).select("id_colecao")


def get_top_by_profit(movies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` movies by profit, breaking ties by smallest id."""
    top_movies = (
        with_profit(movies)
        .where(F.col("lucro").isNotNull())
        .orderBy(*_profit_sort_order())
        .limit(count)
    )
    rank = F.row_number().over(Window.orderBy(*_profit_sort_order()))
    return top_movies.select(rank.alias("profit_rank"), "id", "titulo", *_MONEY_COLUMNS)


def get_top_by_profit_per_year(movies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` movies by profit per release year, breaking ties by smallest id."""
    movies_with_year = with_profit(movies).withColumn(
        "release_year", F.year("data_lancamento")
    )
    valid_movies = movies_with_year.where(
        F.col("lucro").isNotNull() & F.col("release_year").isNotNull()
    )
    top_movies = top_n_per_key(
        valid_movies, ["release_year"], _profit_sort_order(), count, "profit_rank"
    )
    return top_movies.select("release_year", "profit_rank", "id", "titulo", "lucro")


def aggregate_by_collection(movies: DataFrame, recency: Column) -> DataFrame:
    """Return each collection's totals, most profitable movie and latest name by `recency`."""
    name = F.col("nome_colecao")
    profit = F.col("lucro")
    # Bitwise NOT reverses the id order, so ties are broken by smallest id.
    profit_sort_key = F.struct(profit, F.bitwise_not("id"))
    return (
        with_profit(movies)
        .where(F.col("id_colecao").isNotNull())
        .groupBy("id_colecao")
        .agg(
            F.max_by(name, F.when(name.isNotNull(), recency)).alias("nome_colecao"),
            F.count("*").alias("movies"),
            *_money_totals(),
            F.max_by("id", F.when(profit.isNotNull(), profit_sort_key)).alias(
                "best_id"
            ),
        )
    )


def aggregate_by_genre_and_year(movies: DataFrame) -> DataFrame:
    """Compute totals by genre and year, by genre, by year and overall, labeled by `grain`.

    A cube over exploded genres would count a movie once per genre in the yearly and overall totals.
    """
    # Pre-aggregate by genres and year so that only a small number of rows are exploded.
    partial_totals = (
        with_profit(movies)
        .groupBy("generos", F.year("data_lancamento").alias("year"))
        .agg(F.count("*").alias("movies"), *_money_totals())
        .select(
            "*",
            F.posexplode_outer(split_genres(F.col("generos"))).alias("place", "name"),
        )
    )
    genre_grains = ["genre_year", "genre"]
    year_grains = ["genre_year", "year"]
    grains = F.when(F.col("place") > 0, F.lit(genre_grains)).otherwise(
        F.lit([*genre_grains, "year", "total"])
    )
    grain = F.col("grain")
    return (
        partial_totals.withColumn("grain", F.explode(grains))
        .groupBy(
            grain,
            F.when(grain.isin(genre_grains), F.col("name")).alias("genre"),
            F.when(grain.isin(year_grains), F.col("year")).alias("release_year"),
        )
        .agg(F.sum("movies").alias("movies"), *_money_totals())
    )


def _profit_sort_order() -> list[Column]:
    return [F.col("lucro").desc(), F.col("id").asc()]


def _money_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MONEY_COLUMNS]
