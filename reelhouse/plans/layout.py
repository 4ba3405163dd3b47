"""Table definitions for the lake. Silver and gold use the dashboard's Portuguese column names."""

from functools import partial

from reelhouse.sources import feeds, schemas
from reelhouse.sources.feeds import Feed
from reelhouse.sources.tables import (
    SEMICOLON_CSV,
    TableSpec,
    by_compact_date,
    by_date,
    by_month,
    by_utc_day,
)

EPISODE_RECORD = {
    **feeds.EPISODE_ITEM,
    "air_date": "date",
    "data_hora_execucao": "date",
}

# Tables with mutable rows are versioned. The others are plain folders.
_versioned_spec = partial(TableSpec, versioned=True)


def daily_files_spec(feed: Feed) -> TableSpec:
    """Return the spec for a list's snapshots: one CSV partition per day, shared by all owners."""
    if feed is feeds.RATED_EPISODES:
        schema = EPISODE_RECORD
        date_col = "data_hora_execucao"
    else:
        schema = {**feed.item, "job_date": "date"}
        date_col = "job_date"
    return TableSpec(
        f"bronze/{feed.name}",
        {"owner_id": "bigint", **schema},
        by_compact_date(date_col),
        cluster_by=["owner_id"],
        format=SEMICOLON_CSV,
        # Episode records include public votes, which change from day to day.
        recurring=feed is not feeds.RATED_EPISODES,
    )


MOVIE_REGISTRY = _versioned_spec(
    "bronze/movie_registry", schemas.REGISTRY, format=SEMICOLON_CSV
)
TV_REGISTRY = _versioned_spec(
    "bronze/tv_registry", schemas.REGISTRY, format=SEMICOLON_CSV
)

BRONZE_IDS = TableSpec("bronze/movie_ids", schemas.KNOWN_IDS)

# `row_id` breaks ties between versions of a movie in imported history. It is null for fetched rows.
BRONZE_DETAILS = _versioned_spec(
    "bronze/movie_details",
    {**schemas.MOVIE, "row_id": "bigint"},
    by_utc_day("job_date"),
    cluster_by=["updated_date", "id"],
)

BRONZE_POPULAR = TableSpec(
    "bronze/popular", schemas.POPULAR_HISTORY, by_utc_day("job_date")
)

SILVER_DETAILS = _versioned_spec(
    "silver/movie_details",
    {
        "id": "bigint",
        "id_colecao": "bigint",
        "imdb_url": "string",
        "titulo_original": "string",
        "titulo": "string",
        "nome_colecao": "string",
        "generos": "string",
        "sinopse": "string",
        "duracao": "bigint",
        "orcamento": "bigint",
        "receita": "bigint",
        "status_lancamento": "string",
        "data_lancamento": "date",
        "idioma_original": "string",
        "votos": "bigint",
        "media_votos": "double",
        "popularidade": "double",
        "url_backdrop": "string",
        "url_backdrop_colecao": "string",
        "url_poster": "string",
        "url_poster_colecao": "string",
        "homepage": "string",
        "job_date": "timestamp",
        "updated_date": "timestamp",
    },
    by_utc_day("job_date"),
    cluster_by=["updated_date", "id"],
)

_ENTRY_KEY_COLUMNS = {"owner_id": "bigint", "id": "bigint"}
_TITLE_COLUMNS = {"original_title": "string", "title": "string"}
_POPULARITY_COLUMNS = {
    **_ENTRY_KEY_COLUMNS,
    "titulo": "string",
    "popularidade": "double",
}

SILVER_POPULAR = _versioned_spec(
    "silver/popular",
    {**_POPULARITY_COLUMNS, "job_date": "timestamp"},
    by_utc_day("job_date"),
)
SILVER_FAVORITES = _versioned_spec(
    "silver/favorites",
    {**_ENTRY_KEY_COLUMNS, "title": "string", "add_date": "date", "last_date": "date"},
    by_month("last_date"),
)
SILVER_NOW_PLAYING = _versioned_spec(
    "silver/now_playing",
    {**_ENTRY_KEY_COLUMNS, **_TITLE_COLUMNS, "last_date": "date"},
    by_month("last_date"),
)
SILVER_RATED = _versioned_spec(
    "silver/rated",
    {**_ENTRY_KEY_COLUMNS, **_TITLE_COLUMNS, "rating": "double", "rated_date": "date"},
    by_month("rated_date"),
)
SILVER_WATCHLIST = _versioned_spec(
    "silver/watchlist",
    {**_ENTRY_KEY_COLUMNS, "title": "string", "last_date": "date"},
    by_month("last_date"),
)


def _silver_columns(*names: str) -> schemas.Columns:
    return {name: SILVER_DETAILS.columns[name] for name in names}


GOLD_DIM_MOVIE = _versioned_spec(
    "gold/dim_movie",
    _silver_columns(
        "id",
        "id_colecao",
        "titulo",
        "titulo_original",
        "status_lancamento",
        "nome_colecao",
        "data_lancamento",
        "idioma_original",
        "generos",
        "sinopse",
        "homepage",
        "orcamento",
        "receita",
        "duracao",
        "imdb_url",
        "url_poster",
        "url_backdrop",
        "url_backdrop_colecao",
        "url_poster_colecao",
        "updated_date",
    ),
    by_utc_day("updated_date"),
    cluster_by=["id"],
)
GOLD_RETIRED_MOVIES = _versioned_spec(
    "gold/retired_movies",
    {**GOLD_DIM_MOVIE.columns, "reason": "string", "retired_on": "date"},
    by_date("retired_on"),
    cluster_by=["id"],
)
GOLD_FACT_MOVIE = TableSpec(
    "gold/fact_movie",
    _silver_columns("id", "votos", "media_votos", "popularidade", "job_date"),
    by_utc_day("job_date"),
    cluster_by=["id"],
)
GOLD_POPULAR = _versioned_spec(
    "gold/popular_today",
    {**_POPULARITY_COLUMNS, "job_date": "date"},
    by_date("job_date"),
)
GOLD_WATCHLIST = _versioned_spec(
    "gold/watchlist", {**_ENTRY_KEY_COLUMNS, "titulo": "string", "last_date": "date"}
)
