"""DuckDB SQL over the archive datasets, defining the expected output of `plans.queries` replays."""

from reelhouse.sources.rules_sql import (
    ACCEPTED_EXPORT_IDS,
    ACCEPTED_PAGES,
    CLASSIFIED_REQUESTS,
    CHART_ROWS,
    CURRENT_MOVIES,
    EPISODE_HISTORY,
    MOVIE_REGISTRY_FEEDS,
    SNAPSHOT_PAGES,
    at_utc,
    change_events,
    merged_known_ids,
    iso_date,
    items,
    merged_registry,
    latest_versions,
    number_or_zero,
    utc_day,
    whole_number,
)


def _text_fields(*names: str) -> str:
    return ", ".join(f"nullif(item ->> '{name}', '') AS {name}" for name in names)


def _typed_fields(data_type: str, *names: str) -> str:
    return ", ".join(
        f"CAST(item ->> '{name}' AS {data_type}) AS {name}" for name in names
    )


def _snapshots(feed: str, *fields: str, day: str = "job_date") -> str:
    return f"""
    SELECT owner_id, {_typed_fields("BIGINT", "id")}, {", ".join(fields)}, run_date AS {day}
    FROM ({items(SNAPSHOT_PAGES)}) WHERE feed = '{feed}'"""


_TITLES = _text_fields("original_title", "title")
_NAMES = _text_fields("original_name", "name")
_RATING = _typed_fields("DOUBLE", "rating")

BRONZE_FAVORITE_MOVIES = _snapshots("favorite_movies", _TITLES)
BRONZE_NOW_PLAYING = _snapshots("now_playing", _TITLES)
BRONZE_RATED_MOVIES = _snapshots("rated_movies", _TITLES, _RATING)
BRONZE_UPCOMING = f"SELECT DISTINCT * FROM ({_snapshots('upcoming', _TITLES)})"
BRONZE_WATCHLIST_MOVIES = _snapshots("watchlist_movies", _TITLES)
BRONZE_FAVORITE_TV = _snapshots("favorite_tv", _NAMES)
BRONZE_RATED_TV = _snapshots("rated_tv", _NAMES, _RATING)
BRONZE_WATCHLIST_TV = _snapshots("watchlist_tv", _NAMES)
BRONZE_RATED_EPISODES = _snapshots(
    "rated_episodes",
    _typed_fields("BIGINT", "show_id"),
    _text_fields("name", "overview"),
    _typed_fields("BIGINT", "runtime", "episode_number"),
    _text_fields("episode_type"),
    _typed_fields("BIGINT", "season_number"),
    _typed_fields("DOUBLE", "vote_average"),
    _typed_fields("BIGINT", "vote_count"),
    _RATING,
    _text_fields("still_path"),
    iso_date("item ->> 'air_date'") + " AS air_date",
    day="data_hora_execucao",
)
EPISODE_HISTORY_READ = EPISODE_HISTORY

MOVIE_REGISTRY_MERGE = merged_registry(
    "movie_registry", ACCEPTED_PAGES, MOVIE_REGISTRY_FEEDS
)
TV_REGISTRY_MERGE = merged_registry(
    "tv_registry", ACCEPTED_PAGES, "('favorite_tv', 'rated_tv', 'watchlist_tv')"
)


def _archived_snapshots(feed: str) -> str:
    return f"SELECT * FROM list_snapshots WHERE feed = '{feed}'"


def _merged_snapshots(feed: str) -> str:
    """Build SQL that merges new snapshots into a list's history, overwriting by owner and day."""
    projection = "DISTINCT *" if feed == "upcoming" else "*"
    return f"""
    SELECT owner_id, id, nullif(original_title, '') AS original_title, nullif(title, '') AS title,
        rating, job_date
    FROM ({_archived_snapshots(feed)})
    ANTI JOIN (SELECT owner_id, feed, run_date AS job_date FROM ({SNAPSHOT_PAGES}))
        USING (owner_id, feed, job_date)
    UNION ALL SELECT {projection} FROM ({_snapshots(feed, _TITLES, _RATING)})"""


def _favorites(history: str) -> str:
    return f"""
    SELECT owner_id, id, title, min(job_date) AS add_date, max(job_date) AS last_date
    FROM ({history}) GROUP BY ALL"""


def _now_playing(history: str) -> str:
    return f"""
    SELECT DISTINCT ON (owner_id, id) owner_id, id, original_title, title, job_date AS last_date
    FROM ({history})
    ORDER BY job_date DESC, original_title DESC NULLS LAST, title DESC NULLS LAST"""


def _rated(history: str) -> str:
    return f"""
    SELECT DISTINCT ON (owner_id, id) * FROM (
        SELECT owner_id, id, original_title, title, rating, min(job_date) AS rated_date
        FROM ({history}) GROUP BY ALL)
    ORDER BY rated_date DESC, original_title DESC NULLS LAST, title DESC NULLS LAST,
        rating DESC NULLS LAST"""


def watchlist(history: str, title: str) -> str:
    """Build SQL for each watchlist entry's last seen date and latest title, aliased as `title`."""
    return f"""
    SELECT DISTINCT ON (owner_id, id) owner_id, id, title AS {title}, job_date AS last_date
    FROM ({history}) ORDER BY job_date DESC, title DESC NULLS LAST"""


SILVER_FAVORITES = _favorites(_archived_snapshots("favorite_movies"))
SILVER_NOW_PLAYING = _now_playing(_archived_snapshots("now_playing"))
SILVER_RATED = _rated(_archived_snapshots("rated_movies"))
SILVER_WATCHLIST = watchlist(_archived_snapshots("watchlist_movies"), "title")
GOLD_WATCHLIST = watchlist(_archived_snapshots("watchlist_movies"), "titulo")
FAVORITES_DAILY_RUN = _favorites(_merged_snapshots("favorite_movies"))
NOW_PLAYING_DAILY_RUN = _now_playing(_merged_snapshots("now_playing"))
RATED_DAILY_RUN = _rated(_merged_snapshots("rated_movies"))
WATCHLIST_DAILY_RUN = watchlist(_merged_snapshots("watchlist_movies"), "titulo")

BRONZE_POPULAR = f"""
    SELECT * FROM popular_history
    UNION ALL
    SELECT * EXCLUDE (first_place) FROM ({CHART_ROWS})
    ANTI JOIN popular_history USING (owner_id, job_date)"""

SILVER_POPULAR = """
    SELECT owner_id, id, title AS titulo, popularity AS popularidade, job_date
    FROM popular_history WHERE job_date IS NOT NULL"""


def daily_chart(source: str, today: str) -> str:
    """Build SQL for the latest record per region and movie in `source` on the date `today`."""
    return f"""
    SELECT owner_id, id, title AS titulo, popularity AS popularidade, {today} AS job_date
    FROM {source} s WHERE {utc_day("s.job_date")} = {today}
    QUALIFY row_number() OVER (PARTITION BY owner_id, id
        ORDER BY s.job_date DESC, popularity DESC NULLS LAST, title DESC NULLS LAST) = 1"""


GOLD_POPULAR_TODAY = daily_chart("popular_history", "DATE '2025-05-31'")
POPULAR_DAILY_RUN = daily_chart(
    f"({BRONZE_POPULAR})",
    f"(SELECT {utc_day('max(run_ts)')} FROM feed_pages WHERE feed = 'popular')",
)

BRONZE_ID_EXPORT = merged_known_ids(ACCEPTED_EXPORT_IDS)

EXPORT_STAGING_LOAD = f"""
    SELECT DISTINCT id, 'daily_dump' AS source_type,
        {at_utc("export_date", "09:00")} AS data_processamento
    FROM ({ACCEPTED_EXPORT_IDS}) WHERE export_date = (SELECT max(export_date) FROM export_lines)"""

CHANGE_FEED_IDS = f"""
    SELECT run_date, id, run_date - 1 AS start_date, count(*) AS mentions
    FROM ({change_events(ACCEPTED_PAGES)}) GROUP BY ALL"""

DETAIL_FETCH_OUTCOMES = f"""
    SELECT movie_id, run_date, outcome, http_status, retried FROM ({CLASSIFIED_REQUESTS})"""

DETAIL_FLATTEN = f"""
    SELECT movie_id AS id,
        doc ->> 'backdrop_path' AS backdrop_path,
        {whole_number("doc ->> '$.belongs_to_collection.id'")} AS id_collection,
        doc ->> '$.belongs_to_collection.name' AS name_collection,
        doc ->> '$.belongs_to_collection.poster_path' AS poster_path_collection,
        doc ->> '$.belongs_to_collection.backdrop_path' AS backdrop_path_collection,
        {number_or_zero("budget", "BIGINT")} AS budget,
        list_aggregate(json_extract_string(doc, '$.genres[*].name'), 'string_agg', ', ')
            AS genres_name,
        doc ->> 'homepage' AS homepage,
        doc ->> 'imdb_id' AS imdb_id,
        doc ->> 'original_language' AS original_language,
        doc ->> 'original_title' AS original_title,
        doc ->> 'overview' AS overview,
        {number_or_zero("popularity", "DOUBLE")} AS popularity,
        doc ->> 'poster_path' AS poster_path,
        {iso_date("doc ->> 'release_date'")} AS release_date,
        {number_or_zero("revenue", "BIGINT")} AS revenue,
        {number_or_zero("runtime", "BIGINT")} AS runtime,
        doc ->> 'status' AS status,
        doc ->> 'title' AS title,
        {number_or_zero("vote_average", "DOUBLE")} AS vote_average,
        {number_or_zero("vote_count", "BIGINT")} AS vote_count,
        {at_utc("run_date", "09:30")} AS updated_date
    FROM ({CLASSIFIED_REQUESTS}) WHERE outcome = 'ok'"""


def _applied_fetches(known_since: str) -> str:
    """Build SQL for the fetches applied to bronze: changed movies and each missing movie's first.

    `known_since` is a query returning (id, day), where `day` is the date the ID became known.
    """
    return f"""
    SELECT * EXCLUDE (changed) FROM (
        SELECT f.*, c.id IS NOT NULL AS changed
        FROM ({DETAIL_FLATTEN}) f
        LEFT JOIN ({CHANGE_FEED_IDS}) c ON c.id = f.id AND c.run_date = {utc_day("f.updated_date")}
        WHERE c.id IS NOT NULL OR NOT EXISTS (FROM movie_details m WHERE m.id = f.id) AND EXISTS (
            FROM ({known_since}) k(id, day)
            WHERE k.id = f.id AND k.day <= {utc_day("f.updated_date")}))
    QUALIFY changed OR updated_date = min(updated_date) OVER (PARTITION BY id)"""


_ALWAYS_KNOWN = "SELECT id, DATE '0001-01-01' FROM known_ids"
_KNOWN_OR_EXPORTED = (
    f"{_ALWAYS_KNOWN} UNION SELECT id, export_date FROM ({ACCEPTED_EXPORT_IDS})"
)

BRONZE_DETAILS = f"""
    WITH last_fetch AS (
        SELECT *, min(updated_date) OVER (PARTITION BY id) AS first_fetched
        FROM ({_applied_fetches(_ALWAYS_KNOWN)})
        QUALIFY updated_date = max(updated_date) OVER (PARTITION BY id)
    )
    SELECT * EXCLUDE (row_id, landed_at) FROM movie_details ANTI JOIN last_fetch USING (id)
    UNION ALL BY NAME
    SELECT f.* EXCLUDE (first_fetched), coalesce(m.job_date, f.first_fetched) AS job_date
    FROM last_fetch f LEFT JOIN movie_details m ON m.id = f.id"""

DETAILS_BACKFILL_RESUME = f"""
    WITH loaded AS (
        SELECT DISTINCT ON (id) id, {utc_day("updated_date")} AS loaded_on, title
        FROM ({DETAIL_FLATTEN}) ORDER BY updated_date
    )
    SELECT id, loaded_on, (
            SELECT count(DISTINCT run_date) FROM detail_responses
            WHERE run_date <= coalesce(loaded_on, DATE '9999-12-31')) AS days_tried, title
    FROM known_ids ANTI JOIN movie_details USING (id) LEFT JOIN loaded USING (id)"""


def _silver(bronze: str) -> str:
    base_url = "'https://images.example/t/p/original'"
    return f"""
    SELECT id, id_collection AS id_colecao,
        'https://titles.example/pt/title/' || nullif(imdb_id, '') AS imdb_url,
        original_title AS titulo_original, title AS titulo, name_collection AS nome_colecao,
        genres_name AS generos, overview AS sinopse, runtime AS duracao, budget AS orcamento,
        revenue AS receita, status AS status_lancamento, release_date AS data_lancamento,
        original_language AS idioma_original, vote_count AS votos, vote_average AS media_votos,
        popularity AS popularidade, {base_url} || backdrop_path AS url_backdrop,
        {base_url} || backdrop_path_collection AS url_backdrop_colecao,
        {base_url} || poster_path AS url_poster,
        {base_url} || poster_path_collection AS url_poster_colecao,
        homepage, job_date, updated_date
    FROM ({bronze})"""


_IN_FIRST_LOAD = "landed_at < TIMESTAMPTZ '2025-05-15 00:00:00+00'"
_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
SILVER_DETAILS = _silver(latest_versions(f"""(
    SELECT * FROM movie_details
    WHERE {_IN_FIRST_LOAD} AND updated_date >= {_EPOCH} OR updated_date >= (
        SELECT greatest(max(updated_date), {_EPOCH}) FROM movie_details
        WHERE id IS NOT NULL AND {_IN_FIRST_LOAD}))"""))

# Each run loads the landed rows at or after silver's high watermark. That equals the maximum
# `updated_date` landed by the previous run, so each increment can be computed independently.
SILVER_MAINTENANCE_RUN = f"""
    WITH runs(run_number, since, until) AS (
        VALUES (1, TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2025-05-30 00:00:00+00'),
            (2, TIMESTAMPTZ '2025-05-30 00:00:00+00', TIMESTAMPTZ '2025-05-31 00:00:00+00'),
            (3, TIMESTAMPTZ '2025-05-31 00:00:00+00', TIMESTAMPTZ 'infinity')
    ), versions AS (
        FROM movie_details WHERE id IS NOT NULL
    ), increments AS (
        SELECT v.*, run_number AS taken_in FROM versions v JOIN runs ON v.landed_at < until
        WHERE v.updated_date >= (
            SELECT greatest(max(updated_date), {_EPOCH}) FROM versions WHERE landed_at < since)
    )
    SELECT DISTINCT ON (run_number, id) run_number, id, title AS titulo, budget AS orcamento,
        revenue AS receita, vote_count AS votos, popularity AS popularidade, job_date, updated_date
    FROM increments JOIN runs ON taken_in <= run_number
    ORDER BY taken_in DESC, updated_date DESC, row_id DESC"""

CATALOG_RETIRE_RUN = f"""
    WITH retired AS (
        SELECT movie_id AS id, arg_min(outcome, run_date) AS reason, min(run_date) AS retired_on
        FROM (
            SELECT *, max(run_date) FILTER (outcome = 'ok') OVER (PARTITION BY movie_id) AS last_ok
            FROM ({CLASSIFIED_REQUESTS}))
        WHERE outcome IN ('not_found', 'adult') AND (last_ok IS NULL OR run_date > last_ok)
        GROUP BY ALL
    )
    SELECT id, title AS titulo, updated_date, if(reason IS NULL, 'published', 'retired') AS state,
        reason, retired_on
    FROM ({CURRENT_MOVIES}) LEFT JOIN retired USING (id)"""

GOLD_DIM_MOVIE = f"""
    SELECT id, id_colecao, titulo, titulo_original, status_lancamento, nome_colecao,
        data_lancamento, idioma_original, generos, sinopse, homepage, orcamento, receita, duracao,
        imdb_url, url_poster, url_backdrop, url_backdrop_colecao, url_poster_colecao, updated_date
    FROM ({_silver(CURRENT_MOVIES)})"""

GOLD_FACT_MOVIE = """
    SELECT DISTINCT ON (id, run_ts) id, vote_count AS votos, vote_average AS media_votos,
        popularity AS popularidade, run_ts AS job_date
    FROM movie_details JOIN (
        VALUES (TIMESTAMPTZ '2025-05-30 10:00:00+00'), (TIMESTAMPTZ '2025-05-31 10:00:00+00'),
            (TIMESTAMPTZ '2025-06-01 10:00:00+00')) runs(run_ts) ON landed_at < run_ts
    WHERE id IS NOT NULL ORDER BY updated_date DESC, row_id DESC"""

# Assumes all archived versions predate the first run.
CATALOG_DAILY_RUN = f"""
    WITH versions AS (
        SELECT * FROM movie_details
        UNION ALL BY NAME
        ({_applied_fetches(_KNOWN_OR_EXPORTED)})
    ), runs AS (
        SELECT DISTINCT {at_utc("run_date", "09:30")} AS run_ts FROM detail_responses
    ), facts AS (
        SELECT DISTINCT ON (id, run_ts) id, run_ts, vote_count, vote_average, popularity
        FROM versions JOIN runs ON updated_date <= run_ts ORDER BY updated_date DESC, row_id DESC
    )
    SELECT id, run_ts AS job_date, f.vote_count AS votos, f.vote_average AS media_votos,
        f.popularity AS popularidade, title AS titulo, budget AS orcamento, revenue AS receita,
        updated_date
    FROM facts f JOIN ({latest_versions("versions")}) USING (id)"""


def _row_counts(outputs: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{job}' AS job, count(*) AS row_count FROM ({query})"
        for job, query in outputs.items()
    )


_LISTS = (
    "favorite_movies",
    "rated_movies",
    "watchlist_movies",
    "now_playing",
    "upcoming",
    "favorite_tv",
    "rated_tv",
    "watchlist_tv",
)
_CATALOG = "SELECT DISTINCT id FROM bronze WHERE id IS NOT NULL"
_EPISODES = f"""
    SELECT * FROM ({EPISODE_HISTORY})
    ANTI JOIN (
        SELECT owner_id, run_date AS data_hora_execucao FROM ({SNAPSHOT_PAGES})
        WHERE feed = 'rated_episodes') USING (owner_id, data_hora_execucao)
    UNION ALL {BRONZE_RATED_EPISODES}"""
_JOB_OUTPUTS = {
    **{f"bronze_{feed}": _merged_snapshots(feed) for feed in _LISTS},
    "bronze_rated_episodes": _EPISODES,
    "bronze_id_export": BRONZE_ID_EXPORT,
    "bronze_details": "FROM bronze",
    "bronze_popular": BRONZE_POPULAR,
    "silver_details": _CATALOG,
    "silver_popular": f"FROM ({BRONZE_POPULAR}) WHERE job_date IS NOT NULL",
    "silver_favorites": FAVORITES_DAILY_RUN,
    "silver_now_playing": NOW_PLAYING_DAILY_RUN,
    "silver_rated": RATED_DAILY_RUN,
    "silver_watchlist": WATCHLIST_DAILY_RUN,
    "gold_dim_movie": _CATALOG,
    "gold_fact_movie": _CATALOG,
    "gold_popular_today": daily_chart(f"({BRONZE_POPULAR})", "DATE '2025-06-01'"),
    "gold_watchlist": WATCHLIST_DAILY_RUN,
}

# The first three CTEs shadow the landed datasets, filtering them to the run date.
ALL_JOBS_DAILY_RUN = f"""
    WITH export_lines AS (FROM main.export_lines WHERE export_date = DATE '2025-06-01'),
    feed_pages AS (FROM main.feed_pages WHERE {utc_day("run_ts")} = DATE '2025-06-01'),
    detail_responses AS (FROM main.detail_responses WHERE run_date = DATE '2025-06-01'),
    bronze AS (
        SELECT id FROM movie_details
        UNION ALL
        SELECT id FROM ({_applied_fetches(_KNOWN_OR_EXPORTED)}) ANTI JOIN movie_details USING (id)
    )
    {_row_counts(_JOB_OUTPUTS)}"""

DASHBOARD_REFRESH_RUN = f"""
    WITH versions AS (
        SELECT * FROM movie_details UNION ALL BY NAME ({_applied_fetches(_KNOWN_OR_EXPORTED)})
    ), charted AS ({POPULAR_DAILY_RUN}), listed AS ({WATCHLIST_DAILY_RUN})
    SELECT id, titulo, generos, nome_colecao, data_lancamento, duracao, orcamento, receita,
        receita - orcamento AS lucro,
        CASE WHEN lucro IS NOT NULL THEN row_number() OVER (ORDER BY lucro DESC NULLS LAST, id) END
            AS profit_rank,
        votos, media_votos, popularidade,
        (SELECT count(*) FROM charted WHERE charted.id = m.id) AS popular_regions,
        (SELECT count(*) FROM listed WHERE listed.id = m.id) AS watchlist_accounts
    FROM ({_silver(latest_versions("versions"))}) m
    WHERE EXISTS (FROM detail_responses)"""

FACT_PERIOD_REPORT = f"""
    WITH facts AS (
        SELECT DISTINCT ON (id, day) id, day, vote_count, vote_average, popularity
        FROM movie_details JOIN (SELECT DATE '2025-05-01' + range::INT AS day FROM range(31))
            ON landed_at < {at_utc("day", "10:00")}
        ORDER BY updated_date DESC, row_id DESC
    )
    SELECT id, title AS titulo, name_collection AS nome_colecao, count(*) AS snapshots,
        last(f.vote_count ORDER BY day) AS votos, last(f.vote_average ORDER BY day) AS media_votos,
        votos - first(f.vote_count ORDER BY day) AS votes_gained,
        avg(f.popularity) AS mean_popularity, max(f.popularity) AS peak_popularity,
        first(day ORDER BY f.popularity DESC, day) FILTER (f.popularity IS NOT NULL) AS peak_date
    FROM facts f JOIN ({CURRENT_MOVIES}) USING (id) GROUP BY id, title, name_collection"""
