"""DuckDB reference SQL for the exact queries in `analytics.queries`, run against the archive."""

from reelhouse.plans.queries_sql import DETAIL_FLATTEN
from reelhouse.sources.rules_sql import (
    ACCEPTED_PAGES,
    CLASSIFIED_REQUESTS,
    CHART_ROWS,
    CURRENT_MOVIES,
    CURRENT_RATINGS,
    EPISODE_HISTORY,
    EXPORTED_LINES,
    MOVIE_REGISTRY_FEEDS,
    PAGES,
    PERSONAL_FEEDS,
    SNAPSHOT_PAGES,
    REGISTRY_TAG_EXPR,
    current_entries,
    iso_date,
    items,
    json_object,
    utc_day,
)
from reelhouse.sources.schemas import MOVIE

_MOVIES = f"""(
    SELECT *, revenue - budget AS lucro, CAST(year(release_date) AS INT) AS release_year,
        list_filter(list_distinct(string_split(genres_name, ', ')), lambda g: g <> '') AS genres
    FROM ({CURRENT_MOVIES}))"""
_EACH_GENRE = "unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END)"
_MONEY = """count(*) AS movies, CAST(sum(budget) AS BIGINT) AS orcamento,
    CAST(sum(revenue) AS BIGINT) AS receita, CAST(sum(revenue - budget) AS BIGINT) AS lucro"""

REPORT_PROFIT = f"""
    SELECT id, title AS titulo, genres_name AS generos, budget AS orcamento, revenue AS receita,
        runtime AS duracao, lucro
    FROM {_MOVIES}"""

REPORT_SLICE = f"""
    SELECT id, title AS titulo, id_collection AS id_colecao, name_collection AS nome_colecao,
        release_date AS data_lancamento, lucro
    FROM (FROM {_MOVIES} QUALIFY count(id_collection) OVER (PARTITION BY id_collection) > 1)
    WHERE release_date BETWEEN DATE '1990-01-01' AND DATE '2025-05-31'
        AND id IN (SELECT id FROM movie_registry)"""

REPORT_TOP_PROFIT = f"""
    SELECT CAST(row_number() OVER (ORDER BY lucro DESC, id) AS INT) AS profit_rank, id,
        title AS titulo, budget AS orcamento, revenue AS receita, lucro
    FROM {_MOVIES} WHERE lucro IS NOT NULL QUALIFY profit_rank <= 10"""

TOP_PROFIT_PER_YEAR = f"""
    SELECT release_year,
        CAST(row_number() OVER (PARTITION BY release_year ORDER BY lucro DESC, id) AS INT)
            AS profit_rank,
        id, title AS titulo, lucro
    FROM {_MOVIES} WHERE lucro IS NOT NULL AND release_year IS NOT NULL QUALIFY profit_rank <= 10"""

COLLECTION_PROFIT = f"""
    SELECT id_collection AS id_colecao,
        first(name_collection ORDER BY updated_date DESC, row_id DESC)
            FILTER (name_collection IS NOT NULL) AS nome_colecao,
        {_MONEY},
        first(id ORDER BY m.lucro DESC, id) FILTER (m.lucro IS NOT NULL) AS best_id
    FROM {_MOVIES} m WHERE id_collection IS NOT NULL GROUP BY id_collection"""

GENRE_YEAR_PROFIT = f"""
    WITH by_genre AS (SELECT *, {_EACH_GENRE} AS genre FROM {_MOVIES})
    SELECT 'genre_year' AS grain, genre, release_year, {_MONEY} FROM by_genre GROUP BY ALL
    UNION ALL SELECT 'genre', genre, NULL, {_MONEY} FROM by_genre GROUP BY genre
    UNION ALL SELECT 'year', NULL, release_year, {_MONEY} FROM {_MOVIES} GROUP BY release_year
    UNION ALL SELECT 'total', NULL, NULL, {_MONEY} FROM {_MOVIES} HAVING count(*) > 0"""

_BLANKS = {
    "title": "''",
    "original_title": "''",
    "overview": "''",
    "genres_name": "''",
    "original_language": "''",
    "status": "''",
    "imdb_id": "''",
    "homepage": "''",
    "poster_path": "''",
    "backdrop_path": "''",
    "release_date": "NULL",
    "budget": "0",
    "revenue": "0",
    "runtime": "0",
}
CATALOG_COMPLETENESS = f"WITH movies AS ({CURRENT_MOVIES})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count(*) AS movies, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name} = {blank}) AS blank_count,
        count(DISTINCT nullif({name}, {blank})) AS distinct_count
    FROM movies""" for name, blank in _BLANKS.items())

DETAILS_DUPLICATE_IDS = (
    "SELECT id, count(*) AS qtd FROM movie_details GROUP BY id HAVING qtd > 1"
)

DUPLICATE_MOVIE_GROUPS = f"""
    WITH RECURSIVE movies AS (
        SELECT id, nullif(imdb_id, '') AS imdb_id, release_date,
            nullif(trim(lower(original_title), ' '), '') AS title
        FROM ({CURRENT_MOVIES})
    ), links AS (
        SELECT a.id AS a, b.id AS b FROM movies a JOIN movies b USING (imdb_id)
        UNION SELECT a.id, b.id FROM movies a JOIN movies b USING (release_date, title)
    ), reached(id, other) AS (
        SELECT a, b FROM links
        UNION SELECT id, b FROM reached JOIN links ON a = other
    )
    SELECT id, min(other) AS group_id, count(*) AS group_size
    FROM reached GROUP BY id HAVING group_size > 1"""

PULL_AUDIT = f"""
    SELECT feed, run_date, count(DISTINCT owner_id) AS owners,
        count(DISTINCT (owner_id, run_ts)) AS pulls, count(*) AS page_count,
        any_value(landed) - count(*) AS redelivered, count(*) FILTER (NOT good) AS bad_pages,
        count(DISTINCT (owner_id, run_ts)) FILTER (NOT good) AS bad_pulls,
        CAST(sum(entries) AS BIGINT) AS entries
    FROM ({PAGES})
    JOIN (SELECT feed, {utc_day("run_ts")} AS run_date, count(*) AS landed
        FROM feed_pages GROUP BY ALL) USING (feed, run_date)
    GROUP BY feed, run_date"""

PULLS_TO_REPEAT = f"""
    WITH pulls AS (
        SELECT owner_id, feed, run_date, run_ts, list(page) AS landed,
            coalesce(list(page) FILTER (good), []) AS good_pages,
            min(page) FILTER (NOT good) AS first_bad
        FROM ({PAGES}) GROUP BY ALL
    ), served AS (
        SELECT owner_id, feed, run_date FROM ({ACCEPTED_PAGES})
        UNION SELECT owner_id, feed, run_date FROM pulls
        WHERE feed = 'popular' AND list_min(landed) > 54
    )
    SELECT owner_id, feed, run_date, count(*) OVER day AS pulls, run_ts AS last_run,
        CASE WHEN feed = 'popular' THEN first_bad ELSE list_min(list_filter(
            range(1, len(good_pages) + 2), lambda p: NOT list_contains(good_pages, p))) END
            AS failed_page,
        CASE WHEN list_contains(landed, failed_page) THEN 'unreadable' ELSE 'missing' END AS problem
    FROM pulls ANTI JOIN served USING (owner_id, feed, run_date)
    WINDOW day AS (PARTITION BY owner_id, feed, run_date) QUALIFY run_ts = max(run_ts) OVER day"""

EXPORT_FILE_AUDIT = f"""
    SELECT export_date, file_id, count(*) AS lines, count(*) FILTER (NOT is_object) AS bad_lines,
        count(DISTINCT id) AS ids,
        count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM known_ids)) AS new_ids,
        bool_and(is_object) AS accepted
    FROM ({EXPORTED_LINES}) GROUP BY export_date, file_id"""

REFETCH_FIELD_CHANGES = f"""
    WITH fetched AS ({DETAIL_FLATTEN}), stored AS ({CURRENT_MOVIES})""" + " UNION ALL ".join(
    f"""
    SELECT {utc_day("f.updated_date")} AS run_date, count(*) AS refetched, '{name}' AS field,
        count(*) FILTER (f.{name} IS DISTINCT FROM s.{name}) AS changed,
        count(f.{name}) FILTER (s.{name} IS NULL) AS filled,
        count(s.{name}) FILTER (f.{name} IS NULL) AS cleared
    FROM fetched f JOIN stored s USING (id) GROUP BY 1"""
    for name in MOVIE
    if name not in ("id", "job_date", "updated_date")
)

DETAIL_RUN_AUDIT = f"""
    SELECT run_date,
        CASE WHEN movie_id IN (SELECT id FROM movie_details) THEN 'refetch' ELSE 'new' END AS kind,
        count(*) AS requested, count(*) FILTER (outcome = 'ok') AS fetched,
        count(*) FILTER (outcome IN ('invalid', 'adult')) AS skipped,
        count(*) FILTER (outcome = 'not_found') AS not_found,
        count(*) FILTER (outcome = 'failed') AS failed
    FROM ({CLASSIFIED_REQUESTS}) GROUP BY 1, 2"""

REGISTRY_RECONCILE = f"""
    WITH seen AS (
        SELECT id, {REGISTRY_TAG_EXPR} AS tag, min(job_date) AS first_seen FROM list_snapshots
        WHERE id IS NOT NULL AND feed IN {MOVIE_REGISTRY_FEEDS} GROUP BY ALL
    )
    SELECT seen.*, CASE
        WHEN r.id IS NULL THEN 'missing_id'
        WHEN NOT coalesce(list_contains(string_split(source_types, ','), tag), false)
            THEN 'missing_tag'
        WHEN {iso_date("left(insertion_date, 10)")} IS NULL THEN 'no_date'
        WHEN {iso_date("left(insertion_date, 10)")} > first_seen THEN 'late_date' END AS problem
    FROM seen LEFT JOIN movie_registry r ON r.id = seen.id WHERE problem IS NOT NULL"""

LISTED_WITHOUT_DETAILS = f"""
    WITH mentions AS (
        SELECT id, feed, job_date AS day FROM list_snapshots
        WHERE feed IN {MOVIE_REGISTRY_FEEDS} OR feed = 'watchlist_movies'
        UNION ALL SELECT id, 'popular', {utc_day("job_date")} FROM popular_history
    )
    SELECT id, string_agg(DISTINCT feed, ',' ORDER BY feed) AS feeds, max(day) AS last_date,
        id IN (SELECT id FROM known_ids) AS is_known
    FROM mentions ANTI JOIN movie_details USING (id)
    WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY id"""

DETAILS_LATE_ROWS = f"""
    SELECT row_id, id, updated_date,
        max(updated_date) OVER (ORDER BY {utc_day("landed_at")}
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS high_mark,
        row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, row_id DESC) = 1
            AS leaves_stale
    FROM movie_details WHERE id IS NOT NULL QUALIFY updated_date < high_mark"""

DIM_MOVIE_HISTORY = """
    WITH versions AS (
        SELECT DISTINCT ON (id, updated_date) * FROM movie_details
        WHERE id IS NOT NULL ORDER BY row_id DESC
    ), islands AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date) - row_number() OVER (
            PARTITION BY id, title, status, release_date, budget, revenue ORDER BY updated_date)
            AS island
        FROM versions
    )
    SELECT id, min(updated_date) AS valid_from,
        lead(min(updated_date)) OVER (PARTITION BY id ORDER BY min(updated_date)) AS valid_to,
        title, status, release_date, budget, revenue, count(*) AS versions
    FROM islands GROUP BY id, island, title, status, release_date, budget, revenue"""

VOTE_GROWTH = f"""
    WITH readings AS (
        SELECT DISTINCT ON (id, week_start) *,
            CAST(date_trunc('week', {utc_day("updated_date")}) AS DATE) AS week_start
        FROM movie_details WHERE id IS NOT NULL AND vote_count IS NOT NULL
        ORDER BY updated_date DESC, row_id DESC
    )
    SELECT id, week_start, lag(week_start) OVER weeks AS previous_week, vote_count AS votos,
        vote_count - lag(vote_count) OVER weeks AS votes_gained, vote_average AS media_votos
    FROM readings WINDOW weeks AS (PARTITION BY id ORDER BY week_start)
    QUALIFY previous_week IS NOT NULL"""

EXPORT_DAILY_DIFF = f"""
    WITH listings AS (
        SELECT export_date AS day, id FROM ({EXPORTED_LINES}) WHERE id IS NOT NULL
        UNION SELECT DATE '0001-01-01', id FROM known_ids
    ), steps AS (
        SELECT export_date,
            lag(export_date, 1, DATE '0001-01-01') OVER (ORDER BY export_date) AS previous_date
        FROM (SELECT DISTINCT export_date FROM export_lines)
    )
    SELECT export_date, id,
        CASE WHEN max(day) = export_date THEN 'added' ELSE 'removed' END AS movement
    FROM steps JOIN listings ON day IN (export_date, previous_date)
    GROUP BY export_date, id HAVING count(*) = 1"""

LIST_FEED_ORDER = f"""
    SELECT owner_id, feed, run_date AS job_date,
        row_number() OVER (PARTITION BY owner_id, feed, run_ts ORDER BY page, place)
            AS feed_position,
        CAST(item ->> 'id' AS BIGINT) AS id
    FROM ({items(SNAPSHOT_PAGES)}) WHERE feed IN {PERSONAL_FEEDS}"""

_LIST_DAYS = """
    days AS (
        SELECT *, row_number() OVER list AS day_number, lag(job_date) OVER list AS previous_date,
            lead(job_date) OVER list AS next_date
        FROM (SELECT DISTINCT owner_id, feed, job_date FROM list_snapshots)
        WINDOW list AS (PARTITION BY owner_id, feed ORDER BY job_date)
    ), entries AS (
        SELECT DISTINCT days.*, id FROM list_snapshots JOIN days USING (owner_id, feed, job_date)
        WHERE id IS NOT NULL
    )"""

LIST_DAILY_CHANGES = f"""
    WITH {_LIST_DAYS}, later AS (
        SELECT owner_id, feed, job_date, id, previous_date FROM entries
        WHERE previous_date IS NOT NULL
    ), earlier AS (
        SELECT owner_id, feed, next_date, id, job_date FROM entries WHERE next_date IS NOT NULL
    )
    SELECT *, 'added' AS movement FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

LIST_MEMBERSHIP_SPELLS = f"""
    WITH {_LIST_DAYS}
    SELECT owner_id, feed, id, min(job_date) AS first_date, max(job_date) AS last_date,
        count(*) AS snapshots, bool_or(next_date IS NULL) AS is_current
    FROM (
        SELECT *, day_number - row_number() OVER (PARTITION BY owner_id, feed, id ORDER BY job_date)
            AS island
        FROM entries)
    GROUP BY owner_id, feed, id, island"""

LIST_SNAPSHOT_GAPS = """
    WITH due AS (
        SELECT owner_id, feed, latest_day,
            CAST(unnest(generate_series(first_day, latest_day, INTERVAL 1 DAY)) AS DATE) AS job_date
        FROM (
            SELECT owner_id, feed, min(job_date) AS first_day,
                max(max(job_date)) OVER () AS latest_day
            FROM list_snapshots GROUP BY owner_id, feed)
    ), missed AS (
        SELECT *, job_date
            - CAST(row_number() OVER (PARTITION BY owner_id, feed ORDER BY job_date) AS INT) AS gap
        FROM due ANTI JOIN list_snapshots USING (owner_id, feed, job_date)
    )
    SELECT owner_id, feed, min(job_date) AS first_missing, max(job_date) AS last_missing,
        CAST(count(*) AS INT) AS missing_days, bool_or(job_date = latest_day) AS is_open
    FROM missed GROUP BY owner_id, feed, gap"""

RATING_CHANGES = """
    SELECT owner_id, feed, id, job_date,
        lag(rating) OVER (PARTITION BY owner_id, feed, id ORDER BY job_date) AS old_rating,
        rating AS new_rating,
        row_number() OVER (PARTITION BY owner_id, feed, id, rating ORDER BY job_date) > 1
            AS is_return
    FROM (
        SELECT owner_id, feed, id, job_date, max(rating) AS rating FROM list_snapshots
        WHERE feed IN ('rated_movies', 'rated_tv') AND id IS NOT NULL AND rating IS NOT NULL
        GROUP BY ALL)
    QUALIFY old_rating <> new_rating"""


def _first_seen_subquery(feed: str) -> str:
    return f"""(
        SELECT owner_id, id, min(job_date) AS day, count(DISTINCT job_date) AS days
        FROM list_snapshots WHERE feed = '{feed}' AND id IS NOT NULL GROUP BY ALL)"""


WATCHLIST_CONVERSION = f"""
    SELECT owner_id, count(*) AS listed, count(*) FILTER (r.day <= w.day) AS already_rated,
        count(*) FILTER (r.day > w.day) AS converted,
        avg(r.day - w.day) FILTER (r.day > w.day) AS mean_days
    FROM {_first_seen_subquery("watchlist_movies")} w
    LEFT JOIN {_first_seen_subquery("rated_movies")} r USING (owner_id, id) GROUP BY owner_id"""

UPCOMING_LEAD_TIME = f"""
    SELECT owner_id, id, u.day AS announced_date, p.day AS opened_date,
        CAST(p.day - u.day AS INT) AS lead_days, coalesce(p.days, 0) AS days_playing
    FROM {_first_seen_subquery("upcoming")} u
    LEFT JOIN {_first_seen_subquery("now_playing")} p USING (owner_id, id)"""

WATCHLIST_IN_CINEMAS = f"""
    SELECT owner_id, id, regions, title AS titulo, genres_name AS generos, runtime AS duracao,
        vote_average AS media_votos
    FROM ({current_entries("watchlist_movies")})
    JOIN (SELECT id, count(*) AS regions FROM ({current_entries("now_playing")}) GROUP BY id)
        USING (id)
    LEFT JOIN {_MOVIES} USING (id)"""

RATING_VS_CROWD = f"""
    SELECT owner_id, genre, count(*) AS movies, avg(rating) AS mean_rating,
        avg(vote_average) FILTER (vote_count > 0) AS mean_crowd,
        CAST(coalesce(sum(runtime), 0) AS BIGINT) AS total_runtime
    FROM (SELECT *, {_EACH_GENRE} AS genre FROM ({CURRENT_RATINGS}) LEFT JOIN {_MOVIES} USING (id))
    GROUP BY owner_id, genre"""

SEASON_RATINGS = f"""
    SELECT show_id, season_number, count(DISTINCT id) AS episodes,
        count(DISTINCT owner_id) AS owners, count(*) AS ratings, avg(rating) AS mean_rating
    FROM (
        SELECT DISTINCT ON (owner_id, id) * FROM ({EPISODE_HISTORY})
        WHERE id IS NOT NULL AND show_id IS NOT NULL AND season_number IS NOT NULL
            AND rating IS NOT NULL AND data_hora_execucao IS NOT NULL
        ORDER BY data_hora_execucao DESC, rating DESC, show_id DESC, season_number DESC)
    GROUP BY show_id, season_number"""

FAVORITE_PAIRS = f"""
    WITH favorites AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS fans
        FROM ({current_entries("favorite_movies")})
    )
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS owners,
        count(*) / (a.fans + b.fans - count(*)) AS overlap_share
    FROM favorites a JOIN favorites b ON a.owner_id = b.owner_id AND a.id < b.id
    GROUP BY a.id, b.id, a.fans, b.fans HAVING owners > 1"""

POPULAR_FEED_POSITION = f"""
    SELECT owner_id, job_date,
        row_number() OVER (PARTITION BY owner_id, job_date ORDER BY first_place) AS feed_position,
        id, title, popularity
    FROM ({CHART_ROWS})"""

_READINGS = f"""
    SELECT DISTINCT ON (owner_id, chart_date, id) owner_id, {utc_day("job_date")} AS chart_date, id,
        popularity AS popularidade
    FROM popular_history WHERE id IS NOT NULL AND popularity IS NOT NULL AND job_date IS NOT NULL
    ORDER BY job_date DESC, popularity DESC"""

POPULAR_RANK_MOVES = f"""
    WITH ranked AS (
        SELECT *,
            CAST(rank() OVER (PARTITION BY owner_id, chart_date ORDER BY popularidade DESC) AS INT)
                AS chart_rank,
            dense_rank() OVER (PARTITION BY owner_id ORDER BY chart_date) AS day_number,
            chart_date = min(chart_date) OVER (PARTITION BY owner_id, id) AS is_debut
        FROM ({_READINGS})
    )
    SELECT r.owner_id, r.chart_date, r.id, r.popularidade, r.chart_rank,
        p.chart_rank AS previous_rank, r.is_debut
    FROM ranked r LEFT JOIN ranked p
        ON p.owner_id = r.owner_id AND p.id = r.id AND p.day_number = r.day_number - 1"""

POPULARITY_TREND = f"""
    WITH readings AS ({_READINGS})
    SELECT r.owner_id, r.id, r.chart_date, r.popularidade,
        CAST(count(b.id) AS INT) AS baseline_days, avg(b.popularidade) AS baseline_mean,
        r.popularidade / nullif(avg(b.popularidade), 0) AS surge
    FROM readings r LEFT JOIN readings b ON b.owner_id = r.owner_id AND b.id = r.id
        AND b.chart_date BETWEEN r.chart_date - 7 AND r.chart_date - 1
    GROUP BY r.owner_id, r.id, r.chart_date, r.popularidade"""

POPULAR_WITH_DETAILS_ASOF = """
    SELECT owner_id, p.id, p.job_date, p.popularity AS popularidade, updated_date,
        status AS status_lancamento, vote_count AS votos, revenue AS receita
    FROM (FROM popular_history WHERE id IS NOT NULL AND job_date IS NOT NULL) p
    ASOF LEFT JOIN (
        SELECT DISTINCT ON (id, updated_date) * FROM movie_details ORDER BY row_id DESC) m
        ON m.id = p.id AND p.job_date >= m.updated_date"""

PAYLOAD_FIELD_DRIFT = f"""
    WITH records AS (
        SELECT 'details' AS source, run_date, {json_object("body")} AS record
        FROM (SELECT DISTINCT * FROM detail_responses WHERE http_status = 200)
        WHERE record IS NOT NULL
        UNION ALL SELECT feed, run_date, item FROM ({items(PAGES)}) WHERE json_type(item) = 'OBJECT'
    ), fields AS (
        SELECT DISTINCT source, unnest(json_keys(record)) AS field FROM records
    ), typed AS (
        SELECT source, run_date, field,
            json_type(record, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS own,
            CASE WHEN own IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN own = 'VARCHAR' THEN 'string' ELSE lower(own) END AS kind
        FROM records JOIN fields USING (source)
    )
    SELECT source, run_date, field, count(*) AS records, count(*) - count(kind) AS absent_count,
        count(*) FILTER (kind = 'null') AS null_count,
        string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null') AS value_types
    FROM typed GROUP BY source, run_date, field"""
