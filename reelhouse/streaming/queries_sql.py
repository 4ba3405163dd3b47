"""DuckDB SQL for the expected result of each `streaming.queries` stream over the full archive."""

from reelhouse.sources.rules_sql import (
    ACCEPTED_PAGES,
    CURRENT_MOVIES,
    EXPORTED_LINES,
    MOVIE_REGISTRY_FEEDS,
    PAGES,
    PERSONAL_FEEDS,
    classified_responses,
    change_events,
    merged_known_ids,
    merged_registry,
    number_or_zero,
    utc_day,
)

STREAM_DETAILS_UPSERT = (
    f"SELECT * EXCLUDE (row_id, landed_at), row_id FROM ({CURRENT_MOVIES})"
)

STREAM_NEW_IDS = merged_known_ids(EXPORTED_LINES)

STREAM_DETAIL_INGEST = f"""
    SELECT movie_id, run_date, attempt, {number_or_zero("vote_count", "BIGINT")} AS votos,
        {number_or_zero("vote_average", "DOUBLE")} AS media_votos,
        {number_or_zero("popularity", "DOUBLE")} AS popularidade
    FROM ({classified_responses("SELECT DISTINCT * FROM detail_responses")}) WHERE outcome = 'ok'"""

STREAM_CHANGES_ANSWERED = f"""
    SELECT n.id, n.run_date AS change_date, min(r.run_date) AS answered_on
    FROM ({change_events(PAGES)}) n
    LEFT JOIN detail_responses r ON r.movie_id = n.id AND r.http_status = 200
        AND r.run_date BETWEEN n.run_date AND n.run_date + 1
    GROUP BY n.id, n.run_date"""

STREAM_PULL_COMPLETION = f"""
    SELECT owner_id, feed, run_ts, last_page AS page_count, CAST(sum(entries) AS BIGINT) AS entries
    FROM ({ACCEPTED_PAGES}) WHERE feed IN {PERSONAL_FEEDS} GROUP BY ALL"""

STREAM_REGISTRY = merged_registry("movie_registry", PAGES, MOVIE_REGISTRY_FEEDS)

STREAM_LIST_STATE = """
    SELECT owner_id, feed, id, min(job_date) OVER (PARTITION BY owner_id, feed, id) AS add_date,
        job_date AS last_date, title, rating
    FROM list_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id, feed, id
        ORDER BY job_date DESC, title DESC NULLS LAST, rating DESC NULLS LAST) = 1"""

STREAM_POPULARITY_DAILY = f"""
    SELECT id, {utc_day("job_date")} AS chart_date, count(*) AS readings,
        avg(popularity) AS mean_popularity, max(popularity) AS max_popularity
    FROM popular_history WHERE id IS NOT NULL AND popularity IS NOT NULL AND job_date IS NOT NULL
    GROUP BY ALL"""
