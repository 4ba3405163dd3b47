"""Raw data processing rules as DuckDB SQL fragments, used to build each query's reference SQL.

The SQL favors simplicity over scalability. Tests compare their results against it.
"""

PERSONAL_FEEDS = """('favorite_movies', 'rated_movies', 'watchlist_movies', 'favorite_tv',
    'rated_tv', 'watchlist_tv', 'rated_episodes')"""


def utc_day(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def at_utc(day: str, time_of_day: str) -> str:
    """Build SQL that combines a date and a UTC time into a timestamp."""
    return f"timezone('UTC', {day} + TIME '{time_of_day}')"


def whole_number(text: str) -> str:
    """Build SQL that parses `text` as an integer, or null if invalid."""
    return rf"TRY_CAST(regexp_extract({text}, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)"


def finite_number(text: str) -> str:
    """Build SQL that parses `text` as a finite double, or null if invalid."""
    return f"CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def iso_date(text: str) -> str:
    """Build SQL that parses `text` as a yyyy-MM-dd date, or null if invalid."""
    return rf"TRY_CAST(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def json_object(text: str) -> str:
    """Build SQL that parses `text` as a JSON object, or null if it is not one."""
    parsed = f"TRY_CAST({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def latest_versions(versions_table: str) -> str:
    """Build SQL for the latest record of each movie in `versions_table`."""
    return f"""
    SELECT * FROM {versions_table} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, row_id DESC) = 1"""


def current_list(feed: str) -> str:
    """Build SQL for the rows in each owner's latest snapshot of a feed."""
    return f"""
    SELECT * FROM list_snapshots WHERE feed = '{feed}'
    QUALIFY job_date = max(job_date) OVER (PARTITION BY owner_id)"""


def current_entries(feed: str) -> str:
    """Build SQL for the distinct entries in each owner's latest snapshot of a feed."""
    return (
        f"SELECT DISTINCT owner_id, id FROM ({current_list(feed)}) WHERE id IS NOT NULL"
    )


CURRENT_MOVIES = latest_versions("movie_details")

CURRENT_RATINGS = f"""
    SELECT owner_id, id, max(rating) AS rating FROM ({current_list("rated_movies")})
    WHERE id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""

REGISTRY_TAG_EXPR = """CASE feed WHEN 'favorite_movies' THEN 'favorites' WHEN 'rated_movies' THEN 'rated'
    WHEN 'favorite_tv' THEN 'favorites_tv' ELSE feed END"""
MOVIE_REGISTRY_FEEDS = "('favorite_movies', 'rated_movies', 'now_playing', 'upcoming')"

PAGES = f"""
    SELECT *, content IS NOT NULL AS good,
        coalesce(CAST(content ->> 'total_pages' AS BIGINT), 1) AS total_pages,
        CAST(coalesce(json_array_length(content, '$.results'), 0) AS BIGINT) AS entries
    FROM (
        SELECT DISTINCT owner_id, feed, run_ts, {utc_day("run_ts")} AS run_date, page,
            CASE WHEN http_status = 200 THEN {json_object("body")} END AS content
        FROM feed_pages)"""

ACCEPTED_PAGES = f"""
    SELECT * FROM (
        SELECT *, CASE
            WHEN feed = 'popular' THEN 54
            WHEN feed IN ('changes', 'upcoming') THEN min(page) FILTER (
                good AND (page >= total_pages OR feed = 'upcoming' AND entries = 0)) OVER pull
            ELSE max(greatest(total_pages, 1)) FILTER (page = 1) OVER pull END AS last_page
        FROM ({PAGES}) WINDOW pull AS (PARTITION BY owner_id, feed, run_ts))
    WHERE page BETWEEN 1 AND last_page
    WINDOW counted AS (PARTITION BY owner_id, feed, run_ts)
    QUALIFY bool_and(good) OVER counted
        AND (feed = 'popular' OR count(*) OVER counted = last_page)"""

SNAPSHOT_PAGES = f"""
    SELECT * FROM ({ACCEPTED_PAGES})
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY owner_id, feed, run_date)"""


def items(pages_sql: str) -> str:
    """Build SQL that unnests page results into one row per JSON `item`, with its index `place`."""
    return f"""
    SELECT owner_id, feed, run_ts, run_date, page,
        unnest(json_extract(content, '$.results[*]')) AS item, unnest(range(entries)) AS place
    FROM ({pages_sql})"""


CHART_ROWS = f"""
    SELECT owner_id, {whole_number("item ->> 'id'")} AS id, item ->> 'title' AS title,
        {finite_number("item ->> 'popularity'")} AS popularity, run_ts AS job_date,
        min((page, place)) AS first_place
    FROM ({items(ACCEPTED_PAGES)}) WHERE feed = 'popular' GROUP BY ALL"""


def change_events(pages_sql: str) -> str:
    """Build SQL for one row per occurrence of a non-adult movie in the change feed's pages."""
    return f"""
    SELECT run_date, CAST(item ->> 'id' AS BIGINT) AS id FROM ({items(pages_sql)})
    WHERE feed = 'changes' AND (item ->> 'id') IS NOT NULL
        AND (item ->> 'adult') IS DISTINCT FROM 'true'"""


def classified_responses(responses_sql: str) -> str:
    """Build SQL that adds an `outcome` and the parsed JSON body `doc` to each response."""
    return f"""
    SELECT *, CASE
        WHEN http_status = 404 THEN 'not_found'
        WHEN http_status IS DISTINCT FROM 200 OR NOT coalesce(json_valid(body), false) THEN 'failed'
        WHEN (doc ->> 'id') IS NULL THEN 'invalid'
        WHEN (doc ->> 'adult') = 'true' THEN 'adult'
        WHEN list_count(json_extract_string(doc, '$.genres[*].name'))
            < json_array_length(doc, '$.genres') THEN 'failed'
        ELSE 'ok' END AS outcome
    FROM (SELECT *, {json_object("body")} AS doc FROM ({responses_sql}))"""


CLASSIFIED_REQUESTS = classified_responses("""
    SELECT DISTINCT r.movie_id, r.run_date, r.retried, d.http_status, d.body
    FROM (
        SELECT movie_id, run_date,
            count(*) FILTER (attempt = 1 AND http_status = 429) > 0 AS retried
        FROM detail_responses GROUP BY ALL) r
    LEFT JOIN detail_responses d ON d.movie_id = r.movie_id AND d.run_date = r.run_date
        AND d.attempt = CASE WHEN r.retried THEN 2 ELSE 1 END""")


def number_or_zero(key: str, data_type: str) -> str:
    """Build SQL that extracts a numeric field from the JSON `doc`, or 0 if the key is missing."""
    value = f"CAST(doc ->> '{key}' AS {data_type})"
    return f"CASE WHEN list_contains(json_keys(doc), '{key}') THEN {value} ELSE 0 END"


EXPORTED_LINES = f"""
    SELECT export_date, file_id, line IS NOT NULL AS is_object, CAST(line ->> 'id' AS BIGINT) AS id
    FROM (SELECT *, {json_object("json_line")} AS line FROM export_lines)"""

ACCEPTED_EXPORT_IDS = f"""
    SELECT export_date, id FROM ({EXPORTED_LINES})
    QUALIFY bool_and(is_object) OVER (PARTITION BY export_date, file_id) AND id IS NOT NULL"""


def merged_known_ids(exported_ids_sql: str) -> str:
    """Build SQL that unions the known ids with new exported ids, dated by their first export."""
    return f"""
    SELECT * FROM known_ids
    UNION ALL
    SELECT id, 'daily_dump', {at_utc("min(export_date)", "09:00")}
    FROM ({exported_ids_sql}) ANTI JOIN known_ids USING (id) WHERE id IS NOT NULL GROUP BY id"""


def merged_registry(registry_table: str, pages_sql: str, feeds_sql: str) -> str:
    """Build SQL for the registry after upserting the ids from the given feeds' pages."""
    return f"""
    WITH stored AS (
        SELECT id, {iso_date("left(insertion_date, 10)")} AS day,
            nullif(source_types, '') AS source_types
        FROM {registry_table}
    ), seen AS (
        SELECT CAST(item ->> 'id' AS BIGINT) AS id, min(run_date) AS day,
            list({REGISTRY_TAG_EXPR}) AS tags
        FROM ({items(pages_sql)}) WHERE feed IN {feeds_sql} AND (item ->> 'id') IS NOT NULL GROUP BY ALL
    )
    SELECT coalesce(stored.id, seen.id) AS id,
        CASE WHEN stored.id IS NULL OR seen.day < stored.day THEN seen.day ELSE stored.day END
            AS insertion_date,
        CASE WHEN seen.id IS NULL THEN source_types ELSE array_to_string(list_sort(list_distinct(
            list_concat(string_split(nullif(source_types, ''), ','), tags))), ',') END
            AS source_types
    FROM stored FULL JOIN seen ON stored.id = seen.id"""


# A field's record index is the number of unquoted line breaks before it.
EPISODE_HISTORY = rf"""
    WITH tokens AS (
        SELECT file_path, owner_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(csv_text || chr(10), '("([^"]|"")*"|[^;\r\n]*)(;|\r?\n)')
                AS parts
            FROM episode_files)
    ), fields AS (
        SELECT *, regexp_replace(token, '(;|\r?\n)$', '') AS raw,
            count(*) FILTER (NOT ends_with(token, ';')) OVER (PARTITION BY file_path ORDER BY place
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
        FROM tokens
    ), records AS (
        SELECT owner_id, list(nullif(CASE WHEN starts_with(raw, '"')
            THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') ORDER BY place) AS f
        FROM fields WHERE record > 0 GROUP BY file_path, owner_id, record HAVING count(*) = 14
    )
    SELECT owner_id, {whole_number("f[1]")} AS id, {whole_number("f[2]")} AS show_id,
        f[3] AS name, f[4] AS overview, {whole_number("f[5]")} AS runtime,
        {whole_number("f[6]")} AS episode_number, f[7] AS episode_type,
        {whole_number("f[8]")} AS season_number, {finite_number("f[9]")} AS vote_average,
        {whole_number("f[10]")} AS vote_count, {finite_number("f[11]")} AS rating,
        f[12] AS still_path, {iso_date("f[13]")} AS air_date,
        {iso_date("f[14]")} AS data_hora_execucao
    FROM records"""
