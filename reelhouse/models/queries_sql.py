"""DuckDB reference queries over the archive for the two exact fits in `models.queries`."""

from reelhouse.sources.rules_sql import CURRENT_RATINGS, current_entries

_STEPS = range(1, 11)

_SWEEPS = "".join(f""", movies_{step} AS (
        SELECT id, sum(residual - shift) / (count(*) + 5) AS shift
        FROM ratings JOIN accounts_{step - 1} USING (owner_id) GROUP BY id
    ), accounts_{step} AS (
        SELECT owner_id, sum(residual - shift) / (count(*) + 5) AS shift
        FROM ratings JOIN movies_{step} USING (id) GROUP BY owner_id
    )""" for step in _STEPS)

RATING_BIAS_FIT = f"""
    WITH ratings AS MATERIALIZED (
        SELECT *, avg(rating) OVER () AS mean, rating - mean AS residual FROM ({CURRENT_RATINGS})
    ), accounts_0 AS (SELECT DISTINCT owner_id, 0 AS shift FROM ratings){_SWEEPS}
    SELECT id, count(*) AS ratings, avg(rating) AS mean_rating,
        any_value(mean + shift) AS fair_rating
    FROM ratings JOIN movies_10 USING (id) GROUP BY id"""

_WALK = "".join(f""", accounts_{step} AS (
        SELECT owner_id, sum(score / fans) AS received
        FROM links JOIN scores_{step - 1} USING (id) GROUP BY owner_id
    ), scores_{step} AS (
        SELECT id, 0.85 * sum(received / favorites) + 0.15 * any_value(base) AS score
        FROM links JOIN accounts_{step} USING (owner_id) GROUP BY id
    )""" for step in _STEPS)

RELATED_TO_CINEMA_RANK = f"""
    WITH favorites AS ({current_entries("favorite_movies")}),
    shown AS (
        SELECT DISTINCT id,
            EXISTS (FROM list_snapshots s WHERE feed = 'now_playing' AND s.id = f.id) AS in_cinemas
        FROM favorites f
    ), movies AS MATERIALIZED (
        SELECT *, is_starter::INT / sum(is_starter::INT) OVER () AS base
        FROM (SELECT id, in_cinemas OR NOT bool_or(in_cinemas) OVER () AS is_starter FROM shown)
    ), links AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY id) AS fans,
            count(*) OVER (PARTITION BY owner_id) AS favorites
        FROM favorites JOIN movies USING (id)
    ), scores_0 AS (SELECT id, base AS score FROM movies){_WALK}
    SELECT id, is_starter, score FROM movies JOIN scores_10 USING (id)"""
