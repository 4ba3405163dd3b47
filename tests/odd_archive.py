"""Generate a small archive of mostly edge-case rows. All data is synthetic, even the corrupt text.

Values are sampled from short lists so that ties, duplicates and nulls occur in every combination.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

from reelhouse.sources import feeds
from tests.builders import D1, D2, D3, at, land

IDS = [*range(1, 25), -5, 3_000_000_001, 2**53 + 1]
TEXTS = [
    None,
    "",
    "A",
    "a",
    " a ",
    "é",
    "e\u0301",
    "😀",
    "～",
    "null",
    "12",
    'x;"y"\\\r\nz',
    '""',
]
DATES = [None, "", "2024-02-29", "2023-02-29", "2024", "2024-1-2", "1500-03-01", "soon"]
NUMBERS = [None, 0, 5, 5, 7, 4_000_000_000]
SCORES = [None, 0.0, 0.5, 7.0, 7.0, 9.5]
BROKEN_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"id":1,"results":[',
    '{"id":1} tail',
]
HISTORY_DAYS = [
    date(2025, 4, 29),
    date(2025, 5, 2),
    date(2025, 5, 14),
    date(2025, 5, 15),
] + [date(2025, 5, day) for day in (25, 26, 30, 31)]


def write_edge_case_archive(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    datasets = {
        "export_lines": _export_lines(rng),
        "feed_pages": _add_duplicates(rng, _feed_pages(rng)),
        "detail_responses": _add_duplicates(rng, _detail_responses(rng)),
        "known_ids": [
            (i, "daily_dump", at(rng.choice([D1, D3]))) for i in rng.sample(IDS, 15)
        ],
        "movie_details": _movie_details(rng),
        "list_snapshots": _add_duplicates(rng, _list_snapshots(rng)),
        "popular_history": _add_duplicates(rng, _popular_history(rng)),
        "episode_files": _episode_files(rng),
        "movie_registry": _registry(rng),
        "tv_registry": _registry(rng),
    }
    for name, rows in datasets.items():
        land(output_dir, name, rows)


def _add_duplicates(rng, rows):
    rows = list(rows)
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _drop_random_fields(rng, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() > 0.1}


def _random_response(rng, payload: dict, failure_rate: float) -> tuple:
    if rng.random() > failure_rate:
        return 200, json.dumps(payload)
    if rng.random() < 0.4:
        return 200, rng.choice(BROKEN_BODIES)
    return rng.choice([None, 404, 429, 429, 500]), json.dumps(payload)


def _export_lines(rng):
    for day in (D1, D2, D3):
        for file_id in (1, 2):
            for movie_id in [*rng.choices(IDS, k=9), None]:
                yield file_id, day, json.dumps(
                    _drop_random_fields(rng, {"id": movie_id, "adult": True})
                )
        if day != D3:
            yield 1, day, rng.choice(BROKEN_BODIES[1:])


def _random_item(rng, feed):
    values_by_type = {
        "bigint": NUMBERS,
        "double": SCORES,
        "string": TEXTS,
        "boolean": [None, True, False],
    }
    item = {
        name: rng.choice(values_by_type[dtype]) for name, dtype in feed.item.items()
    }
    item["id"] = rng.choice([None, *IDS])
    if feed is feeds.POPULAR:
        item["id"] = rng.choice([1, "1", "1.0", "1.5", "x", 2, 2**53 + 1, None])
        item["popularity"] = rng.choice([5, 5.0, "5.0", 6.5, "NaN", "n/a", None])
    if "air_date" in item:
        item["air_date"] = rng.choice(DATES)
    return _drop_random_fields(rng, item)


def _feed_pages(rng):
    run_times = [at(D1, 0), at(D1, 23, 59), at(D2), at(D2, 18), at(D3)]
    for feed in feeds.FEEDS:
        for owner_id, run_time in [
            (owner_id, run_time) for owner_id in (1, 2, 3) for run_time in run_times
        ]:
            total_pages = rng.randint(0, 3)
            for page_number in [1, 2, 3, 4, 55]:
                if rng.random() < (0.05 if page_number <= max(total_pages, 1) else 0.7):
                    continue
                payload = {
                    "total_pages": rng.choice(
                        [total_pages] * 8 + [None, total_pages + 1]
                    ),
                    "results": [
                        _random_item(rng, feed) for _ in range(rng.randint(0, 4))
                    ]
                    or None,
                }
                yield owner_id, feed.name, run_time, page_number, *_random_response(
                    rng, _drop_random_fields(rng, payload), 0.1
                )


def _detail_responses(rng):
    text_fields = [
        "title",
        "original_title",
        "overview",
        "homepage",
        "imdb_id",
        "poster_path",
        "status",
    ]
    for movie_id, day in [(movie_id, day) for movie_id in IDS for day in (D1, D2, D3)]:
        for attempt in (1, 2, 3):
            if rng.random() < 0.15 * attempt:
                continue
            collection = {
                "id": rng.choice([7, "7", "7.0", "x", None]),
                "name": rng.choice(TEXTS),
            }
            genres = [{"name": "Drama"}, {"name": ""}, {"name": "Ação"}]
            document = {
                **{name: rng.choice(TEXTS) for name in text_fields},
                **{
                    name: rng.choice(NUMBERS)
                    for name in ("budget", "revenue", "vote_count")
                },
                **{name: rng.choice(SCORES) for name in ("popularity", "vote_average")},
                "id": movie_id,
                "adult": rng.choice([False] * 6 + [None, True]),
                "release_date": rng.choice(DATES),
                "genres": rng.choice(
                    [None, [], genres, genres[:1], genres[1:], genres, [*genres, {}]]
                ),
                "belongs_to_collection": rng.choice(
                    [None, _drop_random_fields(rng, collection)]
                ),
                "extras": {"id": 1, "budget": 1, "runtime": 1},
            }
            yield movie_id, day, attempt, *_random_response(
                rng, _drop_random_fields(rng, document), 0.25
            )


def _movie_details(rng):
    movie_ids = [None, 1, 1, 1, 1, *rng.sample(IDS, 14)]
    for row_id in rng.sample(range(1000), 90):
        updated_at = at(rng.choice(HISTORY_DAYS), rng.choice([0, 9, 23]))
        yield {
            **{
                name: rng.choice(TEXTS)
                for name in ("original_title", "overview", "poster_path")
            },
            **{name: rng.choice(NUMBERS) for name in ("runtime", "vote_count")},
            **{name: rng.choice(SCORES) for name in ("popularity", "vote_average")},
            **rng.choice(
                [
                    {},
                    {"title": "A", "status": "Released", "budget": 5, "revenue": 12},
                    {"title": "A", "status": "Released", "budget": 0, "revenue": 7},
                    {"title": "", "budget": 4_000_000_000},
                ]
            ),
            "row_id": row_id,
            "id": rng.choice(movie_ids),
            "id_collection": rng.choice([None, 7, 8, 9]),
            "name_collection": rng.choice([None, "", "Saga", "Saga II"]),
            "imdb_id": rng.choice([None, "", *[f"tt{number}" for number in range(12)]]),
            "genres_name": rng.choice(
                [None, "", "Drama", "Drama, Ação, Drama", ", Ação", "A,B"]
            ),
            "release_date": rng.choice(
                [None, date(1500, 3, 1), *[date(1990, 1, 1)] * 6]
            ),
            "job_date": at(rng.choice(HISTORY_DAYS[:2])),
            "updated_date": updated_at,
            "landed_at": updated_at + timedelta(hours=rng.choice([0, 0, 2, 400])),
        }


def _list_snapshots(rng):
    for feed in feeds.LISTS:
        if feed is feeds.RATED_EPISODES:
            continue
        for owner_id in (1, 2, 3, 4):
            for day in rng.sample([*HISTORY_DAYS, D1], rng.randint(1, 7)):
                for movie_id in rng.choices(
                    [None, *IDS[-9:]], k=rng.choice([1, 7, 12])
                ):
                    rating = rng.choice(SCORES) if "rating" in feed.item else None
                    yield owner_id, feed.name, movie_id, rng.choice(TEXTS), rng.choice(
                        TEXTS
                    ), rating, day


def _popular_history(rng):
    run_times = [
        None,
        at(D1, 0),
        *[at(day, hour) for day in HISTORY_DAYS for hour in (0, 23)],
    ]
    for _ in range(250):
        movie_id = rng.choice([None, *IDS[:5], IDS[-1]])
        popularity = rng.choice([*SCORES, -3.0])
        yield rng.choice([1, 2]), movie_id, rng.choice(TEXTS), popularity, rng.choice(
            run_times
        )


def _episode_files(rng):
    values_by_type = {
        "bigint": ["1", "2", "2.0", "1", "2", "2.0", "2.5", "x", ""],
        "double": ["7", "8.5", "1e1", "NaN", ""],
        "string": TEXTS,
    }
    for file_index in range(8):
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer, delimiter=";", lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow([*feeds.EPISODE_ITEM, "data_hora_execucao"])
        for _ in range(file_index * 3):
            record = [
                rng.choice(values_by_type[dtype])
                for dtype in feeds.EPISODE_ITEM.values()
            ]
            record[-1:] = [
                rng.choice(DATES),
                rng.choice(["2025-05-30", "2025-06-01", "never"]),
            ]
            writer.writerow(rng.choice([record] * 8 + [record[1:], [*record, ""], []]))
        content = rng.choice(["", "\ufeff"]) + buffer.getvalue()
        yield f"{file_index}.csv", file_index % 3, rng.choice(
            [content, content.rstrip("\r\n")]
        )


def _registry(rng):
    date_strings = [
        *DATES,
        "2025-06-02",
        "2025-07-01T01:20:00+09:00",
        "2025-05-01 23:10:00-03:00",
    ]
    tags = [
        None,
        "",
        "rated",
        "upcoming,rated,rated",
        "Favorites",
        "manual, rated",
        "rated_tv,",
    ]
    return [
        (movie_id, rng.choice(date_strings), rng.choice(tags))
        for movie_id in [*rng.sample(IDS, 18), 98, 99]
    ]
