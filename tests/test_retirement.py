from datetime import date

import pytest

from reelhouse.cli import main
from reelhouse.plans import catalog, layout
from reelhouse.plans.retirement import read_movie_states, retire_movies
from reelhouse.sources import schemas
from reelhouse.sources.storage import materialize
from reelhouse.sources.versioned_tables import VersionedTable
from tests.builders import (
    D1,
    D2,
    at,
    make_df,
    land,
    make_response,
    collect_sorted,
    make_movie_version,
)

PUBLISHED = ("published", None, None)


@pytest.fixture
def silver(lake):
    rows = [
        make_movie_version(n, n, at(date(2025, 5, n)), title=f"Movie {n}", budget=n)
        for n in range(1, 6)
    ]
    movies_df = materialize(
        catalog.to_silver(make_df(lake.spark, schemas.MOVIE_DETAILS, rows))
    )
    catalog.refresh_dimension(lake, movies_df)
    day1_responses = [
        make_response(movie_id, http_status=404) for movie_id in (1, 2, 2, 9)
    ]
    day1_responses += [make_response(3, http_status=500), make_response(4)]
    day2_responses = [
        make_response(1, D2, title="Ignored"),
        *(make_response(n, D2, adult=True) for n in (2, 3)),
    ]
    land(lake.landing.folder, "detail_responses", day1_responses + day2_responses)
    main(["retire", "--root", lake.root, "--day", str(D1)], lake.spark)
    return movies_df


def test_retirement_moves_full_rows_without_loss_or_duplicates_after_partial_failure(
    lake, silver, monkeypatch
):
    for method_name in ("replace_keys", "delete"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(VersionedTable, method_name, lambda *args: 1 / 0)
            retire_movies(lake, D2)
        assert set(collect_sorted(read_movie_states(lake), "id")) == set(
            collect_sorted(silver, "id")
        )

    for _ in range(2):
        retire_movies(lake, D2)
        assert collect_sorted(
            read_movie_states(lake), "id", "state", "reason", "retired_on"
        ) == [
            (1, *PUBLISHED),
            (2, "retired", "not_found", D1),
            (3, "retired", "adult", D2),
            (4, *PUBLISHED),
            (5, *PUBLISHED),
        ]

    catalog.refresh_dimension(lake, silver)
    columns = layout.GOLD_DIM_MOVIE.columns
    assert collect_sorted(read_movie_states(lake), *columns) == collect_sorted(
        silver, *columns
    )
