"""Test job ordering, failure handling and resumption of the daily run using stub jobs."""

from dataclasses import replace

import pytest

from reelhouse.plans import daily
from tests.builders import D1, D2


@pytest.fixture
def broken() -> set[str]:
    return set()


@pytest.fixture
def ran(monkeypatch, broken) -> list[str]:
    completed_jobs = []

    def make_stub(name: str):
        def run(lake, day):
            if name in broken:
                raise OSError(f"{name} is broken")
            completed_jobs.append(name)

        return run

    stub_jobs = {
        name: replace(job, run=make_stub(name)) for name, job in daily.JOBS.items()
    }
    monkeypatch.setattr(daily, "JOBS", stub_jobs)
    return completed_jobs


def test_jobs_run_once_in_dependency_order(lake, ran):
    daily.run_day(lake, D1)
    assert len(ran) == len(set(ran)) == 22
    for name, job in daily.JOBS.items():
        assert job.after is None or ran.index(job.after) < ran.index(name)


def test_failure_skips_only_downstream_jobs_and_rerun_resumes(lake, ran, broken):
    broken.add("bronze_details")
    with pytest.raises(daily.JobsFailed) as exc_info:
        daily.run_day(lake, D1)
    assert list(exc_info.value.errors) == ["bronze_details"]
    assert exc_info.value.held_back == [
        "silver_details",
        "gold_dim_movie",
        "gold_fact_movie",
    ]
    assert len(ran) == 18

    broken.clear()
    daily.run_day(lake, D1)
    assert sorted(ran) == sorted(daily.JOBS)


def test_completed_day_can_be_rerun(lake, ran):
    chain = daily.get_dependency_chain("gold_watchlist")
    daily.run_days(lake, [D2, D1, D2], chain)
    assert ran == ["bronze_watchlist_movies", "silver_watchlist", "gold_watchlist"] * 3


def test_runs_only_selected_jobs_and_rejects_unknown_names(lake, ran):
    daily.run_day(lake, D1, ["silver_rated"])
    assert ran == ["silver_rated"]
    with pytest.raises(ValueError, match="silver_upcoming"):
        daily.run_day(lake, D1, ["silver_upcoming"])
