"""Command-line interface. Run `python -m reelhouse <command> --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelhouse import upkeep
from reelhouse.analytics import dashboard
from reelhouse.analytics import queries as analytics_queries
from reelhouse.functions.dates import utc_datetime
from reelhouse.models import queries as model_queries
from reelhouse.plans import daily, details, extract
from reelhouse.plans import queries as plan_queries
from reelhouse.plans.history import import_daily_files, import_exports, import_history
from reelhouse.plans.lake import Lake, Links
from reelhouse.plans.retirement import retire_movies
from reelhouse.session import build_session
from reelhouse.sources.archive import Archive
from reelhouse.sources.client import Api
from reelhouse.sources.feeds import LISTS
from reelhouse.sources.versions import open_table
from reelhouse.streaming import queries as stream_queries
from reelhouse.streaming import runner
from reelhouse.streaming.jobs import STREAM_JOBS


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = _discover_queries(analytics_queries, model_queries)
QUERIES = REPORTS | _discover_queries(plan_queries, stream_queries)
LIST_FEEDS = {feed.name: feed for feed in LISTS}
SUBSCRIPTIONS = "owner_id bigint, feed string, region string"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse and run a command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelhouse").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a new lake from a historical archive."""
    lake = _lake(spark, options)
    archive = Archive(spark, options.archive)
    import_history(lake, archive)
    import_exports(lake, archive)


def _import_list(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import historical daily CSV files for one owner's list."""
    feed = LIST_FEEDS[options.feed]
    import_daily_files(_lake(spark, options), feed, options.owner, options.files)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pull the subscribed feeds from the API, and download today's id export."""
    lake = _lake(spark, options)
    now = datetime.now(UTC)
    if lake.api is None:
        raise SystemExit("extract needs --api-url")
    subscriptions = spark.read.csv(
        options.subscriptions, SUBSCRIPTIONS, header=True, mode="FAILFAST"
    )
    try:
        extract.land_pages(lake, subscriptions, now)
    except extract.ExtractionFailed as exc:
        raise SystemExit(str(exc)) from exc
    finally:
        if options.export_url:
            extract.land_export(lake, options.export_url, now.date())


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a day's bronze, silver and gold jobs, or resume an interrupted run."""
    daily.run_day(_lake(spark, options), options.day, options.jobs)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill missing movie details, saving after each batch."""
    run_ts = utc_datetime(options.day, details.RUN_TIME)
    details.backfill(_lake(spark, options), run_ts, options.batches, options.stop_after)


def _retire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the movies that a day's requests found deleted or adult, and restore others."""
    retire_movies(_lake(spark, options), options.day)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in versioned tables without affecting concurrent readers."""
    small_file_bytes = options.small_mb and options.small_mb << 20
    upkeep.compact(_lake(spark, options), options.tables, small_file_bytes)


def _unused_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data files of earlier runs that no reader needs any more."""
    _write_or_show(upkeep.unused_files(_lake(spark, options)), options.output)


def _read(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the current version of a table."""
    _write_or_show(open_table(spark, options.root, options.table), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the lake's landing data and daily job outputs."""
    lake = _lake(spark, options)
    job = STREAM_JOBS[options.job]
    if options.seed:
        job.seed(lake, Archive(spark, options.seed))
    runner.start_live_stream(lake, job, options.every).awaitTermination()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query over the lake. Each job's output is a view with the job's name."""
    daily.create_views(_lake(spark, options))
    _write_or_show(spark.sql(options.statement), options.output)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the dashboard's dataset from the gold tables."""
    filters = options.released, options.collections, options.movies
    _write_or_show(
        dashboard.build_dataset(_lake(spark, options), *filters), options.output
    )


def _period(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report each movie's votes and popularity over a period."""
    _write_or_show(
        dashboard.build_period_report(_lake(spark, options), *options.days),
        options.output,
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named report, audit or model over the current state of the lake."""
    _write_or_show(REPORTS[options.name](spark, _lake(spark, options)), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named report, model or replay over an archive."""
    _write_or_show(QUERIES[options.name](spark, options.archive), options.output)


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    api = options.api_url and Api(
        options.api_url,
        requests_per_second=options.rate,
        connections=options.connections,
        ids_per_step=options.ids_per_step,
    )
    url_prefixes = Links(options.title_url, options.image_url)
    require_pulls = not options.allow_missing_pulls
    grace_period = timedelta(minutes=options.reader_grace)
    return Lake(
        spark,
        options.root,
        options.landing,
        api,
        url_prefixes,
        require_pulls,
        grace_period,
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--root", required=True, help="the lake's storage root")
    lake.add_argument(
        "--landing", help="the landed responses (default: <root>/landing)"
    )
    lake.add_argument(
        "--api-url", help=f"the API's URL; the token is in ${Api.token_variable}"
    )
    lake.add_argument(
        "--rate", type=float, default=Api.requests_per_second, help="requests/second"
    )
    lake.add_argument(
        "--connections", type=int, default=Api.connections, help="tasks that fetch"
    )
    lake.add_argument(
        "--ids-per-step", type=int, default=Api.ids_per_step, help="ids per landing"
    )
    lake.add_argument(
        "--allow-missing-pulls",
        action="store_true",
        help="go on if a feed has no whole pull",
    )
    lake.add_argument(
        "--reader-grace",
        type=float,
        default=0,
        help="minutes that replaced files stay readable",
    )
    lake.add_argument(
        "--title-url", default=Links.title, help="the prefix of title links"
    )
    lake.add_argument(
        "--image-url", default=Links.image, help="the prefix of image links"
    )
    day = argparse.ArgumentParser(add_help=False)
    today = datetime.now(UTC).date()
    day.add_argument(
        "--day", type=date.fromisoformat, default=today, help="default: today in UTC"
    )
    archive = argparse.ArgumentParser(add_help=False)
    archive.add_argument(
        "--archive", required=True, help="a folder of Parquet datasets"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    parser = argparse.ArgumentParser(prog="reelhouse")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("import", _import, lake, archive)

    import_list_cmd = add_command("import-list", _import_list, lake)
    import_list_cmd.add_argument("feed", choices=LIST_FEEDS)
    import_list_cmd.add_argument(
        "--owner", type=int, required=True, help="the account or region"
    )
    import_list_cmd.add_argument(
        "--files", required=True, help="the folder of the CSV files"
    )

    extract_cmd = add_command("extract", _extract, lake)
    extract_cmd.add_argument(
        "--subscriptions", required=True, help="a CSV of owner_id,feed,region"
    )
    extract_cmd.add_argument(
        "--export-url", nargs="+", help="export files; {label} stands for MM_dd_yyyy"
    )

    run_cmd = add_command("run", _run, lake, day)
    run_cmd.add_argument(
        "--jobs", nargs="+", choices=daily.JOBS, metavar="JOB", help="%(choices)s"
    )

    backfill_cmd = add_command("backfill", _backfill, lake, day)
    backfill_cmd.add_argument(
        "--batches", type=int, default=16, help="how many times to save"
    )
    backfill_cmd.add_argument(
        "--stop-after", type=int, help="end after this many batches"
    )

    add_command("retire", _retire, lake, day)

    table_kwargs = {
        "choices": upkeep.VERSIONED_SPECS,
        "metavar": "TABLE",
        "help": "%(choices)s",
    }
    compact_cmd = add_command("compact", _compact, lake)
    compact_cmd.add_argument("--tables", nargs="+", **table_kwargs)
    compact_cmd.add_argument(
        "--small-mb", type=int, help="a file is small below this (default: 4)"
    )
    add_command("unused-files", _unused_files, lake, output)
    add_command("read", _read, lake, output).add_argument("table", **table_kwargs)

    stream_cmd = add_command("stream", _stream, lake)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--seed", help="an archive of the history that the job continues"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    add_command("sql", _sql, lake, output).add_argument("statement")

    date_range_kwargs = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
    }
    dashboard_cmd = add_command("dashboard", _dashboard, lake, output)
    dashboard_cmd.add_argument(
        "--released", **date_range_kwargs, help="only movies released on these days"
    )
    dashboard_cmd.add_argument(
        "--collections", nargs="+", type=int, help="only these collections"
    )
    dashboard_cmd.add_argument(
        "--movies", nargs="+", type=int, help="only these movies"
    )

    add_command("period", _period, lake, output).add_argument(
        "--days", **date_range_kwargs, required=True
    )

    report_cmd = add_command("report", _report, lake, output)
    report_cmd.add_argument("name", choices=REPORTS, metavar="NAME", help="%(choices)s")

    query_cmd = add_command("query", _query, archive, output)
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME", help="%(choices)s")
    return parser
