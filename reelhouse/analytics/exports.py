"""Changes in the set of movie ids between consecutive exports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.presence import get_membership_changes, find_presence_intervals
from reelhouse.sources.exports import parse_lines


def compute_daily_diff(lines: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the ids 'added' or 'removed' by each export, comparing the first with `known_ids`."""
    baseline_date = F.lit(date.min.isoformat()).cast("date")
    export_ids = parse_lines(lines).select("export_date", "id")
    export_ids = export_ids.union(known_ids.select(baseline_date, "id"))
    export_dates = lines.select("export_date").union(
        lines.sparkSession.range(1).select(baseline_date)
    )
    intervals = find_presence_intervals(
        export_ids, [], "id", "export_date", export_dates
    )
    return get_membership_changes(intervals, "export_date").select(
        "export_date", "id", "movement"
    )
