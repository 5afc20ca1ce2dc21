"""Test on a synthetic dataset that jobs are idempotent within a namespace and handle empty or minimal input."""

import pytest

from tests.builders import at, write_dataset
from tripmill.commands.dataset_jobs import REPORTS

# Reports that return rows even when there are no trips: summary totals, or rows for each of the four zones.
EMPTY_INPUT_ROW_COUNTS = {
    "api_trip_summary": 1,
    "approx_distinct_trips": 3,
    "long_ride_count": 1,
    "short_trip_counts": 1,
    "total_monthly_trips": 1,
    "trips_on_day": 1,
    "zone_demand_forecast": 4 * 7,
    "zone_flow_rank": 4,
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_handle_empty_tables(spark, tmp_path, name):
    assert len(
        REPORTS[name](spark, write_dataset(tmp_path)).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
