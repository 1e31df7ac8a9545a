"""Click-stream jobs against their reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from tidepool.plans import clicks, custom, eventtime
from oracle import assert_same
from conftest import data_root

JOBS = [(clicks, n) for n in (
    "tumbling_click_count", "tumbling_average", "sliding_click_count", "session_click_count",
    "custom_window_assign", "evicting_window_count", "count_window_tumbling", "count_window_sliding",
    "processing_time_followups", "click_to_user_one", "click_side_outputs", "running_visit_count",
    "running_max_timestamp", "running_min_timestamp", "running_max_by_row", "running_leader",
    "shard_round_robin", "shard_rescale", "shard_replicate", "shard_single", "shard_custom", "hot_urls",
    "page_traffic_report", "page_transitions")] + \
    [(eventtime, n) for n in (
        "bounded_watermark_trace", "monotonic_watermark_trace", "custom_periodic_watermark",
        "lateness_by_delay", "late_row_split", "late_drop_window_count", "late_window_side_output",
        "on_time_window_firing", "punctuated_watermark_windows", "window_fire_delay", "window_count_corrections")] + \
    [(custom, "custom_ordered_reduce")]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, module, name, scale):
    folder = os.path.join(data_root(), scale)
    sql = getattr(module, name.upper() + "_SQL")
    assert assert_same(getattr(module, name)(spark, folder), folder, sql) > 0
