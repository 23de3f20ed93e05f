"""Edge-case input tests for queries that have no exact reference result."""

import pytest
from scoutline.queries import batters, estimates, feed, streams


@pytest.mark.parametrize(
    "query",
    [
        batters.credible_intervals,
        batters.grade_batters,
        batters.true_power,
        estimates.approx_batter_counts,
        estimates.approx_career_percentiles,
        estimates.approx_exit_velocity_percentiles,
        feed.append_archive_files,
        feed.archive_file_audit,
        feed.ingest_pitch_archive,
        streams.stream_archive_ingest,
    ],
)
def test_empty_input_returns_no_rows(result_on, empty_dir):
    assert result_on(empty_dir).num_rows == 0
