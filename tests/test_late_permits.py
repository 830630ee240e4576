"""Tests for estimating late-arriving permits."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plumbline.functions.file_names import week_monday
from plumbline.functions.paths import base_name
from plumbline.models import rules
from plumbline.operators.late_permits import estimate_final_totals
from plumbline.sources.tables import read_table
from tests.support import make_df, make_permit, collect_sorted_rows


def make_permit_arrivals(
    count: int, place: str, issued_week: int, file_week: int, feed: str = "a"
) -> list[dict]:
    issue_date = date.fromisocalendar(2021, issued_week, 3).isoformat()
    source_file = f"/drop/{feed}/data-feed-2021-{file_week}.csv"
    return [
        make_permit(
            0, source_file, pmt_date=issue_date, site_juris=place, pmt_units="3"
        )
    ] * count


def get_expected_permits_by_place(records: list[dict], **options) -> dict[str, float]:
    totals_df = estimate_final_totals(
        rules.apply_default_rules(make_df("permits", records)), **options
    )
    rows = collect_sorted_rows(
        totals_df, "jurisdiction", "permits", "expected_permits", "expected_dwellings"
    )
    assert sum(permits for _, permits, _, _ in rows) == len(records)
    assert [dwellings for *_, dwellings in rows] == pytest.approx(
        [3 * permits for _, _, permits, _ in rows]
    )
    return {place: permits for place, _, permits, _ in rows}


# Cumulative totals grow by half in the first week of reporting lag and by a third in the second.
REPORTING_TRIANGLE = [
    *make_permit_arrivals(4, "First", 1, 1),
    *make_permit_arrivals(2, "First", 1, 2),
    *make_permit_arrivals(2, "First", 1, 3),
    *make_permit_arrivals(2, "Second", 2, 2),
    *make_permit_arrivals(1, "Second", 2, 3),
    *make_permit_arrivals(5, "Third", 3, 3),
]


def test_recent_weeks_are_projected_from_historical_growth():
    assert get_expected_permits_by_place(REPORTING_TRIANGLE) == pytest.approx(
        {"FIRST": 8, "SECOND": 4, "THIRD": 10}
    )


def test_lags_beyond_settlement_window_do_not_affect_growth_factors():
    assert get_expected_permits_by_place(
        REPORTING_TRIANGLE, settled_after_weeks=1
    ) == pytest.approx({"FIRST": 8, "SECOND": 3, "THIRD": 7.5})


def test_stalled_feed_is_projected_from_its_own_latest_week():
    assert get_expected_permits_by_place(
        [*REPORTING_TRIANGLE, *make_permit_arrivals(1, "Stalled", 1, 1, feed="b")]
    )["STALLED"] == pytest.approx(2)


def test_records_without_valid_lag_are_not_extrapolated():
    [recent_permit] = make_permit_arrivals(1, "Third", 3, 3)
    invalid_lag_records = [
        *make_permit_arrivals(1, "Future", 4, 3),
        {**recent_permit, "site_juris": "Ancient", "pmt_date": "1921-01-20"},
        {**recent_permit, "site_juris": None, "pmt_date": None},
        {**recent_permit, "site_juris": "Unfiled", "source_file": "/drop/a/notes.csv"},
    ]
    unadjusted_counts = dict.fromkeys(["FUTURE", "ANCIENT", None, "UNFILED"], 1)
    assert get_expected_permits_by_place(
        [*REPORTING_TRIANGLE, *invalid_lag_records]
    ) == pytest.approx({"FIRST": 8, "SECOND": 4, "THIRD": 10, **unadjusted_counts})


def test_permits_issued_before_feed_start_do_not_inflate_growth_factors():
    pre_feed_records = [
        {**record, "pmt_date": "2021-01-03"}
        for record in make_permit_arrivals(50, "Earlier", 1, 2)
    ]
    expected = {"FIRST": 8, "SECOND": 4, "THIRD": 10, "EARLIER": 50}
    assert get_expected_permits_by_place(
        [*REPORTING_TRIANGLE, *pre_feed_records]
    ) == pytest.approx(expected)


def test_growth_from_zero_is_not_extrapolated():
    assert get_expected_permits_by_place(
        [
            *make_permit_arrivals(2, "Late", 1, 3),
            *make_permit_arrivals(1, "Young", 3, 3),
        ]
    ) == {"LATE": 2, "YOUNG": 1}


def test_month_end_estimate_accounts_for_most_late_arrivals(spark, data_dir):
    modelled_df = rules.apply_default_rules(read_table(spark, data_dir, "permits"))
    in_february = F.col("permit_month") == "202102"
    received_df = modelled_df.filter(
        week_monday(base_name(F.col("source_file"))) <= date(2021, 2, 22)
    )
    observed_count, estimate = (
        estimate_final_totals(received_df)
        .filter(in_february)
        .groupBy()
        .sum("permits", "expected_permits")
        .first()
    )
    final_count = modelled_df.filter(in_february).count()
    assert abs(final_count - estimate) < (final_count - observed_count) / 2, (
        observed_count,
        estimate,
        final_count,
    )
