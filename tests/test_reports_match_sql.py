"""Test that every report with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline import catalog, settings
from tests.support import assert_matches_sql, get_sample_tables_dir

REPORTS = {
    name: report
    for name, report in catalog.reports().items()
    if catalog.get_reference_sql(report)
}

# Force the large-table code paths on small inputs: key slicing, shuffle joins and stream replays
# over multiple runs. The time zone override checks that no result depends on the session time zone.
LARGE_SCALE_CONF = {
    settings.SLICE_ROWS.key: "5",
    settings.BROADCAST_ROWS.key: "1",
    settings.BUCKET_ROWS.key: "20",
    settings.REPLAY_DELIVERIES.key: "3",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def folders(awkward_tables, empty_tables):
    return {
        "sample": get_sample_tables_dir("sf0.001"),
        "awkward": awkward_tables,
        "empty": empty_tables,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected test case. Cases run concurrently because a single one leaves most cores idle."""

    def run_report(name: str, data: str):
        session = spark.newSession()
        for key, value in LARGE_SCALE_CONF.items() if data == "awkward" else ():
            session.conf.set(key, value)
        return REPORTS[name](session, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_report, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_report_matches_reference_sql(results, folders, name, data):
    assert_matches_sql(
        results[name, data].result(),
        catalog.get_reference_sql(REPORTS[name]),
        folders[data],
    )
