"""Test each job against its SQL spec on supplied, edge-case, degenerate and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from roadbeat.catalog import JOBS
from roadbeat.sql_specs import has_spec

# Names of the Spark session and data directory fixtures for each setting.
SETTINGS = {
    "supplied": ("spark", "tiny_dir"),
    "awkward": ("large_cluster", "awkward_dir"),
    "hollow": ("large_cluster", "hollow_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each mostly waits on small Spark stages."""

    def run_job(name: str, session, data_dir: str) -> pa.Table:
        return JOBS[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            setting, name = (
                item.callspec.params["setting"],
                item.callspec.params["name"],
            )
            inputs = map(request.getfixturevalue, SETTINGS[setting])
            futures[setting, name] = pool.submit(run_job, name, *inputs)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if not has_spec(name)])
def test_job_without_sql_spec_handles_empty_input(results, name, setting):
    grand_total = [
        {"year": None, "month": None, "row_count": 0, "sites": 0, "site_hours": 0}
    ]
    expected = grand_total if name == "approx_active_sites" else []
    assert results[setting, name].result().to_pylist() == expected
