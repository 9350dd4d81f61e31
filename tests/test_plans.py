"""Compare each plan with its independent reference SQL, where one exists, on three datasets.

The edge-case dataset (``awkward_dir``) runs with broadcast joins disabled to exercise the salted
joins used for large tables, and in a non-UTC session time zone to catch time zone dependencies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from lexmill.plans.catalog import PLANS
from lexmill.sources.scratch import scratch_scope
from tests.comparison import assert_matches_sql

SETTINGS_BY_FOLDER = {
    "small_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty_dir": {},
}

# On tables this small, single-task stages dominate the runtime, so run several plans concurrently.
CONCURRENT_PLANS = 6


def _plans_with_sql():
    for name, plan in PLANS.items():
        sql_module_name = f"{plan.__module__}_sql"
        if find_spec(sql_module_name):
            sql = getattr(import_module(sql_module_name), plan.__name__.upper(), None)
            if sql:
                yield pytest.param((plan, sql), id=name)


def _check(spark, data_dir, plan, sql):
    with scratch_scope(spark):
        assert_matches_sql(plan(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def checks(request, spark_session):
    """Submit each selected test's comparison to a thread pool and yield the futures."""
    sessions = {folder: spark_session.newSession() for folder in SETTINGS_BY_FOLDER}
    for folder, settings in SETTINGS_BY_FOLDER.items():
        for key, value in settings.items():
            sessions[folder].conf.set(key, value)
    pool = ThreadPoolExecutor(CONCURRENT_PLANS)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            folder, plan_and_sql = (
                item.callspec.params["folder"],
                item.callspec.params["stated"],
            )
            data_dir = request.getfixturevalue(folder)
            futures[folder, plan_and_sql] = pool.submit(
                _check, sessions[folder], data_dir, *plan_and_sql
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SETTINGS_BY_FOLDER)
@pytest.mark.parametrize("stated", list(_plans_with_sql()))
def test_plan_matches_reference_sql(checks, stated, folder):
    checks[folder, stated].result()
