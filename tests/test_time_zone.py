"""Results that involve time do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from cartwright import jobs
from conftest import data_root, rows_of_spark

TIME_JOBS = [jobs.monthly_revenue_report, jobs.channel_monthly_revenue_report, jobs.typed_export_lines,
             jobs.export_flat_csv_job, jobs.orders_after_load]


@pytest.mark.parametrize("job", TIME_JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, job):
    folder = os.path.join(data_root(), "sf0.001")
    in_utc = sorted(rows_of_spark(job(spark, folder)), key=repr)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = sorted(rows_of_spark(job(spark, folder)), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert elsewhere == in_utc
