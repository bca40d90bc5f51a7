"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from candlemill.jobs.layers import build_summary
from candlemill.models.dataset import build_training_rows_from_bars
from candlemill.plans import streams_sql
from candlemill.plans.inputs import BACKFILL_END
from candlemill.schemas import LIVE_SCORES
from candlemill.sources.landing import LandingZone
from candlemill.streaming.monitors import load_monitor_stream, restatement_alert_stream
from tests.helpers import (
    assert_same_rows,
    write_landing_file,
    load,
    run_sql,
    fail_before_publish,
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams an input as two files, injecting a failure during the second and then restarting."""

    def run(name, make_stream, stop_at):
        landing_dir = tmp_path / "landing"
        shutil.copytree(
            awkward_dir, landing_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        rows = [
            tuple(row.values())
            for row in pq.read_table(Path(awkward_dir) / f"{name}.parquet").to_pylist()
        ]

        def process_available_files():
            make_stream(
                LandingZone(spark, str(landing_dir)).stream(name, files_per_batch=1)
            ).catch_up()

        write_landing_file(landing_dir, name, rows[::2], "first")
        process_available_files()
        write_landing_file(landing_dir, name, rows[1::2], "second")
        with fail_before_publish(stop_at.name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            process_available_files()
        process_available_files()

    return run


def test_restatement_alerts_are_emitted_exactly_once(
    spark, awkward_dir, warehouse, deliver
):
    loads_df = LandingZone(spark, awkward_dir).read("price_bars")
    alerts_table = warehouse.restatement_alerts
    deliver(
        "bar_updates",
        lambda updates_df: restatement_alert_stream(updates_df, warehouse, loads_df),
        stop_at=alerts_table,
    )
    assert_same_rows(
        alerts_table.read(), run_sql(awkward_dir, streams_sql.STREAM_RESTATEMENT_ALERTS)
    )


def test_hourly_counts_survive_restart_in_non_utc_time_zone(
    awkward_dir, warehouse, deliver, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    deliver(
        "bar_updates",
        lambda updates_df: load_monitor_stream(updates_df, warehouse),
        stop_at=warehouse.hourly_loads,
    )
    assert_same_rows(
        warehouse.hourly_loads.read(),
        run_sql(awkward_dir, streams_sql.STREAM_LOAD_MONITOR),
    )
