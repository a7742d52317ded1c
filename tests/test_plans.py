"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.made_up import append_input_file, request
from watchfloor.plans.catalog import discover_jobs
from watchfloor.sources.tables import stream_table
from watchfloor.streaming.job import (
    LOCAL_SESSION_MERGE_CONF,
    StreamJob,
    run_until_terminated,
)
from watchfloor.streaming.web import sessions


@pytest.fixture
def final_plan(spark, awkward_dir, many_partitions, capsys):
    """Provide a function that runs a job and returns its final physical plan after adaptive query execution."""

    def get_final_plan(name: str) -> str:
        result_df = discover_jobs()[name](spark, awkward_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_session_windows_merge_before_shuffle_and_spark_conf_is_restored(
    spark, tmp_path, capsys
):
    append_input_file(tmp_path, "web_requests", [request()])
    _, query = sessions(StreamJob(str(tmp_path / "job"))).start(
        stream_table(spark, str(tmp_path), "web_requests")
    )
    run_until_terminated([query])

    query.explain()
    assert "MergingSessions" in capsys.readouterr().out.partition("Exchange")[2]
    assert not LOCAL_SESSION_MERGE_CONF.keys() & spark.conf.getAll.keys()
