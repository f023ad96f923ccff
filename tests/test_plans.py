"""Checks on physical plans: JVM-only stateless stages, pruned scans, no needless shuffles."""

import os

from tidewire.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_record_stages_do_not_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.route_by_type, jobs.hour_partitions, jobs.completeness_score):
        plan = _plan(job(spark, folder))
        assert "Exchange" not in plan, job.__name__
        assert "Python" not in plan, job.__name__


def test_grading_broadcasts_code_tables_and_prunes_columns(spark, data_dir):
    plan = _plan(jobs.grade_records(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    # The decoded-record scan reads only the columns the checks use.
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "source_topic" in line][0]
    assert "binary_data" not in scan and "destination" not in scan


def test_decoding_runs_without_python(spark, data_dir):
    plan = _plan(jobs.class_a_positions(spark, os.path.join(data_dir, "sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan
