"""Invariants the jobs promise, checked on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from tidewire.plans import jobs

KEY = ["source_topic", "partition", "offset"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_every_message_is_decoded_or_a_dead_letter(spark, folder):
    messages = jobs.assemble_fragments(spark, folder).select(*KEY)
    decoded = jobs.decode_headers(spark, folder).select(*KEY)
    letters = jobs.dead_letters(spark, folder).select(*KEY)
    assert decoded.join(letters, KEY).count() == 0
    both = decoded.unionByName(letters)
    assert both.count() == messages.count()
    assert messages.join(both, KEY, "left_anti").count() == 0


def test_class_a_grades_sum_to_decoded_class_a(spark, folder):
    total = jobs.class_a_grades_hourly(spark, folder).agg(F.sum("records")).first()[0]
    assert total == jobs.class_a_positions(spark, folder).count()


def test_fragment_lines_are_assembled_or_left_over_once(spark, folder):
    headers = jobs.fragment_headers(spark, folder).filter(F.col("total").isNotNull() & (F.col("total") != 1))
    in_messages = jobs.assemble_fragments(spark, folder).filter(F.col("n_lines") > 1).agg(F.sum("n_lines")).first()[0]
    single_fragments = (
        jobs.assemble_fragments(spark, folder).filter(F.col("n_lines") == 1).join(headers.select(*KEY), KEY).count()
    )
    left = jobs.incomplete_fragments(spark, folder).count()
    assert in_messages + single_fragments + left == headers.count()


def test_quality_filter_is_a_subset_without_errors(spark, folder):
    kept = jobs.quality_filter(spark, folder)
    assert kept.filter(F.col("record_quality") == "ERROR").count() == 0
    graded = jobs.grade_records(spark, folder)
    coords = ["source_topic", "source_partition", "source_offset"]
    assert kept.join(graded, coords, "left_anti").count() == 0


def test_dead_letter_rate_counts_match(spark, folder):
    rate = jobs.dead_letter_rate(spark, folder).agg(F.sum("messages"), F.sum("dead")).first()
    assert rate[0] == jobs.assemble_fragments(spark, folder).count()
    assert rate[1] == jobs.dead_letters(spark, folder).count()
