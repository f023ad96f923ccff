import os

from pyspark.sql import functions as F

from tidewire.operators import analytics as A
from tidewire.operators import quality as Q
from tidewire.operators.shiptype import ship_category, ship_type_inference
from tidewire.sources.tables import read_table


def held_out_scores(spark, folder):
    reports = read_table(spark, folder, "decoded_reports")
    codes = Q.code_tables(read_table(spark, folder, "code_rules"))
    positions = A.position_rows(Q.grade_records(reports, codes))
    profiles = A.vessel_static_profile(reports)
    predicted = ship_type_inference(positions, profiles)
    truth = profiles.select("mmsi", ship_category(F.col("ship_type")).alias("label")).filter(
        F.col("label").isNotNull() & (F.col("mmsi") % 5 == 0)
    )
    held = predicted.join(truth, "mmsi").cache()
    n = held.count()
    accuracy = held.filter(F.col("predicted") == F.col("label")).count() / n
    majority = held.groupBy("label").count().agg(F.max("count")).first()[0] / n
    return n, accuracy, majority


def test_held_out_accuracy_beats_majority(spark, data_dir):
    n, accuracy, majority = held_out_scores(spark, os.path.join(data_dir, "sf0.1"))
    assert n >= 10
    assert accuracy >= majority + 0.05, (n, accuracy, majority)
