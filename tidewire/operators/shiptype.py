"""Ship type category learned from movement, for vessels without static data.

Per-vessel movement features are aggregated from quality-filtered position
reports (speed distribution, navigation status shares, Class B share,
turn rate), labels come from the vessel's static profile, and a random
forest from Spark MLlib is trained on labelled vessels outside the
held-out set (MMSI divisible by 5).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["fishing", "towing", "leisure", "passenger", "cargo", "tanker"]


def ship_category(ship_type: Column) -> Column:
    """Category of a ship type code (null outside the six categories)."""
    return (
        F.when(ship_type == 30, "fishing")
        .when(ship_type.isin(31, 32, 52), "towing")
        .when(ship_type.isin(36, 37), "leisure")
        .when(ship_type.between(60, 69), "passenger")
        .when(ship_type.between(70, 79), "cargo")
        .when(ship_type.between(80, 89), "tanker")
    )


def movement_features(positions: DataFrame) -> DataFrame:
    sog = F.when(F.col("sog") < 102.3, F.col("sog"))

    def share(cond: Column) -> Column:
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return positions.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.avg(sog), F.lit(0.0)).alias("sog_mean"),
        F.coalesce(F.stddev_pop(sog), F.lit(0.0)).alias("sog_std"),
        F.coalesce(F.max(sog), F.lit(0.0)).alias("sog_max"),
        F.coalesce(F.percentile_approx(sog, 0.9, 1000), F.lit(0.0)).alias("sog_p90"),
        share(sog < 0.5).alias("still"),
        share(sog.between(0.5, 5.0)).alias("slow"),
        share(sog.between(5.0, 14.0)).alias("cruise"),
        share(sog > 14.0).alias("fast"),
        share(F.col("message_id").isin(18, 19)).alias("class_b"),
        share(F.col("nav_status") == 7).alias("fishing_status"),
        share(F.col("nav_status") == 1).alias("anchored"),
        share(F.col("nav_status") == 5).alias("moored"),
        share(F.col("nav_status") == 0).alias("underway"),
        F.coalesce(F.avg(F.abs(F.col("rate_of_turn_raw"))), F.lit(0.0)).alias("rot_abs"),
        F.coalesce(F.stddev_pop("cog"), F.lit(0.0)).alias("cog_std"),
        (F.max("latitude") - F.min("latitude") + F.max("longitude") - F.min("longitude")).alias("extent"),
    )


FEATURES = ["sog_mean", "sog_std", "sog_max", "sog_p90", "still", "slow", "cruise", "fast", "class_b",
            "fishing_status", "anchored", "moored", "underway", "rot_abs", "cog_std", "extent"]


def ship_type_inference(positions: DataFrame, profiles: DataFrame, min_reports: int = 20,
                        seed: int = 7) -> DataFrame:
    feats = movement_features(positions).filter(F.col("reports") >= min_reports).fillna(0.0, FEATURES)
    labels = profiles.select("mmsi", ship_category(F.col("ship_type")).alias("label"))
    data = feats.join(labels, "mmsi", "left")
    train = data.filter(F.col("label").isNotNull() & (F.col("mmsi") % 5 != 0))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="x")
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=60, maxDepth=8, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    names = model.stages[0].labels
    scored = model.transform(data.withColumn("label", F.lit(names[0])))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=names)
    return to_name.transform(scored).select("mmsi", "predicted")
