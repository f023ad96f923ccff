import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewire.operators.scan import ordered_scan


def test_bucketed_scan_equals_plain_windows(spark):
    rnd = random.Random(1)
    rows, t = [], 0
    for i in range(400):
        # Gaps of up to a few buckets, so some buckets of a key are empty.
        t += rnd.choice([0, 1, 5, 40, 130])
        rows.append((rnd.choice(["a", "b", "c"]), t, i, rnd.randint(-5, 5)))
    df = spark.createDataFrame(rows, "k string, t long, i long, v int").withColumn("b", F.floor(F.col("t") / 50))
    got = ordered_scan(
        df, ["k"], ["t", "i"], "b",
        previous={"prev_v": F.col("v"), "prev_i": F.col("i")},
        following={"next_i": F.col("i")},
        running_sum={"sum_v": F.col("v")},
        running_max={"max_v": F.col("v")},
    )
    w = Window.partitionBy("k").orderBy("t", "i")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "k", "t", "i", "v", "b",
        F.lag("v").over(w).alias("prev_v"), F.lag("i").over(w).alias("prev_i"), F.lead("i").over(w).alias("next_i"),
        F.sum("v").over(upto).alias("sum_v"), F.max("v").over(upto).alias("max_v"),
    )
    cols = ["k", "t", "i", "prev_v", "prev_i", "next_i", "sum_v", "max_v"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
