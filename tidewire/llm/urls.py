"""URL filter: explicit rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import stored

# (verdict, host and path prefix)
Rule = tuple[str, str]
# Labelled URLs that training takes at most; more add little to so few features.
MAX_LABELLED = 20_000
GRAM_SIZES = (3, 4, 5)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z
    in lower case; empty for null or where there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty like the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  Meant for rule lists that fit a plan, up to some hundreds.
    """
    found = verdict = F.lit(None).cast("string")
    for answer, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the last that fits wins
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
        verdict = F.when(fits, F.lit(answer)).otherwise(verdict)
    return found, verdict


def train_classifier(labelled: DataFrame, features: int = 1 << 14, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit on ``host, path, blocked`` (0 or 1); null if only one class occurs.

    At most ``max_labelled`` distinct URLs are used, chosen by hash and so the
    same in every run.
    """
    chosen = labelled.groupBy("host", "path").agg(F.max("blocked").cast("double").alias("blocked"))
    chosen = stored(chosen.orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled), "labelled-urls")
    balance = {row["blocked"]: row["count"] for row in chosen.groupBy("blocked").count().collect()}
    if len(balance) < 2:
        return None
    total = sum(balance.values())
    # Both classes count the same, however rare one is.
    weight = F.when(F.col("blocked") == 1, total / (2 * balance[1.0])).otherwise(total / (2 * balance[0.0]))
    grams = [NGram(n=n, inputCol="characters", outputCol=f"grams{n}") for n in GRAM_SIZES]
    names = ", ".join(f"grams{n}" for n in GRAM_SIZES)
    steps = [
        SQLTransformer(statement="SELECT *, split(concat('^', host, path, '$'), '') AS characters FROM __THIS__"),
        *grams,
        SQLTransformer(statement=f"SELECT *, concat({names}) AS grams FROM __THIS__"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(labelCol="blocked", weightCol="weight", regParam=0.01, maxIter=25),
    ]
    return Pipeline(stages=steps).fit(chosen.withColumn("weight", weight))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_probability`` for each row.

    ``verdict`` is the rule's, else ``block`` where the classifier's
    probability reaches ``threshold``, else ``allow``.  Without ``labelled``
    (``url, blocked``) the classifier learns from the URLs that rules decide.
    Null URLs have empty host and path; if the labels hold one class only,
    everything without a rule is allowed and the probability is null.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, answer = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumn("rule", rule).withColumn("answer", answer)
    if labelled is None:
        examples = ruled.filter("answer IS NOT NULL").select("host", "path", (F.col("answer") == "block").cast("int").alias("blocked"))
    else:
        examples = labelled.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("int").alias("blocked"))
    model = train_classifier(examples.filter("blocked IS NOT NULL"))
    if model is None:
        scored = ruled.withColumn("blocked_probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(ruled).withColumn("blocked_probability", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked_probability") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("answer", learned).alias("verdict"), "blocked_probability")
