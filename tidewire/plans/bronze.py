"""The main job: raw lines to graded records and dead letters, then the sinks.

Stages: drop blank lines, repair formatting, reassemble fragments, decode
(or set aside as dead letters), label binary application messages, pair
Class B static parts and add their merged records, grade every record,
and fan out to hourly Parquet, the JSON record topic and the dead-letter
topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators import asm as M
from tidewire.operators import decode as D
from tidewire.operators import pairing as P
from tidewire.operators import quality as Q
from tidewire.plans.feed import build_feed
from tidewire.session import materialize
from tidewire.sources import sinks as S


@dataclass
class BronzeOutputs:
    records: DataFrame
    dead_letters: DataFrame


def records_with_merges(records: DataFrame, pair_ttl_seconds: int = 300) -> DataFrame:
    """Decoded records plus one merged record per Class B static pair, filed
    under part A's topic and the arrival of the part that completed it."""
    merged = P.merge_static_parts(P.static_part_runs(records, pair_ttl_seconds), keep=("arrival_ts",))
    merged = merged.withColumn("source_topic", F.col("topic")).drop("topic")
    base = records.withColumn("type24_joined", F.lit(None).cast("boolean"))
    return base.unionByName(merged, allowMissingColumns=True)


def with_asm(records: DataFrame) -> DataFrame:
    """Add the decoded application data of binary messages as JSON text."""
    binary = F.col("message_id").isin(6, 8)
    return records.withColumns(
        {"asm_type": F.when(binary, M.asm_type()), "asm_data_json": F.when(binary, M.asm_json())}
    )


def bronze(raw_lines: DataFrame, code_rules: DataFrame, fragment_ttl_seconds: int = 30,
           pair_ttl_seconds: int = 300, verify_checksum: bool = True) -> BronzeOutputs:
    feed = build_feed(raw_lines, fragment_ttl_seconds, verify_checksum)
    # Decoded records feed both the pairing scan and grading: decode once.
    records = materialize(with_asm(D.to_records(D.valid_messages(feed.classified))))
    records = records_with_merges(records, pair_ttl_seconds)
    graded = Q.grade_records(records, Q.code_tables(code_rules))
    return BronzeOutputs(graded, D.dead_letters(feed.classified))


def fan_out(outputs: BronzeOutputs, destination: str, publish_topics: bool = True,
            batch: str | None = None, brokers: str | None = None) -> dict[str, str]:
    """Write hourly Parquet always; JSON records and dead letters unless
    ``publish_topics`` is off.  These go to the topics of a Kafka cluster when
    ``brokers`` names its servers, else to folders of JSON lines."""
    # Three writers read the same records: materialize them once.
    records = outputs.records.persist(StorageLevel.MEMORY_AND_DISK)
    letters = outputs.dead_letters.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = batch or S.batch_name(records)
        paths = {"bronze": f"{destination}/bronze"}
        S.write_hourly_parquet(records, paths["bronze"], batch)
        if publish_topics and brokers:
            kafka_writer(S.json_records(records), brokers, "ais.ingest").save()
            kafka_writer(S.dead_letter_json(letters), brokers, "ais.parse.dlq").save()
        elif publish_topics:
            paths["ingest"] = f"{destination}/ais.ingest/batch={batch}"
            paths["dlq"] = f"{destination}/ais.parse.dlq/batch={batch}"
            S.json_records(records).write.mode("overwrite").json(paths["ingest"])
            S.dead_letter_json(letters).write.mode("overwrite").json(paths["dlq"])
    finally:
        records.unpersist()
        letters.unpersist()
    return paths


def kafka_writer(frame: DataFrame, bootstrap_servers: str, topic: str):
    """A batch Kafka writer for ``key, value`` frames (at-least-once)."""
    return (
        frame.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
