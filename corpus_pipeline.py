"""From raw documents to token ids: the stages of the training corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents that the
next one works on; the last returns their token ids
and the texts decoded from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.llm.common import stored
from tidewire.llm.jobs import piece_model
from tidewire.llm.mixing import draw_mix
from tidewire.llm.pieces import encode_documents
from tidewire.llm.privacy import remove_personal_data
from tidewire.llm.quality import keep_good_documents
from tidewire.llm.simhash import drop_near_duplicates
from tidewire.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops unfit documents, and unfit lines from the others."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data, and names that reveal it, in the texts."""
    return remove_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for."""
    return draw_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts, and decodes them again from their ids."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
