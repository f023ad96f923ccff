"""Runnable training-data jobs over the ``documents`` and ``pages`` tables.

Each takes a session and the folder of tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import alignment, archives, lines, mixing, packing, phrases, pieces, privacy, quality, repeats, simhash, urls
from tidewire.llm.common import stored
from tidewire.session import checkpoint_root, fresh_subdir
from tidewire.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_model(folder: str | None = None) -> str:
    return tokenizer_file(PIECE_MODEL, folder)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, with the counts that decide."""
    return quality.judge_documents(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into rows of 2,048 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's ids, and of the text decoded from
    them, to compare encoders between releases."""
    encoded = pieces.encode_documents(read_table(spark, folder, "documents"), piece_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def archived_pages(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write all pages as WARC records in ZIP packages, read the packages back
    and list the records."""
    destination = destination or fresh_subdir(checkpoint_root(spark), "archives")
    packages = archives.write_packages(read_table(spark, folder, "pages"), destination)
    return archives.read_packages(packages, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that reveal it."""
    found = privacy.find_personal_data(read_table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by classifier."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and
    what is left without them, with its digest."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda start, end: end - start), F.lit(0), lambda total, n: total + n)
    return cleaned.select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in
    each document, and how usual its links between them are."""
    docs = read_table(spark, folder, "documents")
    found = alignment.align_documents(docs, tokenizer_file(BYTE_TOKENIZER), piece_model())
    aligned = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned", "zstd")
    links = alignment.link_strength(aligned, stored(alignment.pair_strength(aligned), "pair-strength"), "row")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    sums = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")]
    documents = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", digest)
    return documents.join(links, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def usual_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases that occur far more often than their words
    would by chance."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others hold them too, and a
    digest of what is left."""
    cleaned = lines.drop_shared_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
