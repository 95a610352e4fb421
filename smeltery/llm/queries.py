"""Queries that run each corpus operator with production settings on a directory of ``<table>.parquet`` exports."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import Files
from smeltery.functions.times import utc_now
from smeltery.llm import warc
from smeltery.llm.decontamination import flag_contaminated
from smeltery.llm.embedding_dedup import find_embedding_duplicates
from smeltery.llm.html.extraction import extract_main_text, fit_labeller
from smeltery.llm.line_dedup import dedup_lines
from smeltery.llm.packing import pack_documents
from smeltery.llm.pseudonyms import pseudonymize
from smeltery.llm.quality import fit_grader, grade_documents
from smeltery.llm.simhash_dedup import find_simhash_duplicates
from smeltery.llm.suffix_dedup import remove_repeated_passages
from smeltery.llm.tokens import Vocabulary
from smeltery.session import new_scratch_path
from smeltery.sources.folder import table_path

MIN_COSINE = 0.93
JUNK, TOXIC, GOOD = range(3)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.smeltery.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "a public key, for trials only"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the labels to three grades: junk, well written but toxic, and good. A null ``quality`` gives a null grade."""
    well_written_grade = F.when(F.col("toxic") == 1, TOXIC).otherwise(GOOD)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, well_written_grade
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load ``VOCABULARY_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = (
        tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return Vocabulary.parse(
        Files(spark).read_text(f"{tokenizer_dir}/{VOCABULARY_FILE}")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being ``GOOD``, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    graded_docs = grade_documents(
        docs, fit_grader(docs, read_ratings(spark, data_dir)), GOOD
    )
    return graded_docs.select("doc_id", "expected_grade", "tail_probability", "kept")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and its near-duplicate group."""
    groups = find_simhash_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a SHA-256 digest of the remaining bytes."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    return pseudonymize(read_table(spark, data_dir, "documents"), key).select(
        "doc_id", "text", "n_replaced", "kinds"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    flagged_docs = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_docs.select("doc_id", "contaminated", "item_ids", "similarity")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, each with its position in a training batch."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), read_vocabulary(spark)
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages"), utc_now()),
        archive_dir,
    )
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
