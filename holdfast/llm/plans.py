"""Predefined full-table jobs with the signature ``job(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``benchmark.parquet`` (item_id, text) and ``pages.parquet`` (page_id, url, html).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import pii, secret_scan
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.html.extraction import extract_main_text
from holdfast.llm.html.training import (
    sample_weakly_labelled_examples,
    generate_synthetic_examples,
    train_extractor,
)
from holdfast.llm.language_id import identify_languages, train_language_model
from holdfast.llm.line_dedup import drop_boilerplate_lines
from holdfast.llm.piece_model import read_piece_model
from holdfast.llm.sharding import assign_shards, shard_names, write_shards
from holdfast.llm.simhash import find_near_duplicates
from holdfast.llm.spans import format_spans
from holdfast.llm.tokenization import encode_documents
from holdfast.runtime.scratch import job_folder

N_SHARDS = 64
N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and report whether the IDs decode to its text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(docs, read_piece_model(model_file))
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs frequently across documents."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_dropped")


def document_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = N_SHARDS,
    output: str | None = None,
) -> DataFrame:
    """Write the documents to shards and read the shard assignments back from the output files."""
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"), shard_names(n_shards)
    )
    written = write_shards(assigned, job_folder(spark, output) / "shards")
    return written.select("doc_id", "slot", "shard")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = read_table(spark, data_dir, "pages")
    model = train_extractor(
        sample_weakly_labelled_examples(pages).unionByName(
            generate_synthetic_examples(spark)
        )
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, model).select("page_id", "url", "text", n_chars)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document. Per-kind counts include only unobfuscated matches."""
    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_summary_columns(pii.PII_KINDS),
        _count_spans(F.col("spans"), "base", False).alias("n_disguised"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep."""
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), digest_all=True
    )
    return duplicates.drop("doc_key")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    ownership = secret_scan.OwnershipConfig(repository="doc_id", owner="source")
    findings = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), ownership
    )
    spans = F.col("spans")
    return findings.select(
        "doc_id",
        *_span_summary_columns(
            [rule.kind for rule in secret_scan.SECRET_PATTERNS if rule.base]
        ),
        _count_spans(spans, "verdict", secret_scan.EXAMPLE).alias("n_examples"),
        _count_spans(spans, "verdict", secret_scan.LIVE).alias("n_live"),
        format_spans(_filter_spans(spans, "verdict", secret_scan.LIVE)).alias(
            "live_spans"
        ),
    )


def _span_summary_columns(kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a checksum of the base spans, plus all spans as a string."""
    base_spans = _filter_spans(F.col("spans"), "base", True)
    return [
        *[_count_spans(base_spans, "kind", kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def _filter_spans(spans: Column, field: str, value: str | bool) -> Column:
    return F.filter(spans, lambda span: span[field] == value)


def _count_spans(spans: Column, field: str, value: str | bool) -> Column:
    return F.size(_filter_spans(spans, field, value)).cast("long")
