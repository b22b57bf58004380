"""Queries that run each operator on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.chat import (
    format_conversations,
    extract_loss_texts,
    parse_conversation,
)
from funnelspark.llm.decontamination import find_contamination
from funnelspark.llm.language_id import (
    extract_document_features,
    identify_languages,
    extract_page_features,
)
from funnelspark.llm.language_model import fit_language_model
from funnelspark.llm.near_duplicates import find_near_duplicate_groups
from funnelspark.llm.packing import pack_by_retrieval
from funnelspark.llm.pii import find_pii, fit_span_classifier
from funnelspark.llm.pii_rules import PII_KINDS
from funnelspark.llm.quality import fit_quality_model, score_quality
from funnelspark.llm.search import bm25_top_k
from funnelspark.llm.sharding import assign_shards
from funnelspark.llm.web_archive import WebArchive
from funnelspark.session import new_scratch_path

# Per-row storage overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 8
TURNS_PER_PART = 64


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def bm25_search(
    spark: SparkSession, source_dir: str, *, k: int = 10, query_spacing: int = 50
) -> DataFrame:
    """Return the top-k corpus matches for each document whose ID is a multiple of `query_spacing`.

    The full text is used as the query, and self-matches are not excluded.
    """
    docs = read_corpus_table(spark, source_dir, "documents")
    queries = docs.where(F.col("doc_id") % query_spacing == 0)
    return bm25_top_k(
        docs, queries.select(F.col("doc_id").alias("query_id"), "text"), k
    )


def ring_shards(spark: SparkSession, source_dir: str, *, shards: int = 24) -> DataFrame:
    """Build a shard manifest with each document's size, checksum, shard and slot.

    The balancing guarantee (`law`) is 'rows': shard row counts differ by at most one. Assignment
    also depends on shard load, so `grown_shard` (the assignment after adding a shard) is null.
    """
    text = F.col("text").cast("binary")
    manifest = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = assign_shards(manifest, "doc_id", shards)
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, a base span digest and all spans."""
    docs = read_corpus_table(spark, source_dir, "documents")
    spans = F.col("pii_spans")
    fields = ("kind", "start", "end")
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_pii(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.check
        ),
        _sha256(_format_spans(base_spans, *fields)).alias("base_sha256"),
        _format_spans(spans, *fields).alias("spans"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a weakly supervised quality score and a `keep` flag for each document."""
    docs = read_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs)).drop("text")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicate_groups(read_corpus_table(spark, source_dir, "documents"))


def retrieval_packing(
    spark: SparkSession, source_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = pack_by_retrieval(
        read_corpus_table(spark, source_dir, "documents"), tokenizer_file
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched words, items and spans to remove."""
    docs = read_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, source_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("removal_spans"), "start", "end").alias("removal_spans"),
    )


def warc_round_trip(
    spark: SparkSession, source_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back through the URL index, and return the record metadata.

    `archive_dir` defaults to a new scratch directory in shared storage.
    """
    pages = read_corpus_table(spark, source_dir, "pages")
    archive = WebArchive(spark, archive_dir or new_scratch_path(spark, "archive"))
    archive.write(pages)
    records = archive.records(archive.captures_of(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of each document (by `doc_id`) and web page (by `page_id`).

    The documents' `lang` column is used only to train the text model on a sample, not as a feature.
    """
    docs = read_corpus_table(spark, source_dir, "documents")
    pages = read_corpus_table(spark, source_dir, "pages").select(
        "page_id", "url", "html"
    )
    features_df = extract_document_features(docs, "doc_id").unionByName(
        extract_page_features(pages), True
    )
    result_df = identify_languages(features_df, fit_language_model(docs))
    return result_df.select(
        "doc_id", "page_id", "declared", "language", "confidence", "accepted"
    )


def chat_round_trip(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss spans.

    Long conversations are split into parts that are formatted, parsed and counted in parallel.
    Spark has no incremental SHA-256, so the parts are still collected into one row per
    conversation, but only for concatenation and hashing.
    """
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = format_conversations(turns, turns_per_part=turns_per_part).select(
        "*",
        parse_conversation(formatted).alias("turns"),
        F.array_join(extract_loss_texts(formatted, spans), "").alias("trained"),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    part_texts = F.struct("part", F.array_join(lines, "").alias("lines"), "trained")
    conversations = parsed_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part_texts)).alias("parts"),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("trained")).alias("loss_chars"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("escaped_turns").cast("int").alias("escaped_turns"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        _sha256(F.array_join("parts.lines", "")).alias("turns_sha256"),
        "loss_chars",
        _sha256(F.array_join("parts.trained", "")).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
