"""Jobs that run the operators with their production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from hourline.llm import line_chunks, mixing, packing, quality, simhash, tokens
from hourline.llm.neighbours import MultiIndex
from hourline.llm.personal_data import DETECTORS
from hourline.llm.sanitising import TERM_KIND, sanitise
from hourline.llm.site_templates import extract_main_text
from hourline.llm.warc_reader import assemble_captures, read_records
from hourline.llm.warc_writer import PAGE_ID_FIELD, write_archives
from hourline.operators.crowding import salted_join
from hourline.sources.tables import table_path
from hourline.workspace import resolve_output_folder, materialize, write_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `embeddings` or `conversations` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger and return it with the results of the basic and current policies."""
    ledger_df = quality.build_quality_ledger(
        read_corpus_table(spark, data_dir, "documents")
    )
    stored_df = write_table(
        ledger_df, f"{resolve_output_folder(spark, out_dir)}/quality_ledger"
    )
    return quality.apply_policy(stored_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASIC_POLICY.keeps(col("failed"))).alias("base_failed"),
        *("kept", "failed", "policy_version"),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by disabling each rule under each policy."""
    return quality.ablate_rules(quality_ledger(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate chunks, and the removed line numbers."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = line_chunks.remove_repeated_chunks(docs_df)
    return deduplicated_df.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group id."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the words used in the mix."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    usage_df = mixing.plan_mix(
        docs_df, mixing.round_robin_weights(*SOURCE_WEIGHTS)
    ).usage()
    return usage_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = tokens.tokenize_into_pieces(
        docs_df, tokens.resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    )
    return packing.pack_pieces(pieces_df.drop("ids"))


def sanitised_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, all replaced spans, and SHA-256 digests.

    `base_sha256` hashes the spans found by the detectors; `text_sha256` hashes the sanitised text.
    """

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", span_strings)

    pii_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
        ),
        sha2(serialize_spans(pii_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(TERM_KIND).alias("n_terms"),
        sha2("text", 256).alias("text_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarise each page's capture.

    The page id comes from the capture's metadata record. For revisit records, `refers_to` is the id
    of the original page.
    """
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    page_id_fields = F.filter(
        flatten("metadata.fields"), lambda field: field["name"] == PAGE_ID_FIELD
    )
    captures_df = materialize(
        assemble_captures(read_records(spark, archive_dir, payloads=False)).select(
            get(page_id_fields, 0)["value"].cast("long").alias("page_id"),
            *("response.payload_bytes", "response.payload_digest", "record_type"),
            coalesce("refers_to", "capture_id").alias("original"),
        )
    )
    responses_df = captures_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr("original", "page_id AS refers_to")
    revisits_df = captures_df.filter("record_type = 'revisit'")
    resolved_df = salted_join(revisits_df, originals_df, ["original"], "page_id")
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).drop(
        "original"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text, its length, and the number of template subtrees removed."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_subtrees")
