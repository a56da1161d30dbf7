"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve the input columns. Null and empty texts fail the quality rules; later stages
treat them as empty. Duplicate rows are retained until the near-duplicate stage, which keeps one.
Null ids and sources are treated as ordinary values, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from hourline.llm import line_chunks, mixing, packing, quality, simhash, tokens
from hourline.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILENAME, read_corpus_table
from hourline.llm.rows import unique_column_name
from hourline.workspace import resolve_output_folder, releasing_stages, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.filter_by_policy(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks, update `n_chars`, and drop documents that lose all their words."""
    removed_col = unique_column_name(docs, "removed_lines")
    cleaned_df = line_chunks.remove_repeated_chunks(docs, report=removed_col)
    is_changed = size(removed_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_changed, length).otherwise(col("n_chars"))
        )
    return cleaned_df.filter(~is_changed | col("text").rlike(r"\S")).drop(removed_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Copies keep their id."""
    return mixing.mix_documents(docs, mixing.round_robin_weights(*SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return packing.pack_pieces(
        tokens.tokenize_into_pieces(
            docs, tokens.resolve_tokenizer_path(TOKENIZER_FILENAME)
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes Parquet to `out_dir` for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    out_dir = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        with releasing_stages(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs
