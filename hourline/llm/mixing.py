"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The mix is a sequence of block positions, called seats. A source with target `t` has the quotients
`t/1, t/3, t/5, ...`, and seats are allocated in descending quotient order. Splitting the sequence
into shards gives every shard an integer quota per source, and any prefix of the shards is also
proportional. Each source's documents are then arranged in seeded random order and split into
blocks that fill its seats; no word is repeated until its entire source has been used once.

Planning runs entirely in Spark SQL on word counts rather than texts. Sources, documents and seats
are ranked in buckets so that each can scale, and only scalars are collected to the driver.

A null source is treated as its own source, and a null text has size 0. Rows with the same `doc_id`,
text and source count as one document. Ties are broken by source name, nulls last. Nothing is
sampled if there are no words or no positive weights, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
)

from hourline.llm.arrays import text_or_empty, words
from hourline.llm.rows import (
    hash_range_bucket,
    unique_column_name,
    document_key,
    non_negative_hash,
    deduplicate_by_key,
    with_exclusive_running_sum,
    enable_skew_split,
)
from hourline.workspace import materialize

WeightFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Size and layout parameters for a data mix.

    The mix has `share` times the corpus word count and uses each source at most `max_epochs` times.
    A block has `block_words` words, or fewer if the average source would otherwise get fewer than
    `blocks_per_source` blocks. A shard has `shard_blocks` blocks.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    blocks_per_source: int = 512
    shard_blocks: int = 4096
    seed: int = 42

    def __post_init__(self) -> None:
        counts = (
            self.max_epochs,
            self.block_words,
            self.blocks_per_source,
            self.shard_blocks,
        )
        if self.share < 0 or min(counts) < 1:
            raise ValueError(
                "share must not be negative, and every count must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `documents` lists each `document` with its `source`, `size`, `source_size` and `target`. `seats`
    lists each block's `source`, `seat` and `shard`. `excerpts` maps each `seat` to the word ranges
    that fill it (`document`, `start`, `length`) and the source `epoch` they belong to.
    """

    block_words: int
    documents: DataFrame
    seats: DataFrame
    excerpts: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.seats.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return `documents` with the number of words `taken` from each, including repeats."""
        words_taken_df = self.excerpts.groupBy("document").agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(words_taken_df, "document", "left").fillna(
            {"taken": 0}
        )


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFn:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(0.0))
    )


def round_robin_weights(*weights: float) -> WeightFn:
    """Return a function that assigns weights round-robin to sources in code-point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        sort_order = asc_nulls_last("source")
        partitioned_df = sources_df.repartitionByRange(sort_order)
        bucketed_df = materialize(
            partitioned_df.withColumn("bucket", spark_partition_id())
        )
        ranked_df = with_exclusive_running_sum(
            bucketed_df, [], [sort_order], lit(1), "rank"
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(w) for w in weights])[weight_index]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame, weight_fn: WeightFn, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a mix plan. `weight_fn` adds a `weight` column to a DataFrame with one row per `source`."""
    word_count = size(words(text_or_empty())).cast("long")
    word_counts_df = docs.select(
        _document_key().alias("document"), "source", word_count.alias("size")
    )
    distinct_docs_df = materialize(
        word_counts_df.withColumn("origin", struct("source")).distinct()
    )
    sources_df = distinct_docs_df.groupBy("origin", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    targets_df = _with_target_sizes(materialize(weight_fn(sources_df)), config)
    word_budget, n_sources = targets_df.agg(
        F.sum("target"), count_if(col("target") > 0)
    ).first()
    word_budget = word_budget or 0.0
    max_block_words = round(word_budget) // (
        max(n_sources, 1) * config.blocks_per_source
    )
    block_words = min(max(max_block_words, 1), config.block_words)

    seats_df = _apportion_blocks(
        targets_df, round(word_budget / block_words), word_budget, n_sources
    )
    seats_df = seats_df.withColumn("shard", expr(f"seat DIV {config.shard_blocks}"))
    quotas_df = seats_df.groupBy("origin").agg(
        (count("*") * block_words).alias("quota")
    )
    source_stats_df = targets_df.drop("source").join(quotas_df, "origin", "left")
    documents_df = distinct_docs_df.join(enable_skew_split(source_stats_df), "origin")
    excerpts_df = _assign_blocks(documents_df, block_words, config).join(
        seats_df, ["origin", "block"]
    )
    return MixPlan(
        block_words,
        documents_df.select("document", "source", "size", "source_size", "target"),
        seats_df.select("source", "seat", "shard"),
        excerpts_df.select(
            "shard", "seat", "source", "document", "epoch", "start", "length"
        ),
    )


def mix_documents(
    docs: DataFrame, weight_fn: WeightFn, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampled rows unchanged, each repeated as many times as it appears in the mix.

    A source's last block can end mid-document. That copy is kept whole if at least half is sampled.
    """
    key_col = unique_column_name(docs, "document")
    copies_col = unique_column_name(docs, "copies")
    usage_df = (
        plan_mix(docs, weight_fn, config)
        .usage()
        .filter("size > 0 AND 2 * taken >= size")
    )
    copies_expr = "int((2 * taken + size) DIV (2 * size))"
    copies_df = usage_df.selectExpr("document", copies_expr).toDF(key_col, copies_col)
    sampled_df = deduplicate_by_key(
        docs.withColumn(key_col, _document_key()), key_col
    ).join(copies_df, key_col)
    return sampled_df.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(key_col, copies_col)


def _document_key() -> Column:
    return document_key("text", "source")


def _with_target_sizes(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate words by weight, redistributing any excess until no source exceeds its epoch cap."""
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        stats = sources_df.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("given"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
            F.min(weight).alias("least_weight"),
        ).first()
        if (stats.least_weight or 0) < 0:
            raise ValueError("weights must not be negative")
        if stats.n_full <= n_capped or not stats.open_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        n_capped = stats.n_full
        words_per_weight = (
            config.share * stats.words - stats.given
        ) / stats.open_weight


def _apportion_blocks(
    targets_df: DataFrame, n_seats: int, word_budget: float, n_sources: int
) -> DataFrame:
    """Return the `n_seats` highest quotients, each as a source's 0-based `block` and its `seat`."""
    bucket_size = math.isqrt(n_seats) + 1
    share = col("target") / max(word_budget, 1e-9)
    # Rounding costs a source at most half a seat, so this many candidates always fill every seat.
    last_block = ceil(share * (n_seats + n_sources / 2)).alias("last")
    eligible_df = targets_df.filter("target > 0").select(
        "origin", "source", "target", last_block
    )
    ranges_df = eligible_df.withColumn(
        "first", explode(sequence(lit(0), "last", lit(bucket_size)))
    )
    block_range = sequence("first", least(col("first") + bucket_size - 1, "last"))
    n_partitions = targets_df.sparkSession.sparkContext.defaultParallelism
    candidates_df = ranges_df.repartition(n_partitions, "origin", "first").withColumn(
        "block", explode(block_range)
    )

    quotient = col("target") / (2 * col("block") + 1)
    estimated_seat = word_budget / 2 / quotient
    bucketed_df = candidates_df.withColumn(
        "bucket", floor(estimated_seat / bucket_size)
    )
    sort_order = [quotient.desc(), asc_nulls_last("source")]
    ranked_df = with_exclusive_running_sum(bucketed_df, [], sort_order, lit(1), "seat")
    return materialize(
        ranked_df.filter(col("seat") < n_seats).select(
            "origin", "source", "block", "seat"
        )
    )


def _assign_blocks(
    documents_df: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Concatenate each source's documents in seeded order, repeat per epoch, and split into blocks."""
    sort_key = non_negative_hash(lit(config.seed), "document")
    bucketed_df = documents_df.filter("size > 0").withColumn(
        "bucket", hash_range_bucket(sort_key, col("n_docs"))
    )
    offsets_df = with_exclusive_running_sum(
        bucketed_df, ["origin"], [sort_key, "document"], col("size"), "before"
    )
    return (
        offsets_df.selectExpr(
            "*", f"explode(sequence(0, {config.max_epochs - 1})) AS epoch"
        )
        .selectExpr("*", "epoch * source_size + before AS position")
        .filter("position < quota")
        .selectExpr(
            "*",
            f"explode(sequence(position DIV {block_words}, "
            f"(least(position + size, quota) - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(block * {block_words} - position, 0) AS start")
        .selectExpr(
            "*",
            f"least((block + 1) * {block_words} - position, size) - start AS length",
        )
        .select("origin", "block", "document", "epoch", "start", "length")
    )
