"""Near-duplicate detection with SimHash and bit-sliced fingerprint comparison.

Fingerprints are deduplicated, then bucketed by the pigeonhole principle: two fingerprints within
Hamming distance `radius` differ in at most `radius` bands of bits. Oversized buckets are split the
same way on their remaining bits, which bounds bucket size without losing matches. Each task searches
its buckets with `bit_slices` and emits node-to-root edges (star graphs) instead of all pairs.

Null texts and texts without words have fingerprint zero and are matched like any other. Duplicate
rows each get a result. A group's id is null only if all its `doc_id` values are null. Empty input
gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit
from xxhash import xxh64_intdigest

from hourline.llm.arrays import text_or_empty
from hourline.llm.batches import small_batches
from hourline.llm.bit_slices import unpack_bits, find_hamming_pairs
from hourline.llm.components import connected_components, local_connected_components
from hourline.llm.rows import unique_column_name, document_key, deduplicate_by_key
from hourline.operators.crowding import salted_join
from hourline.operators.frames import LookupTable, create_local_dataframe
from hourline.workspace import materialize

_FINGERPRINT_BITS = 64
_BUCKET_KEYS = ["mask", "key"]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for hashing `shingle_words`-word shingles and matching within Hamming `radius`.

    A bucket key uses `key_bands` of the `radius + key_bands` bands, and buckets with more than
    `bucket_size` fingerprints are split. These two settings affect only performance, not results.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    key_bands: int = 2
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.key_bands, self.radius + 1) < 1:
            raise ValueError(
                "shingle_words and key_bands must be positive, radius not negative"
            )
        if self.bucket_size < 2**self.radius:
            raise ValueError("buckets cannot be split below 2 ** radius fingerprints")

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer: the bits set in over half the shingle hashes."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), 2**15):
            bit_counts += unpack_bits(hashes[start : start + 2**15]).sum(
                axis=0, dtype=np.uint16
            )
        majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
        return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def near_duplicate_groups(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id)."""
    return _with_representatives(docs_df, config).select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the row with the smallest `doc_id` from each near-duplicate group, unchanged."""
    key_col = unique_column_name(docs_df, "document")
    representatives_df = (
        _with_representatives(docs_df, config)
        .filter("document = keeper")
        .select("document")
        .toDF(key_col)
    )
    deduplicated_df = deduplicate_by_key(
        docs_df.withColumn(key_col, document_key("text")), key_col
    )
    return deduplicated_df.join(representatives_df, key_col, "left_semi").drop(key_col)


def build_similarity_edges(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return (`node`, `root`) edges transitively linking distinct fingerprints within the radius."""
    buckets_df = _assign_bounded_buckets(fingerprints_df.select("fingerprint"), config)
    sorted_df = buckets_df.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_search_buckets, radius=config.radius), "node long, root long"
    )


def _with_representatives(docs_df: DataFrame, config: SimHashConfig) -> DataFrame:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [config.fingerprint(text.as_py()) for text in texts], pa.int64()
        )

    fingerprint = compute_fingerprints(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    with small_batches(docs_df.sparkSession):
        hashed_docs_df = materialize(
            docs_df.select(document_key("text").alias("document"), fingerprint)
        )
    fingerprints_df = materialize(
        hashed_docs_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots_df = connected_components(
        build_similarity_edges(fingerprints_df, config)
    ).toDF("fingerprint", "root")
    components_df = fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first").alias("keeper")
    )
    lookup_df = salted_join(
        components_df, representatives_df, ["root"], "fingerprint"
    ).select("fingerprint", "keeper")
    return salted_join(hashed_docs_df, lookup_df, ["fingerprint"], "document")


def _assign_bounded_buckets(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Assign fingerprints to (`mask`, `key`) buckets so any two within the radius share a bucket."""
    pending_df, masks = fingerprints_df.withColumn("mask", lit(0).cast("long")), {0}
    bounded_dfs: list[DataFrame] = []
    while True:
        key_bands = 1 if bounded_dfs else config.key_bands
        extensions = [
            (old, new)
            for old in masks
            for new in _extend_mask(old, config.radius, key_bands)
        ]
        masks = {new for _, new in extensions}
        extensions_df = broadcast(
            create_local_dataframe(
                pending_df.sparkSession, extensions, "mask long, wider long"
            )
        )
        pending_df = pending_df.join(extensions_df, "mask").selectExpr(
            "wider AS mask", "fingerprint & wider AS key", "fingerprint"
        )
        if bounded_dfs:
            pending_df = materialize(pending_df.distinct())
        bucket_sizes_df = pending_df.groupBy(*_BUCKET_KEYS).count()
        oversized_buckets = LookupTable.of(
            bucket_sizes_df.filter(col("count") > config.bucket_size).select(
                *_BUCKET_KEYS
            )
        )
        if oversized_buckets.is_empty:
            return reduce(DataFrame.unionByName, bounded_dfs, pending_df)
        bounded_dfs.append(
            pending_df.join(oversized_buckets.joinable(), _BUCKET_KEYS, "left_anti")
        )
        pending_df = pending_df.join(
            oversized_buckets.joinable(), _BUCKET_KEYS, "left_semi"
        )


def _extend_mask(mask: int, radius: int, key_bands: int) -> set[int]:
    """Return extensions of `mask` such that any `radius` unmasked bits lie outside at least one."""
    bit_values = [
        -(2**bit) if bit == _FINGERPRINT_BITS - 1 else 2**bit
        for bit in _unmasked_bits(mask)
    ]
    n_bands = radius + key_bands
    band_masks = [sum(bit_values[band::n_bands]) for band in range(n_bands)]
    return {
        mask | sum(selected_bands)
        for selected_bands in combinations(band_masks, key_bands)
    }


def _unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]


def _search_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_bucket(batches):
        for mask in np.unique(rows[0]):
            _, keys, fingerprints = rows[:, rows[0] == mask]
            bucket_ends = np.searchsorted(keys, keys, side="right")
            pairs = find_hamming_pairs(
                fingerprints.astype(np.uint64),
                bucket_ends,
                _unmasked_bits(int(mask)),
                radius,
            )
            roots = fingerprints[local_connected_components(*pairs, len(fingerprints))]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"node": fingerprints[is_non_root], "root": roots[is_non_root]}
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted masks, keys and fingerprints so that no bucket spans two arrays."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        batch_rows = np.stack(
            [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint")]
        )
        rows = np.hstack([carryover, batch_rows])
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        carryover = rows[:, in_last_bucket]
        yield rows[:, ~in_last_bucket]
    yield carryover
