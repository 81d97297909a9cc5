"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, using MinHash LSH.

Each document gets a MinHash signature. Documents with identical shingle sets are deduplicated, and the rest are
hashed into buckets, one per signature band. Similar documents share many bands, so buckets with the same leader
(minimum id) are merged. Only connected components are needed, so a bucket's pairs are never materialized:

1. Compare each document with one hub: in the bucket where the document shares the most bands, the member with the
   most collisions across all bands. This connects a near-duplicate cluster of any size in linear time.
2. In buckets that still contain multiple components, compare all cross-component pairs in tiles of bounded size.
   The bucket's largest component is not paired with itself.
3. Shared boilerplate creates oversized buckets of non-duplicates. Re-bucket these documents by their rarest
   shingles first (prefix filtering), which separates them without losing any matches.

Within each tile, pairs are prefiltered by signature. Only documents that pass are joined to their texts, and every
match is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyweave.llm.batches import (
    Batches,
    map_sorted_groups,
    pack_rows,
    runs,
    rebatch_by_text_size,
    iter_text_slices,
    unpack_rows,
)
from tallyweave.llm.components import connected_components, local_components
from tallyweave.llm.rows import one_row_per_key, build_row_key
from tallyweave.llm.tiles import assign_comparison_tiles
from tallyweave.llm.words import mix_hash64, hash_shingles, split_words
from tallyweave.plans.prefilter import prefilter_by_keys
from tallyweave.plans.scratch import keeps_only_result, materialize
from tallyweave.plans.sizes import require_positive
from tallyweave.plans.skew import lookup_join

# Allow signature similarity this many standard deviations below the threshold. Misses 3 in a million true matches.
_SIGNATURE_MATCH_TOLERANCE = 4.5
_BYTES_PER_MINHASH = 2
# Tiling replicates each member once per block of outsiders. Above this many blocks, a small row per shingle is cheaper.
_LARGE_BUCKET_BLOCKS = 8
_COLUMN_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 1 in 50,000 at the threshold and 1 in 8 million
    at similarity 0.8. A tile holds about twice ``block_rows`` documents; tile size doesn't affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 5
    block_rows: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold!r}"
            )
        for name in ("shingle_words", "bands", "rows_per_band", "block_rows"):
            require_positive(name, getattr(self, name))

    @property
    def length(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature positions for a pair to go on to exact verification."""
        expected = self.length * self.threshold
        return expected - _SIGNATURE_MATCH_TOLERANCE * sqrt(
            expected * (1 - self.threshold)
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return hash_shingles(split_words(pc.ascii_lower(texts)), self.shingle_words)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature with universal multiply-shift hashing, keeping 16 bits per minimum."""
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        multipliers = mix_hash64(
            np.arange(1, self.length + 1, dtype=np.uint64)
        ) | np.uint64(1)
        minima = np.zeros((self.length, len(sets)), np.uint64)
        hashed = np.empty_like(shingles)
        for row, multiplier in zip(minima, multipliers, strict=True):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=hashed), offsets
            )
        return mix_hash64(minima.T).astype("<u2")


@keeps_only_result
def near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each document.

    ASCII letters are lowercased, and a shingle is a 64-bit hash of consecutive words. A text with too few words yields
    one shingle. Null or blank texts yield none and never match. ``component_id`` is the minimum id in the document's
    near-duplicate cluster, and the document with that id is marked ``kept``. Rows with the same id count as one
    document, using the text with the most shingles. Rows with a null id never match and are kept once per distinct
    text, with a null component. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    sketches = materialize(_compute_sketches(docs, minhash))
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_digest = sketches.filter(is_eligible).groupBy("set_digest")
    first_doc = F.min(struct("doc_id", "text_hash", "n_shingles", "signature")).alias(
        "first"
    )
    deduped = materialize(by_digest.agg(first_doc).select("set_digest", "first.*"))

    members = materialize(_find_candidate_buckets(deduped, minhash))
    candidates = materialize(
        _with_texts(deduped.join(members.select("doc_id").distinct(), "doc_id"), docs)
    )
    components = connected_components(
        _find_component_links(_build_hub_tiles(members, minhash), candidates, minhash)
    )
    edges = _find_component_links(
        _build_remaining_tiles(members, components, candidates, minhash),
        candidates,
        minhash,
    )
    merge_map = connected_components(edges).toDF("component", "merged")

    merged = lookup_join(
        _with_component(deduped, components), merge_map, ["component"], "left"
    )
    digest_map = materialize(
        merged.select("set_digest", coalesce("merged", "component").alias("component"))
    )
    columns = ["doc_id", "n_shingles", "text_hash"]
    labeled = lookup_join(
        sketches.filter(is_eligible).select("set_digest", *columns),
        digest_map,
        ["set_digest"],
    )
    all_docs = labeled.select(*columns, "component").union(
        sketches.filter(~is_eligible).select(*columns, "doc_id")
    )
    is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
    return all_docs.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_kept,
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one full row per document that ``near_duplicates`` keeps, plus all rows with a null id."""
    keys = (
        near_duplicates(docs, minhash)
        .filter("kept")
        .select(concat_ws(" ", "doc_id", "text_hash").alias("key"))
    )
    has_id = docs["doc_id"].isNotNull()
    deduped = one_row_per_key(
        docs.filter(has_id), concat_ws(" ", docs["doc_id"], xxhash64(docs["text"]))
    )
    return (
        deduped.join(keys, "key", "left_semi")
        .select("row.*")
        .union(docs.filter(~has_id))
    )


def _compute_sketches(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, 2**18):
            sets = minhash.sets(batch["text"])
            sizes = [len(s) for s in sets]
            digests = [blake2b(s, digest_size=16).digest() for s in sets]
            columns = [
                *batch["row"].flatten(),
                pa.array(sizes),
                pa.array(digests),
                pack_rows(minhash.signatures(sets)),
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "text_hash", "n_shingles", "set_digest", "signature"],
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, signature binary"
    sketches = docs.select(build_row_key(docs).alias("row"), "text").mapInArrow(
        sketch_batches, schema
    )
    by_doc = sketches.groupBy("doc_id", when(col("doc_id").isNull(), col("text_hash")))
    max_by_shingles = F.max(
        struct("n_shingles", "text_hash", "set_digest", "signature")
    ).alias("fullest")
    return by_doc.agg(max_by_shingles).select("doc_id", "fullest.*")


def _find_candidate_buckets(sketches: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``leader``, ``doc_id``, ``bands`` and ``meetings`` for members of LSH buckets with multiple documents.

    ``bands`` counts the bands shared with the leader. ``meetings`` measures the document's collisions across all bands.
    """
    width = minhash.rows_per_band * _BYTES_PER_MINHASH
    keys = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    ]
    entries = sketches.select("doc_id", explode(array(*keys)).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(col("size") > 1))
    members = lookup_join(
        prefilter_by_keys(entries, shared_buckets, ["bucket"]),
        shared_buckets,
        ["bucket"],
    )
    by_leader_and_doc = members.repartition("doc_id").groupBy("leader", "doc_id")
    collision_count = F.sum(F.sum("size")).over(Window.partitionBy("doc_id"))
    return by_leader_and_doc.agg(
        count("*").alias("bands"), collision_count.alias("meetings")
    )


def _with_texts(sketches: DataFrame, docs: DataFrame) -> DataFrame:
    sketches = materialize(sketches.drop("set_digest"))
    texts = prefilter_by_keys(docs.select("doc_id", "text"), sketches, ["doc_id"])
    keys = ["doc_id", "text_hash"]
    return (
        texts.withColumn("text_hash", xxhash64("text"))
        .dropDuplicates(keys)
        .join(sketches, keys)
        .drop("text_hash")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _build_hub_tiles(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Build tiles that compare each document with a single hub."""
    hub_id = max_by("doc_id", struct("meetings", "doc_id")).alias("hub")
    bucket_hubs = materialize(members.groupBy("leader").agg(hub_id))
    hub_candidates = lookup_join(members, bucket_hubs, ["leader"]).filter(
        "doc_id != hub"
    )
    spokes = materialize(
        hub_candidates.groupBy("doc_id").agg(
            max_by("hub", struct("bands", "hub")).alias("hub")
        )
    )
    hubs = spokes.groupBy("hub").agg(
        ceil(count("*") / minhash.block_rows).alias("blocks")
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    doc_block = pmod(F.hash("doc_id"), "blocks")
    left = hubs.select("hub", col("hub").alias("doc_id"), all_blocks.alias("block"))
    right = lookup_join(spokes, hubs, ["hub"]).select("hub", "doc_id", doc_block)
    return left.union(right).select(
        xxhash64("hub", "block").alias("tile"),
        "doc_id",
        col("doc_id").alias("component"),
        (col("doc_id") == col("hub")).alias("is_left"),
        (col("doc_id") != col("hub")).alias("is_right"),
    )


def _build_remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    minhash: MinHashConfig,
) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those known to be connected or dissimilar."""
    labeled = materialize(
        _with_component(
            members.select(col("leader").alias("bucket"), "doc_id"), components
        )
    )
    by_bucket = labeled.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = by_bucket.agg(
        (F.sum("count") - F.max("count")).alias("outsiders")
    ).filter("outsiders > 0")
    unresolved = materialize(
        lookup_join(labeled, materialize(bucket_stats), ["bucket"])
    )
    is_oversized = col("outsiders") > _LARGE_BUCKET_BLOCKS * minhash.block_rows
    entries = (
        unresolved.filter(~is_oversized)
        .drop("outsiders")
        .withColumn("party", col("component"))
    )
    if not (
        oversized := unresolved.filter(is_oversized).select("doc_id", "component")
    ).isEmpty():
        rebucketed = _rare_shingle_buckets(
            oversized.distinct().join(candidates, "doc_id"), minhash
        )
        entries = entries.unionByName(rebucketed)
    return assign_comparison_tiles(
        entries, "bucket", "doc_id", minhash.block_rows
    ).select(
        "tile",
        "doc_id",
        "component",
        (col("block") <= col("opposite")).alias("is_left"),
        (col("block") >= col("opposite")).alias("is_right"),
    )


@keeps_only_result
def _rare_shingle_buckets(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Bucket ``docs`` by prefix filtering (Xiao et al., 2008) so that every matching pair shares a bucket.

    Rank each document's shingles by descending frequency. Two documents at threshold t share at least a fraction t of
    the larger set and 2t / (1 + t) of the smaller, which gives a lower bound on the rank of their rarest shared shingle
    in each. Only shingles that meet the first bound become bucket keys, and two documents that both miss the second
    needn't be compared. Buckets with the same minimum and maximum id mostly overlap, so they are merged.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            row_indices = np.repeat(np.arange(len(batch)), batch["n_shingles"])
            shingles = pa.array(
                np.concatenate(minhash.sets(batch["text"])).view(np.int64)
            )
            yield batch.drop_columns("text").take(row_indices).append_column(
                "shingle", shingles
            )

    texts = docs.select("doc_id", "component", "n_shingles", "text")
    exploded = materialize(
        texts.mapInArrow(
            explode_shingles,
            "doc_id long, component long, n_shingles long, shingle long",
        )
    )
    shared = lookup_join(
        exploded,
        materialize(exploded.groupBy("shingle").count().filter("count > 1")),
        ["shingle"],
    )
    rank = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "shingle"))
        .cast("bigint")
    )

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            col("place") * min_overlap.denominator
            >= col("n_shingles") * min_overlap.numerator
        )

    threshold = minhash.exact_threshold
    prefixes = materialize(
        shared.withColumn("place", rank).filter(is_in_prefix(threshold))
    )
    buckets = prefixes.groupBy("shingle").agg(
        xxhash64(F.min("doc_id"), F.max("doc_id")).alias("bucket")
    )
    members = lookup_join(prefixes, buckets, ["shingle"]).groupBy(
        "bucket", "doc_id", "component"
    )
    in_index_prefix = bool_or(is_in_prefix(2 * threshold / (1 + threshold)))
    return members.agg(when(in_index_prefix, col("component")).alias("party"))


def _find_component_links(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return enough edges between components to preserve the connectivity of each tile's matching pairs."""
    tile_schema = "tile bigint, doc_id bigint, component bigint, is_left boolean, is_right boolean"
    tile_columns = tiles.columns

    def filter_by_signature(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(len(batch), bool)
        for tile, is_candidate in _find_candidate_pairs(batch, minhash):
            has_candidate[tile] = is_candidate.any(axis=1)
        return batch.select(tile_columns).filter(has_candidate)

    with_signatures = tiles.join(candidates.drop("text"), "doc_id")
    filtered = map_sorted_groups(
        with_signatures, "tile", filter_by_signature, tile_schema
    ).join(candidates, "doc_id")
    return map_sorted_groups(
        filtered,
        "tile",
        lambda batch: _verify_candidate_pairs(batch, minhash),
        "one long, other long",
        "doc_id",
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHashConfig
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and a symmetric mask of cross-component left-right pairs with similar signatures."""
    signatures = unpack_rows(batch["signature"], np.uint16)[0].reshape(
        len(batch), minhash.length
    )
    is_left, is_right = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    components = batch["component"].to_numpy()
    for tile in runs(batch["tile"].to_numpy()):
        is_candidate = np.zeros((tile.stop - tile.start,) * 2, bool)
        right_signatures = signatures[tile][is_right[tile]]
        for row in np.flatnonzero(is_left[tile]):
            match_counts = (right_signatures == signatures[tile][row]).sum(
                axis=1, dtype=np.int32
            )
            is_candidate[row, is_right[tile]] = match_counts >= minhash.least_agreement
        yield tile, (is_candidate | is_candidate.T) & (
            components[tile, None] != components[tile]
        )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHashConfig
) -> pa.RecordBatch:
    """Verify pairs by exact Jaccard similarity, and link each document to the first reachable one in its tile.

    Sets of sizes a and b meet the threshold p / q if their intersection size is at least p (a + b) / (p + q).
    """
    sets = [
        s
        for rows in iter_text_slices(batch["text"])
        for s in minhash.sets(batch["text"][rows])
    ]
    sizes = batch["n_shingles"].to_numpy()
    components = batch["component"].to_numpy()
    p, q = minhash.exact_threshold.as_integer_ratio()
    roots = components.copy()
    for tile, is_candidate in _find_candidate_pairs(batch, minhash):
        adjacency = is_candidate & (
            (p + q) * _intersection_sizes(sets[tile])
            >= p * (sizes[tile, None] + sizes[tile])
        )
        roots[tile] = components[tile][local_components(adjacency)]
    return pa.record_batch({"one": components, "other": roots}).filter(
        components != roots
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Elements that occur in only one set are skipped, so only off-diagonal entries are valid.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    is_repeat = np.append(False, np.diff(elements[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_ids, (blocks, columns) = set_ids[is_shared], np.divmod(
        np.cumsum(~is_repeat[is_shared]), _COLUMN_BATCH_SIZE
    )
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for block in runs(blocks):
        incidence = np.zeros((len(sets), columns[block][-1] + 1), np.float32)
        incidence[set_ids[block], columns[block]] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
