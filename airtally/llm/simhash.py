"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion-variant signatures.

If two fingerprints are within Hamming distance d and are split into d // 2 + 1 segments, some
segment differs in at most one bit. Each segment is indexed as is and with each bit as a wildcard,
so an equi-join finds every such pair. Candidate pairs are then verified by Hamming distance.
"""

from itertools import combinations, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.batches import vectorize, with_batch_columns
from airtally.llm.columns import document_key, filter_by_key, text_or_empty
from airtally.operators.graph import connected_components
from airtally.workspace import materialize, scratch_folder

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4
SHINGLES_PER_STEP = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed fingerprint by bitwise majority vote over the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each
    time. A text shorter than a shingle is treated as one shingle, and one without words returns 0.
    """
    words = text.lower().split()
    width = max(1, min(shingle_words, len(words)))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_STEP):
        chunk = words[start : start + SHINGLES_PER_STEP + width - 1]
        shingles = map(b" ".join, zip(*(chunk[shift:] for shift in range(width))))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's ``key``, ``fingerprint`` and canonical document key (``original``).

    A group is a connected component of fingerprints within ``max_distance``. Its canonical document
    has the smallest id, nulls last. Null and empty texts have fingerprint 0 and are matched like
    any other. Two texts are not grouped just because they share an id.
    """
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    hash_batch = vectorize(lambda text: (simhash(text, shingle_words),))
    hashed = with_batch_columns(
        texts,
        [F.col("text").cast("binary")],
        "fingerprint bigint",
        hash_batch,
        drop=["text"],
    )
    with scratch_folder(docs.sparkSession) as scratch:
        members = materialize(hashed, "members", scratch)
        # Deduplicate fingerprints so that any number of copies becomes a single graph node.
        deduplicated = members.groupBy("fingerprint").agg(F.min("key").alias("first"))
        nodes = materialize(deduplicated, "nodes", scratch)
        edges = build_near_duplicate_edges(
            nodes.select("fingerprint"), max_distance, scratch=scratch
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        linked = materialize(nodes.join(components, "fingerprint"), "linked", scratch)
        min_keys = linked.groupBy("component").agg(F.min("first").alias("earliest"))
        merged = linked.drop("first").join(
            materialize(min_keys, "earliest", scratch), "component"
        )
        canonical_keys = nodes.join(merged, "fingerprint", "left").select(
            "fingerprint", F.coalesce("earliest", "first").alias("original")
        )
        canonical_keys = materialize(canonical_keys, "originals", scratch)
        # Both sides grow with the corpus, so use a sort-merge join instead of a broadcast.
        groups = members.join(canonical_keys.hint("merge"), "fingerprint")
        return materialize(
            groups.select("key", "fingerprint", "original"), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, columns unchanged.

    If several rows share the canonical id and text, keep the one whose JSON form sorts first.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column=id_column, text_column=text_column
    )
    key = document_key(id_column, text_column)
    canonical_keys = materialize(
        groups.filter("key = original").groupBy("key").count(), "originals"
    )
    unique_docs = filter_by_key(
        docs, key, canonical_keys.filter("count = 1"), "left_semi"
    )
    duplicate_keys = canonical_keys.filter("count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    tied_rows = filter_by_key(docs, key, duplicate_keys, "left_semi").select(
        key.alias("key"), F.struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def build_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int = 64,
    scratch: str | None = None,
) -> DataFrame:
    """Build edges (``src``, ``dst``) connecting all distinct fingerprints within ``max_distance``.

    Many near duplicates of one text turn a few signatures into hot keys. Signatures of a segment
    value shared by more than ``skew_threshold`` fingerprints are excluded from the join, and their
    fingerprints are connected by :func:`_build_midpoint_edges`, which is also exact.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    signatures = _generate_signatures(fingerprints, max_distance)
    counts = signatures.filter("wildcard = 0").groupBy("segment", "rest").count()
    hot_keys = (
        _generate_signatures(
            counts.filter(F.col("count") > skew_threshold).toDF(
                "common_segment", "fingerprint", "count"
            ),
            max_distance,
        )
        .filter("segment = common_segment")
        .select("rest", "variant")
    )
    hot_keys = materialize(hot_keys, "crowded", scratch)

    unskewed = signatures.join(hot_keys, ["rest", "variant"], "left_anti")
    # Split the join sides on the wildcard bit so that equal segments match only once.
    masked_bit = F.col("fingerprint").bitwiseAND(F.col("wildcard"))
    left = unskewed.filter(masked_bit == 0).selectExpr(
        "rest", "variant", "fingerprint AS src"
    )
    right = unskewed.filter(masked_bit == F.col("wildcard")).selectExpr(
        "rest", "variant", "fingerprint AS dst"
    )
    # Spark's size estimate ignores that each fingerprint explodes into dozens of signatures, so it
    # would broadcast millions of rows. A sort-merge join shuffles both sides and can spill to disk.
    verified = left.join(right.hint("merge"), ["rest", "variant"]).filter(
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))).between(1, max_distance)
    )
    skewed = signatures.join(hot_keys, ["rest", "variant"], "left_semi").select(
        "fingerprint"
    )
    return verified.select("src", "dst").union(
        _build_midpoint_edges(skewed.distinct(), max_distance)
    )


def _generate_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit a row per ``variant``: ``segment`` mask, ``wildcard`` bit or 0, other bits as ``rest``."""
    num_segments = max_distance // 2 + 1
    bounds = pairwise(
        FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    )
    variants = [
        ((1 << stop) - (1 << start), wildcard)
        for start, stop in bounds
        for wildcard in (0, *(1 << bit for bit in range(start, stop)))
    ]
    masks, wildcards = map(_bit_patterns, zip(*variants))
    return (
        fingerprints.select("*", F.posexplode(masks).alias("variant", "segment"))
        .withColumn("wildcard", wildcards[F.col("variant")])
        .withColumn("rest", F.expr("fingerprint & segment & ~wildcard"))
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints through shared midpoints, avoiding pairwise comparison.

    Two fingerprints match if and only if some value is within half of ``max_distance`` of both,
    rounded up for one and down for the other. Each midpoint's fingerprints link to the smallest one
    within the rounded-down radius. Group size is bounded by the number of possible bit flips.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), num_bits)
    ]
    exploded = fingerprints.select(
        "fingerprint", F.explode(_bit_patterns(flip_masks)).alias("flip")
    )
    candidate_dst = F.when(
        F.bit_count("flip") <= max_distance // 2, F.col("fingerprint")
    )
    return (
        exploded.withColumn("midpoint", F.col("fingerprint").bitwiseXOR(F.col("flip")))
        .select(
            "fingerprint", F.min(candidate_dst).over(Window.partitionBy("midpoint"))
        )
        .toDF("src", "dst")
        .filter("src <> dst")
    )


def _bit_patterns(patterns: list[int]) -> Column:
    """Convert unsigned 64-bit patterns to a Spark array of signed longs."""
    signed = np.array(patterns, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")
