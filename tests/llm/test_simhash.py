"""SimHash fingerprints match a reference, and signature-based groups match an all-pairs search."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from airtally.llm.queries import near_duplicate_documents
from airtally.llm.simhash import drop_near_duplicates, build_near_duplicate_edges
from tests.broadcasts import record_broadcasts
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    make_near_duplicates,
    prose,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(7)
    texts = [None, "", " \n", "One", "oNE", "É b", "é\x0cB", prose(0, 1200)]
    for seed in range(12):
        words = prose(seed, lines=12).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 2
        for n, root in roots.items()
    )

    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(near_duplicate_documents(spark, str(tmp_path)).collect()) == [
        (n, f"{fingerprints[n]:016x}", root) for n, root in roots.items()
    ]


@pytest.mark.parametrize(
    ("distance", "crowd"), [(1, 64), (2, 1000), (2, 2), (3, 3), (4, 9)]
)
def test_edges_respect_hamming_distance_and_preserve_components(spark, distance, crowd):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        centre, mutable_bits = rng.getrandbits(64), [
            0,
            31,
            32,
            63,
            *rng.sample(range(64), 10),
        ]
        for _ in range(40):
            flip_mask = sum(
                1 << bit
                for bit in set(
                    rng.choices(mutable_bits, k=rng.randint(0, 3 * distance))
                )
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)

    def is_within_distance(a, b):
        return ((a ^ b) % 2**64).bit_count() <= distance

    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    edges = build_near_duplicate_edges(df, distance, crowd).collect()
    assert all(is_within_distance(*edge) for edge in edges)
    all_edges = [
        pair for pair in combinations(fingerprints, 2) if is_within_distance(*pair)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c = prose(1), prose(2), prose(3)
    texts = [(5, a), (5, a), (6, a.upper()), (None, a), (5, b), (None, c), (None, c)]
    texts += [(8, None), (9, "")]
    docs = with_conflicting_columns(documents(spark, texts))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    rows = deduped.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [(5, a), (5, b), (None, c), (8, None)]
    )
    assert keeps_clashing_columns(rows)


def test_documents_without_near_duplicates_are_not_broadcast(
    spark, tmp_path, monkeypatch
):
    near_duplicates = make_near_duplicates("near", 10)
    texts = [*map(prose, range(50)), *near_duplicates]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    broadcasts = record_broadcasts(monkeypatch)
    assert sorted(near_duplicate_documents(spark, str(tmp_path)).collect()) == [
        (n, f"{plain_fingerprint(text):016x}", min(n, 50))
        for n, text in enumerate(texts)
    ]
    assert max(broadcasts, default=0) <= len(near_duplicates)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
