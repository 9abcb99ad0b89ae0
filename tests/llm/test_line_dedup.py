"""Line-window deduplication matches a single sequential pass over the sorted corpus."""

import random
from collections import Counter

import pytest

from airtally.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import documents, keeps_clashing_columns, with_conflicting_columns


def brute_force_dedup(texts, window):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicate_positions = set()
        size = min(window, len(nonblank_indices))
        for start in range(len(nonblank_indices) - size + 1):
            content = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + size]
            )
            if content in seen:
                duplicate_positions.update(range(start, start + size))
            seen.add(content)
        removed = {nonblank_indices[n] for n in duplicate_positions}
        for n in duplicate_positions:
            if n + 1 in duplicate_positions:
                removed.update(range(nonblank_indices[n], nonblank_indices[n + 1]))
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        cleaned[doc_id] = (
            remaining_text if remaining_text.strip() or not removed else ""
        )
    return cleaned


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    pool = [
        "a",
        "b",
        " b\r",
        "c d",
        "é",
        "",
        "  ",
        *map(str, range(4 if window > 1 else 900)),
    ]
    texts = [
        (n, "\n".join(rng.choices(pool, k=rng.randint(0, 14)))) for n in range(-5, 300)
    ]
    cleaned = remove_repeated_lines(documents(spark, texts), window).select(
        "doc_id", "text"
    )
    assert dict(cleaned.collect()) == brute_force_dedup(texts, window)


def test_overlapping_windows_merge_into_spans(spark):
    texts = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
    ]
    cleaned = remove_repeated_lines(
        documents(spark, texts), spans_column="cut"
    ).orderBy("doc_id")
    assert [(row.text, row.cut) for row in cleaned.collect()] == [
        ("a\nb\nc\nd", []),
        ("x\ny", [(1, 5), (7, 9)]),
        ("a\nb\nz\nc\nd", []),
    ]


def test_short_text_is_treated_as_single_window(spark):
    unchanged = [
        (1, "a"),
        (2, "a\nb"),
        (3, "b\na"),
        (4, "ab"),
        (5, "a\nb\nc"),
        (6, " \n"),
        (7, " \n"),
    ]
    docs = documents(spark, [*unchanged, (8, "a"), (9, "\n a\n\nb\r\n")])
    cleaned = remove_repeated_lines(docs, spans_column="cut").orderBy("doc_id")
    assert [(row.text, row.cut) for row in cleaned.collect()] == [
        *((text, []) for _, text in unchanged),
        ("", [(0, 0)]),
        ("", [(1, 3)]),
    ]
    remaining = remove_repeated_lines(docs, drop_emptied=True).select("doc_id", "text")
    assert sorted(remaining.collect()) == unchanged


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = "\n".join(["p", "q", "r"] * 30_000)
    texts = [(None, "a\nb\nc\nown"), (7, "a\nb\nc"), (7, "a\nb\nc"), (8, "a\nb\nc\n")]
    texts += [(1, None), (2, ""), (3, long_text)]
    docs = with_conflicting_columns(documents(spark, texts))
    cleaned = remove_repeated_lines(docs, drop_emptied=True)
    assert cleaned.columns == docs.columns
    rows = cleaned.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [
            (None, "own"),
            (7, "a\nb\nc"),
            (7, "a\nb\nc"),
            (1, None),
            (2, ""),
            (3, "p\nq\nr"),
        ]
    )
    assert keeps_clashing_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
