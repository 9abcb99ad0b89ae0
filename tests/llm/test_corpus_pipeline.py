"""Pipeline stages are applied in sequence, including to edge-case rows."""

import corpus_pipeline
from airtally.workspace import materialize
from tests.broadcasts import record_broadcasts
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    make_near_duplicates,
    prose,
    table,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = prose("passage", lines=3)
    one_line = prose("line", lines=1, sentences=400)
    texts = [(n, prose(n)) for n in range(60)] + [
        (0, prose(0)),
        (None, prose("unnamed")),
    ]
    texts += [(100, None), (101, ""), (102, "buy now " * 50), (103, prose(1))]
    texts += [(104, f"{prose(104)}\n{passage}"), (105, f"{passage}\n{prose(105)}")]
    texts += [(106, one_line), (107, one_line + " More.")]
    rows = [(n, text, None, "web" if n else None, len(text or "")) for n, text in texts]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        {r.doc_id: r for r in rows} for rows in results
    )
    assert all(map(keeps_clashing_columns, results[:-1]))
    assert set(dict(texts)) - set(filtered) == {100, 101, 102}
    assert set(filtered) - set(line_deduped) == {103}
    assert (line_deduped[105].text, line_deduped[105].n_chars) == (
        prose(105),
        len(prose(105)),
    )
    assert line_deduped[104] == filtered[104]
    assert set(line_deduped) - set(doc_deduped) == {107} and len(results[2]) == len(
        doc_deduped
    )
    assert set() < set(mixed) < set(doc_deduped)
    assert set(encoded) == set(mixed)
    assert all(len(row.ids) == 4 * row.n_tokens > 0 for row in encoded.values())
    assert {
        r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == encoded


def test_near_duplicate_removal_does_not_broadcast_signatures(spark, monkeypatch):
    texts = [*map(prose, range(50)), *make_near_duplicates("near", 10)]
    broadcasts = record_broadcasts(monkeypatch)
    deduped = corpus_pipeline.deduplicate_documents(
        spark, documents(spark, enumerate(texts)), ""
    )
    assert sorted(row.doc_id for row in deduped.collect()) == list(range(51))
    assert max(broadcasts, default=0) <= len(texts)


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, "documents", []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
