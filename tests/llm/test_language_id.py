"""The text model generalizes to held-out documents; context only resolves ambiguous text."""

import pytest
from pyspark.sql import functions as F

from airtally.llm.language_id import declared_language, identify_languages
from airtally.llm.language_model import train_language_model
from airtally.llm.tables import read_corpus_table
from tests.llm.corpus import keeps_clashing_columns, table, with_conflicting_columns

SENTENCES = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft nicht weg ",
    "en": "the quick brown fox jumps over the lazy dog and does not run away ",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et reste là ",
}
PAGE_SCHEMA = "name string, url string, declared string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, text * 50, lang.upper(), None, None) for lang, text in SENTENCES.items()
    ]
    rows += [(None, None, "en", None, None), (2, "unlabelled", None, None, None)]
    return train_language_model(table(spark, "documents", rows))


def run_language_id(spark, model, rows):
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2)
    )
    return identify_languages(pages, model, declared_column="declared").collect()


def test_accuracy_on_held_out_documents(spark, sample_data):
    docs = read_corpus_table(spark, sample_data, "documents")
    is_held_out = F.pmod(F.xxhash64("text"), 3) == 0
    trained_model = train_language_model(docs.filter(~is_held_out))
    rows = identify_languages(
        docs.filter(is_held_out), trained_model, url_column="source"
    ).collect()
    assert sum(row.language == row.lang for row in rows) >= 0.97 * len(rows) > 0


def test_each_context_signal_resolves_ambiguous_text(spark, model):
    de, en, fr = SENTENCES.values()
    rows = [("", f"http://site{n}.com/", "en", en) for n in range(30)]
    rows += [("", "http://news.blatt.com/a", "en", de)] * 10
    rows += [("", f"http://journal{n}.org/", "fr", fr) for n in range(5)]
    cases = {
        "host": ("https://news.blatt.com/b", None, "2024", "de"),
        "host over template default": ("https://news.blatt.com/c", "en", "", "de"),
        "domain": ("https://shop.blatt.com/", None, None, "de"),
        "learned suffix": ("https://unseen.org/", None, "", "fr"),
        "country suffix": ("https://unseen.at/", None, "", "de"),
        "declaration": (None, "FR", "", "fr"),
        "nothing": (None, "tlh", None, "en"),
        "text over all else": ("https://news.blatt.com/d", "de", fr * 20_000, "fr"),
    }
    results = run_language_id(
        spark, model, rows + [(name, *case[:3]) for name, case in cases.items()]
    )
    assert len(results) == len(rows) + len(cases) and keeps_clashing_columns(results)
    by_name = {row.name: row for row in results}
    assert {name: by_name[name].language for name in cases} == {
        n: c[3] for n, c in cases.items()
    }
    assert (
        by_name["host"].text_language is None
        and by_name["text over all else"].confidence > 0.99
    )
    assert all(1 / 3 <= row.confidence <= 1 for row in results)


def test_ties_resolve_to_first_language(spark, model):
    (row,) = run_language_id(spark, model, [(None, None, None, None)])
    assert (row.language, row.confidence) == ("de", pytest.approx(1 / 3))


def test_parses_declared_language_from_html(spark):
    pages = {
        "<HTML class=x LANG='pt-BR'>": "pt",
        '<html><meta content="de" http-equiv="Content-Language">': "de",
        '<html><p lang="fr">': None,
        '<html lang="english">': None,
        None: None,
    }
    declared = (declared_language(F.lit(html).cast("string")) for html in pages)
    assert list(spark.range(1).select(*declared).first()) == list(pages.values())


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert run_language_id(spark, model, []) == []
    empty_model = train_language_model(table(spark, "documents", []))
    assert (
        run_language_id(spark, empty_model, [("", "http://a.de", "de", "Text")])[
            0
        ].language
        == "und"
    )
