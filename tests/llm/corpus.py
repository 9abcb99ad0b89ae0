"""Builders for small test corpora."""

import random

from pyspark.sql import functions as F

from airtally.llm.tables import CORPUS_SCHEMAS

PYTHON_OPERATOR_PATTERN = "Python|Pandas|InArrow"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
COMMON_WORDS = "the of and to a in is that it for was on with as by at".split()
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key Found rate copy row count spans words c0 c1 evidence a.b`c".split()
)


def prose(seed, lines=4, sentences=3):
    """Generate deterministic, English-like text from a seed."""
    rng = random.Random(seed)

    def make_word():
        is_common = rng.random() < 0.35
        return (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    def make_sentence():
        return (
            " ".join(make_word() for _ in range(rng.randint(6, 14))).capitalize() + "."
        )

    return "\n".join(
        " ".join(make_sentence() for _ in range(sentences)) for _ in range(lines)
    )


def make_near_duplicates(seed, count):
    """Generate texts that differ only in the last word, so fingerprints differ by a few bits."""
    return [f"{prose(seed, lines=12)} {i}" for i in range(count)]


def table(spark, name, rows):
    """Create a three-partition DataFrame with the named corpus table's schema."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), CORPUS_SCHEMAS[name]
    )


def documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs, leaving other columns null."""
    return table(
        spark, "documents", [(doc_id, text, None, None, None) for doc_id, text in texts]
    )


def with_conflicting_columns(rows):
    """Add a column for each conflicting name, with the name as its literal value."""
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def keeps_clashing_columns(rows):
    """Return whether ``rows`` is non-empty and all conflicting columns still have their values."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
