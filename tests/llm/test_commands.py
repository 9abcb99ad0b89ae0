"""End-to-end CLI tests, from the input data directory to the saved output table."""

import pytest

from airtally.llm.__main__ import main
from airtally.llm.tables import read_corpus_table


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("dedup-lines", "documents"),
        ("extract", "pages"),
        ("languages", "pages"),
        ("chats", "conversations"),
    ],
)
def test_writes_one_row_per_id(spark, sample_data, tmp_path, command, table):
    main([command, "--data", sample_data, "--save", f"{tmp_path}/result"])
    input_df = read_corpus_table(spark, sample_data, table)
    ids = spark.read.parquet(f"{tmp_path}/result").select(input_df.columns[0]).dropna()
    assert sorted(ids.collect()) == sorted(
        input_df.select(ids.columns).distinct().collect()
    )
