"""Test token counts and per-document sums against a plain Python reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwing.llm import tallies
from ledgerwing.llm.arrays import hash_strings, split_words
from ledgerwing.llm.tallies import Tokenizer, count_tokens, sum_over_tokens
from tests.compare import explain_plan
from tests.llm.corpus import documents, generate_text, tokenize_words

WORD_TOKENIZER = Tokenizer(split_words, hash_strings, "string")


@pytest.mark.parametrize("hot_id", [7, None])
def test_duplicate_rows_are_summed_once_and_all_returned(spark, hot_id):
    def split_distinct_texts(texts):
        assert len(set(texts.to_pylist())) == len(texts)
        return split_words(texts)

    rows = [(key, generate_text(key, 20)) for key in range(100, 140)] + [
        (1, None),
        (2, ""),
    ]
    rows += [(hot_id, "the same the same")] * 500 + [(hot_id, "another text")]
    input_df = documents(spark, rows)
    token_counts_df = count_tokens(input_df, WORD_TOKENIZER, F.lit(True))
    result_df = sum_over_tokens(
        input_df,
        Tokenizer(split_distinct_texts, hash_strings, "string"),
        token_counts_df,
    )

    counts = Counter(word for _, text in rows for word in tokenize_words(text))
    expected = [
        (key, len(tokenize_words(t)), sum(map(counts.get, tokenize_words(t))))
        for key, t in rows
    ]
    assert result_df.columns == ["doc_id", "n_tokens", "count"]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


@pytest.mark.parametrize(
    "most_common, moves_texts", [(1, True), (2, False), (1000, False)]
)
def test_rare_tokens_are_counted_regardless_of_broadcast_limit(
    spark, monkeypatch, most_common, moves_texts
):
    monkeypatch.setattr(tallies, "MOST_COMMON_TOKENS", most_common)
    monkeypatch.setattr(tallies, "_BYTES_AT_ONCE", 300)
    rows = [(key, "the of the " * 20 + f"own{key} pair{key // 2}") for key in range(40)]
    rows += [(None, "the " + "long" * 50), (40, None), (41, ""), (42, "only rare rare")]
    input_df = documents(spark, rows)
    token_counts_df = count_tokens(input_df, WORD_TOKENIZER, F.lit(True)).withColumn(
        "weight", F.col("count")
    )
    result_df = sum_over_tokens(
        input_df, WORD_TOKENIZER, token_counts_df, frequency="count"
    )

    counts = Counter(word for _, text in rows for word in tokenize_words(text))
    expected = [
        (key, len(tokenize_words(t)), sum(map(counts.get, tokenize_words(t))))
        for key, t in rows
    ]
    assert ("FlatMapCoGroups" in explain_plan(result_df)) == moves_texts
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
