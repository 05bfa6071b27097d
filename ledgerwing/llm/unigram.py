"""A word unigram model with add-one smoothing: the baseline for language-model scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import hash_strings, split_words
from ledgerwing.llm.frames import checkpoint
from ledgerwing.llm.tallies import Tokenizer, count_tokens, sum_over_tokens

WORD_TOKENIZER = Tokenizer(split_words, hash_strings, "string")


def unigram_scores(documents: DataFrame, is_training: Column) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null or
    empty text has only the end token. The score is the sum of log10((c + 1) / (N + V + 1)), where
    c is the token's count, N the total token count and V the vocabulary size in the training rows.
    Duplicate rows are each counted, and rows where ``is_training`` is null are not trained on.
    """
    counts = checkpoint(
        count_tokens(documents, WORD_TOKENIZER, is_training), "word-counts"
    )
    count = F.col("count")
    n_words, n_distinct_words = counts.agg(F.sum(count), F.count_if(count > 0)).first()
    n_end_tokens = documents.filter(is_training).count()
    end_in_vocab = int(n_end_tokens > 0)
    train_tokens = (n_words or 0) + n_end_tokens
    denominator = train_tokens + n_distinct_words + end_in_vocab + 1

    token_table = counts.withColumns(
        {"known": (count > 0).cast("long"), "log_count": F.log10(count + 1)}
    )
    n_tokens = F.col("n_tokens") + 1
    log_numerator = F.col("log_count") + F.log10(F.lit(n_end_tokens + 1))
    return sum_over_tokens(
        documents, WORD_TOKENIZER, token_table, frequency="count"
    ).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + end_in_vocab).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * F.log10(F.lit(denominator))).alias("base_score"),
    )
