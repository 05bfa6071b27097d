"""Test that invalid configuration values are rejected before any job starts."""

import pytest

from ledgerwing.llm.mixing import MixConfig
from ledgerwing.llm.near_duplicates import SimilarityConfig


@pytest.mark.parametrize(
    "name, value",
    [
        ("max_epochs", 0),
        ("block_words", 0),
        ("shard_words", 0),
        ("volume", -1),
        ("seed", -1),
    ],
)
def test_mix_config_rejects_invalid_values(name, value):
    with pytest.raises(ValueError, match=name):
        MixConfig(weights=(1,), **{name: value})


@pytest.mark.parametrize(
    "name, value",
    [
        ("percent", 0),
        ("bins_per_band", 0),
        ("miss_probability", 0),
        ("miss_probability", 1),
    ],
)
def test_similarity_config_rejects_invalid_values(name, value):
    with pytest.raises(ValueError):
        SimilarityConfig(**{name: value})
