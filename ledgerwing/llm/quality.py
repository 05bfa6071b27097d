"""A quality classifier: a factorization machine over hashed words, text statistics and metadata.

Features are extracted from whole texts on the executors. The model is trained on a bounded sample
of the labelled documents, has a fixed size, and scores a corpus without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerwing.llm.arrays import (
    flatten_list_array,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
    find_run_offsets,
    split_words,
    to_byte_buffer,
)
from ledgerwing.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit,
)
from ledgerwing.llm.frames import column, apply_in_batches, deduplicate_by_id

# Byte classes whose frequencies are used as features: uppercase, lowercase, digits, spaces and
# tabs, line breaks, sentence punctuation and non-ASCII bytes. All other bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,",
    bytes(range(128, 256)),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (i for i, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ]
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1

_STATISTIC_SLOTS = _N_BYTE_CLASSES + 5
_METADATA_SLOTS = 2**12
_WORD_SLOTS = 2**16
_TOTAL_SLOTS = _STATISTIC_SLOTS + _METADATA_SLOTS + _WORD_SLOTS

_BYTES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine, with the training mean and scale of each text statistic."""

    machine: FactorizationMachine
    centres: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, by ``doc_id``) from text and metadata.

    At most ``max_training_rows`` labelled documents are sampled by a hash of their id; only their
    features are collected for fitting. Labels that are null, conflicting or have no matching
    document are ignored. If documents share an id, the first in text order is used. With no usable
    labels there is no evidence of low quality, so every score is 1.
    """
    label = F.col("quality").cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    inputs = documents.select(
        "doc_id", "text", _hash_metadata(documents, metadata).alias("slots")
    )
    features = apply_in_batches(
        _extract_feature_lists,
        "struct<slots: array<int>, values: array<float>>",
        _BYTES_AT_ONCE,
        F.col("text").cast("string"),
        F.col("slots"),
    )
    examples = (
        deduplicate_by_id(inputs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return QualityModel(*_fit_model(examples, training), tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that quality is 1, to every row, including duplicates.

    A null text is scored as an empty string, and null metadata is treated as its own category.
    """
    return documents.withColumn("score", _score(documents, model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``min_score``, unchanged."""
    return documents.filter(_score(documents, model) >= min_score)


def _fit_model(
    examples: pa.Table, training: TrainingConfig
) -> tuple[FactorizationMachine, np.ndarray, np.ndarray]:
    if not len(examples):
        constant_model = FactorizationMachine(
            np.inf, np.zeros(_TOTAL_SLOTS), np.zeros((1, _TOTAL_SLOTS))
        )
        return constant_model, np.zeros(_STATISTIC_SLOTS), np.ones(_STATISTIC_SLOTS)
    (slots, offsets), (values, _) = flatten_list_array(
        examples["slots"]
    ), flatten_list_array(examples["values"])
    rows = SparseRows(slots.to_numpy(), values.to_numpy(), offsets)
    statistics = rows.values[_get_statistic_indices(rows)]
    means = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + 0.05
    labels = examples["label"].to_numpy()
    return (
        fit(_standardize(rows, means, scales), labels, _TOTAL_SLOTS, training),
        means,
        scales,
    )


def _score(documents: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = _standardize(
            _extract_features(texts, metadata), model.centres, model.spreads
        )
        return pa.array(model.machine.probabilities(rows))

    metadata_slots = _hash_metadata(documents, model.metadata)
    return apply_in_batches(
        score_batch,
        "double",
        _BYTES_AT_ONCE,
        F.col("text").cast("string"),
        metadata_slots,
    )


def _hash_metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each column's value to a feature slot, bucketing numbers by order of magnitude."""

    def hash_column(name: str) -> Column:
        value = column(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.floor(F.asinh(value))
        return F.pmod(
            F.xxhash64(F.lit(name), value.cast("string")), F.lit(_METADATA_SLOTS)
        )

    return F.array_distinct(F.array(*map(hash_column, column_names)).cast("array<int>"))


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build one sparse row per text: statistics, then metadata, then hashed term frequencies."""
    words, word_offsets = split_words(texts)
    word_slots = (hash_strings(words) % _WORD_SLOTS).astype(np.int64)
    text_slot_keys = np.sort(
        get_parent_indices(word_offsets) * _WORD_SLOTS + word_slots
    )
    run_offsets = find_run_offsets(text_slot_keys)
    text_idx, slot_idx = np.divmod(text_slot_keys[run_offsets[:-1]], _WORD_SLOTS)
    word_counts = SparseRows(
        slot_idx, np.diff(run_offsets), np.searchsorted(run_offsets, word_offsets)
    )

    statistics = _compute_text_statistics(texts, words, word_offsets, word_counts)
    metadata_slots, metadata_offsets = flatten_list_array(metadata)
    n_metadata_slots = np.diff(metadata_offsets)
    n_word_slots = np.diff(word_counts.offsets)
    offsets = lengths_to_offsets(_STATISTIC_SLOTS + n_metadata_slots + n_word_slots)
    rows = SparseRows(np.empty(offsets[-1], np.int64), np.ones(offsets[-1]), offsets)
    indices = _get_statistic_indices(rows)
    rows.slots[indices], rows.values[indices] = np.arange(_STATISTIC_SLOTS), statistics
    rows.slots[concat_ranges(offsets[:-1] + _STATISTIC_SLOTS, n_metadata_slots)] = (
        _STATISTIC_SLOTS + metadata_slots.to_numpy()
    )
    indices = concat_ranges(offsets[1:] - n_word_slots, n_word_slots)
    rows.slots[indices] = _STATISTIC_SLOTS + _METADATA_SLOTS + slot_idx
    rows.values[indices] = word_counts.values / np.diff(word_offsets)[text_idx]
    return rows


def _compute_text_statistics(
    texts: pa.Array, words: pa.Array, word_offsets: np.ndarray, word_counts: SparseRows
) -> np.ndarray:
    """Compute byte-class ratios, short-, repeated- and top-word ratios, and length features."""
    data, offsets = to_byte_buffer(texts)
    byte_class_counts = np.bincount(
        get_parent_indices(offsets) * _N_BYTE_CLASSES + _BYTE_CLASS_LOOKUP.take(data),
        minlength=len(texts) * _N_BYTE_CLASSES,
    )
    n_bytes = np.diff(offsets) + 1
    n_words = np.diff(word_offsets) + 1
    is_short = np.diff(to_byte_buffer(words)[1]) <= 3
    return np.column_stack(
        [
            byte_class_counts.reshape(-1, _N_BYTE_CLASSES) / n_bytes[:, None],
            reduce_lists(np.add, is_short, word_offsets) / n_words,
            reduce_lists(np.add, word_counts.values - 1, word_counts.offsets) / n_words,
            reduce_lists(np.maximum, word_counts.values - 1, word_counts.offsets)
            / n_words,
            np.log(n_words),
            n_words / n_bytes,
        ]
    )


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    slots, values, offsets = _extract_features(texts, metadata)
    fields = [
        to_list_array(slots.astype(np.int32), offsets),
        to_list_array(values.astype(np.float32), offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["slots", "values"])


def _get_statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.offsets[:-1, None] + np.arange(_STATISTIC_SLOTS)


def _standardize(rows: SparseRows, means: np.ndarray, scales: np.ndarray) -> SparseRows:
    values = rows.values.copy()
    indices = _get_statistic_indices(rows)
    values[indices] = (values[indices] - means) / scales
    return rows._replace(values=values)
