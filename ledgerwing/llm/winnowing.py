"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Each word k-gram is hashed, and the minimum of every ``window`` consecutive hashes is selected along
with its position. Two texts that share ``window + k - 1`` consecutive words are guaranteed to share
a selected hash within that passage. Matches shorter than ``k`` words are not detected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.frames import bind
from ledgerwing.operators.joins import join_summary

# Split on ASCII whitespace. Chinese and Japanese don't use spaces, so each character is a token.
_TOKEN_PATTERN = r"[^\x20\x09-\x0D⺀-鿿]+|[⺀-鿿]"

# The low bits of each hash are reserved for its window offset while computing the minimum.
_POSITION_MASK = 0xFF

# Appending copies the array, so restart the rolling hash after this many steps to limit the cost.
_STEPS_PER_CHUNK = 16


def with_fingerprints(documents: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Add the :func:`fingerprint` of ``text`` to every row, without deduplicating or shuffling."""
    return documents.withColumn("fingerprint", fingerprint(F.col("text"), k, window))


def fingerprint(text: Column, k: int = 5, window: int = 8) -> Column:
    """Return a text's selected hashes in order, as structs of ``hash`` and ``position``.

    ``position`` is the zero-based index of the k-gram's first word. Case and the amount of
    whitespace are ignored. Null or blank text yields an empty array. Any other text yields at least
    one hash: fewer than ``k`` words form one k-gram, and fewer than ``window`` hashes one window.
    """
    if not (1 <= k < 64 and 1 <= window <= _POSITION_MASK + 1):
        raise ValueError("k must lie in 1..63 and window in 1..256")
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return winnow(bind(word_hashes, lambda hashes: rolling_hashes(hashes, k)), window)


def rolling_hashes(values: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of every ``k`` consecutive 64-bit values.

    Each step rotates the previous hash, XORs out the outgoing value and XORs in the incoming one.
    """
    last_start = F.greatest(F.size(values) - k, F.lit(0))

    def append_next_hash(acc: Column, index: Column) -> Column:
        rotated = _rotate_left(F.element_at(acc, -1), 1)
        next_hash = rotated.bitwiseXOR(_rotate_left(values[index], k)).bitwiseXOR(
            values[index + k]
        )
        return F.concat(acc, F.array(next_hash))

    def hash_chunk(start: Column) -> Column:
        terms = [
            F.coalesce(F.get(values, start + i), F.lit(0)) for i in reversed(range(k))
        ]
        initial = F.array(
            reduce(lambda acc, x: acc.bitwiseXOR(x), map(_rotate_left, terms, range(k)))
        )
        indices = F.sequence(
            start, F.least(start + (_STEPS_PER_CHUNK - 1), last_start) - 1
        )
        return F.when(
            start < last_start, F.aggregate(indices, initial, append_next_hash)
        ).otherwise(initial)

    chunks = F.transform(
        F.sequence(F.lit(0), last_start, F.lit(_STEPS_PER_CHUNK)), hash_chunk
    )
    return F.when(F.size(values) > 0, F.flatten(chunks)).otherwise(F.array())


def winnow(hashes: Column, window: int) -> Column:
    """Select the minimum hash of each window with its position, deduplicated by position.

    Ties go to the rightmost hash. Hashes are compared and returned with their lowest byte cleared.
    """

    def select_minima(values: Column) -> Column:
        def find_min_position(window_end: Column) -> Column:
            keys = [
                F.get(values, window_end - offset) + offset for offset in range(window)
            ]
            min_key = F.least(*keys) if window > 1 else keys[0]
            return window_end - min_key.bitwiseAND(_POSITION_MASK).cast("int")

        def to_struct(position: Column) -> Column:
            return F.struct(values[position].alias("hash"), position.alias("position"))

        window_ends = F.sequence(
            F.least(F.size(values), F.lit(window)) - 1, F.size(values) - 1
        )
        positions = F.array_distinct(F.transform(window_ends, find_min_position))
        return F.when(F.size(values) > 0, F.transform(positions, to_struct)).otherwise(
            F.array()
        )

    return bind(
        F.transform(hashes, lambda value: value.bitwiseAND(~_POSITION_MASK)),
        select_minima,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        intersection_size / union_size
    )


def find_earlier_matches(fingerprints_df: DataFrame) -> DataFrame:
    """Find shared passages by matching each hash to its first occurrence in an earlier document.

    Takes the output of :func:`with_fingerprints` and returns ``doc_id``, ``position``,
    ``first_doc_id`` and ``first_position``. Rows with a null ``doc_id`` are ignored.
    """
    valid_df = fingerprints_df.filter(F.col("doc_id").isNotNull())
    hashes_df = valid_df.select("doc_id", F.inline_outer("fingerprint")).dropna(
        subset=["hash"]
    )
    location = F.struct(
        F.col("doc_id").alias("first_doc_id"), F.col("position").alias("first_position")
    )
    first_seen_df = (
        hashes_df.groupBy("hash")
        .agg(F.min(location).alias("first"))
        .select("hash", "first.*")
    )
    matched_df = join_summary(hashes_df, first_seen_df, "hash")
    return matched_df.filter(F.col("first_doc_id") < F.col("doc_id")).drop("hash")


def _rotate_left(value: Column, bits: int) -> Column:
    if not bits:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
