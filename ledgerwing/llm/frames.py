"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import iter_bounded_slices, byte_lengths
from ledgerwing.llm.memory import release_memory
from ledgerwing.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark delete upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a nested lambda uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def has_duplicate_ids(documents: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, is repeated. No other column is read."""
    return not documents.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty()


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the first row per ``doc_id``, ordered by text with nulls last.

    Rows with a null ID are all kept. The ID column is checked for duplicates first, which avoids
    shuffling full rows when the IDs are already unique.
    """
    with_id_df = documents.filter(F.col("doc_id").isNotNull())
    if not has_duplicate_ids(with_id_df):
        return documents
    rank_col = unique_column_name(documents, "_place")
    window = Window.partitionBy("doc_id").orderBy(
        F.col("text").asc_nulls_last(),
        F.to_json(F.struct(*map(column, documents.columns))),
    )
    deduped_df = with_id_df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return deduped_df.drop(rank_col).union(documents.filter(F.col("doc_id").isNull()))


def total_bytes(df: DataFrame, name: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(name))).first()[0] or 0


def apply_in_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply a function to Arrow arrays in batches of about ``max_bytes`` bytes of ``text``.

    Spark sizes batches by row count, which is a poor proxy for the memory that text requires.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                byte_lengths(batch.field(0)), max_bytes
            ):
                yield func(*batch[row_slice].flatten())
            del batch
        release_memory()

    return apply(
        F.struct(*(col.alias(f"_{i}") for i, col in enumerate([text, *extra_cols])))
    )
