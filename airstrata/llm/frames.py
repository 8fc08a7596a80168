"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airstrata.functions.columns import quoted
from airstrata.llm.arrays import release_memory, iter_batches
from airstrata.session import materialize, session_settings, temporary_copy

WHITE_SPACE = r"[\x20\x09-\x0D]"

Materializer = Callable[[DataFrame], DataFrame]

_BITMAP_FILTER_WORDS = 1 << 21
_SIEVE_KEYS = 16 * _BITMAP_FILTER_WORDS

_MATERIALIZE_CONF = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks process 1 MB at a time, so larger batches only waste off-heap memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def named(name: str) -> Column:
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that tolerates null or duplicate ids. Rows share a key only if both id and text match."""
    return F.struct(
        named(id_column).alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("hash"),
    )


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any input or output column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    rows: DataFrame,
    input_col: Column,
    derive_fn: Callable[[pa.Array], Sequence],
    fields: str,
) -> DataFrame:
    """Add the columns in `fields` (DDL). `derive_fn` maps a size-bounded chunk of `input_col` to an array per field."""
    schema = DataType.fromDDL(f"struct<{fields}>")
    arrow_fields = list(to_arrow_type(schema))

    def derive_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for chunk in iter_batches(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(
                        derive_fn(chunk), arrow_fields, strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        release_memory()

    # Mark the UDF nondeterministic, or Spark would inline it into any filter on its output and evaluate it twice.
    derive_udf = F.arrow_udf(derive_batches, schema).asNondeterministic()
    result_col = make_unique_column_name(rows, "derived")
    derived_df = rows.withColumn(result_col, derive_udf(input_col))
    return derived_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def with_lookup_columns(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    table_key: str,
    columns: Callable[[Column], Mapping[str, Column]],
    *,
    sparse: bool = False,
) -> DataFrame:
    """Left join to `table`, which must have unique keys, and add the columns computed by `columns`.

    `columns` receives the matching lookup row as a struct, or null if there is no match. Set `sparse` when few rows
    have a match: the input is then scanned twice, but most rows skip the shuffle.
    """
    key_col = make_unique_column_name(rows, "key")
    match_col = make_unique_column_name(rows, "found")
    lookup_df = table.select(
        F.col(table_key).alias(key_col), F.struct(*table.columns).alias(match_col)
    )
    keyed_df = rows.withColumn(key_col, key)
    candidates_df, unmatched_df = (
        split_by_bitmap_filter(keyed_df, lookup_df, key_col)
        if sparse
        else (keyed_df, None)
    )
    joined_df = candidates_df.join(lookup_df, key_col, "left").select(
        *map(named, rows.columns), match_col
    )
    if sparse:
        null_match = F.lit(None).cast(lookup_df.schema[match_col].dataType)
        joined_df = joined_df.union(
            unmatched_df.select(*map(named, rows.columns), null_match)
        )
    return joined_df.withColumns(dict(columns(F.col(match_col)))).drop(match_col)


def split_by_bitmap_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose `key` may be in `table` and definite non-matches.

    The filter is a bitmap of key hashes, broadcast as at most `_BITMAP_FILTER_WORDS` pairs of longs. It has no false
    negatives, and its false positive rate is 1% with a million keys and 22% with `_SIEVE_KEYS` keys. `table` is counted
    first, so it should be materialized. If it exceeds `_SIEVE_KEYS` rows, the filter is skipped and all rows are
    returned in the first DataFrame.
    """
    if table.count() > _SIEVE_KEYS:
        return rows, rows.limit(0)
    word_col = make_unique_column_name(rows, "word")
    bits_col = make_unique_column_name(rows, "bits")
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_FILTER_WORDS))
    bit_index = F.xxhash64(key).bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = F.broadcast(
        table.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    might_match = (word_index == F.col(word_col)) & (F.getbit(bits_col, bit_index) == 1)
    return rows.join(bitmap_df, might_match, "left_semi"), rows.join(
        bitmap_df, might_match, "left_anti"
    )


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without shuffling a whole group to one task.

    Each aggregation pairs `F.min`, `F.max` or `F.sum` with a column. Groups are salted by `salt_by`, so the final
    aggregation sees only one partial result per salt. Keys must not be null. Groups that fail `having` are dropped.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    partials_df = salted_df.groupBy(*key, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    group_window = Window.partitionBy(*key)
    aggregates_df = partials_df.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(
        aggregates_df if having is None else aggregates_df.where(having),
        [*key, "_salt"],
    ).drop("_salt")


def with_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index to a Parquet table, ordered by file path and position within the file.

    A scan does not guarantee this order. Other inputs are materialized first. Only per-file row counts are shuffled.
    """
    file_col = make_unique_column_name(rows, "file")
    position_col = make_unique_column_name(rows, "place")
    try:
        metadata = rows.metadataColumn("_metadata")
        positions_df = rows.withColumns(
            {file_col: metadata["file_path"], position_col: metadata["row_index"]}
        )
    except AnalysisException:
        return with_row_index(stored(rows), name)
    file_offset = F.sum("count").over(Window.orderBy(file_col)) - F.col("count")
    offsets_df = stored(
        positions_df.groupBy(file_col)
        .count()
        .select(F.xxhash64(file_col).alias("file"), file_offset.alias("before"))
    )
    joined_df = with_lookup_columns(
        positions_df,
        F.xxhash64(file_col),
        offsets_df,
        "file",
        lambda match: {name: match["before"]},
    )
    return joined_df.withColumn(name, named(name) + F.col(position_col)).drop(
        file_col, position_col
    )


def hash_to_slice(value: str | Column, slices: str | Column) -> Column:
    """Hash a value to a zero-based slice index."""
    return F.pmod(F.xxhash64(value), slices).cast("int")


def explode_slices(slices: str | Column) -> Column:
    """Explode each row into one row per slice index."""
    return F.explode(slice_indices(slices))


def slice_indices(slices: str | Column) -> Column:
    num_slices = F.col(slices) if isinstance(slices, str) else slices
    return F.sequence(F.lit(0), (num_slices - 1).cast("int"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a result that the caller's query plan will read."""
    with session_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function like `stored` that materializes intermediate results, which are deleted on context exit."""
    with ExitStack() as stack:

        def materialize_temp(rows: DataFrame) -> DataFrame:
            with session_settings(rows.sparkSession, _MATERIALIZE_CONF):
                return stack.enter_context(temporary_copy(rows))

        yield materialize_temp


@contextmanager
def successive_tables() -> Iterator[Materializer]:
    """Like `scratch_tables`, for iterative algorithms: each table is deleted once the next one is materialized."""
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(scratch_tables())(rows)

        yield materialize_next
