"""Join utilities that handle skewed keys."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, col, expr, lit, struct

from panelcast.functions.names import quote_identifier
from panelcast.sources import files

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
MAX_BROADCAST_FILES = 32
MAX_BROADCAST_ROWS = 100_000
LOOKUP_KEYS = 128
MATCHES_PER_SALT = 1_000
LEFT_SALT_BUCKETS = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Spark reshuffles both sides of a null-safe join, even one already aggregated on the same keys.
    This plan shape lets adaptive query execution (AQE) split a hot key across many tasks.
    """
    right_aliases = {key: f"_right_key{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def semi_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``lookup_df``. Null keys never match."""
    return join_null_safe(
        rows, lookup_df.select(key).dropna().distinct(), [key], "left_semi"
    )


def build_key_filter(
    lookup_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to rows whose ``key`` occurs in ``lookup_df``, using null-safe equality.

    A small key set becomes a pushdown predicate, which lets Parquet skip data in a table sorted by ``key``.
    Larger sets use a semi join, broadcast when small enough to avoid shuffling the table.
    """
    keys = lookup_df.select(key).distinct()
    # Collect values as strings, because Python would convert timestamps to the local time zone.
    collected_keys = (
        keys.limit(LOOKUP_KEYS + 1).select(col(key).cast("string")).collect()
    )
    if len(collected_keys) > LOOKUP_KEYS:
        keys = broadcast_if_small(keys)
        return lambda rows: join_null_safe(rows, keys, [key], "left_semi")
    predicate = _any_of(
        [
            col(key).eqNullSafe(lit(value).cast(keys.schema[key].dataType))
            for (value,) in collected_keys
        ]
    )
    return lambda rows: rows.filter(predicate)


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup_df``, or return all rows if there are too many keys to broadcast."""
    keys = lookup_df.select(quote_identifier(key)).distinct()
    broadcast_keys = broadcast_if_small(keys, max_keys)
    return (
        rows
        if broadcast_keys is keys
        else join_null_safe(rows, broadcast_keys, [key], "left_semi")
    )


def materialize_small_table(rows: DataFrame) -> DataFrame:
    """Materialize a table known to be small on the driver, so later uses see the same rows without recomputation."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly compute a narrow summary and mark it for broadcast, unless it has more than ``max_rows`` rows.

    Spark cannot estimate the size of an aggregate in advance, and would shuffle the large side of the
    join before that size is known. A summary over the limit is returned unchanged for a shuffle join.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def join_summary(rows: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the columns of ``summary``, an aggregate grouped on ``by``, to the rows of each group.

    A global aggregate is added as literals, which Spark can push down into a scan.
    """
    if by:
        return join_null_safe(rows, broadcast_if_small(summary), by)
    # Collect values as strings, because Python would convert timestamps to the local time zone.
    values = summary.select(
        *(col(name).cast("string") for name in summary.columns)
    ).first()
    return rows.withColumns(
        {
            field.name: lit(values[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether ``rows`` is read from a few files whose total size is within Spark's broadcast threshold."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(BROADCAST_SETTING).lower()
    ).groups()
    threshold = int(number) << 10 * " kmgtp".index(unit or " ")
    file_sizes = (files.total_bytes(spark, unquote(path)) for path in paths)
    return 0 < len(paths) <= MAX_BROADCAST_FILES and sum(file_sizes) <= threshold


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches_per_salt: int = MATCHES_PER_SALT,
) -> DataFrame:
    """Run a null-safe 'inner' or 'left' join with duplicate keys on both sides, salting hot keys.

    AQE detects skew from input size, which does not reflect the fan-out of duplicate keys, and it
    cannot split the right side of a left join. So for each hot key in ``right``, each side is hashed
    into its own salt buckets and replicated across those of the other side.
    """
    salt_counts = right.groupBy(*keys).agg(
        ceil(F.count("*") / matches_per_salt).alias("_salts")
    )
    if salt_counts.filter("_salts > 1").isEmpty():
        return join_null_safe(left, right, keys, how)
    hot_keys = broadcast_if_small(salt_counts.filter("_salts > 1"))
    # Join each hot key to a placeholder row with its salt count first, so that ``left`` is computed only once.
    unskewed_right = join_null_safe(right, hot_keys, keys, "left_anti")
    right_with_placeholders = unskewed_right.unionByName(
        salt_counts.filter("_salts > 1"), allowMissingColumns=True
    )
    left_salt = _hash_salt_sql(
        left, f"if(_salts IS NULL, {1 << 62}, {LEFT_SALT_BUCKETS})"
    )
    salted_left = _repartition_by_salt(
        join_null_safe(left, right_with_placeholders, keys, how),
        keys,
        left_salt,
        _explode_salts_sql("coalesce(_salts, 1)"),
    )
    skewed_right = join_null_safe(right, hot_keys, keys, "inner")
    skewed_right = _repartition_by_salt(
        skewed_right,
        keys,
        _explode_salts_sql(str(LEFT_SALT_BUCKETS)),
        _hash_salt_sql(right, "_salts"),
    )
    matches = skewed_right.select(
        "_route", struct(*map(quote_identifier, right.columns)).alias("_match")
    )
    right_cols = {
        name: coalesce(col("_match")[name], quote_identifier(name))
        for name in right.columns
        if name not in keys
    }
    return (
        salted_left.join(matches.hint("merge"), "_route", "left")
        .withColumns(right_cols)
        .drop("_route", "_match")
    )


def get_max_parallelism(rows: DataFrame) -> int:
    """Return the larger of the session's default parallelism and its number of shuffle partitions."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree. Parquet would prune a long IN list only by its min and max."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _repartition_by_salt(
    rows: DataFrame, keys: Sequence[str], left_salt: str, right_salt: str
) -> DataFrame:
    """Repartition ``rows`` by keys and salts into a fixed number of partitions, which AQE will not coalesce."""
    key_cols = (*keys, "_left_salt", "_right_salt")
    salted = rows.selectExpr(
        "*", f"{left_salt} AS _left_salt", f"{right_salt} AS _right_salt"
    )
    # The cast makes every field nullable; a nullability mismatch between the sides would cause an extra shuffle.
    join_key = struct(*key_cols).cast(salted.select(*key_cols).schema.simpleString())
    keyed = salted.withColumn("_route", join_key).drop(
        "_salts", "_left_salt", "_right_salt"
    )
    return keyed.repartition(get_max_parallelism(rows), "_route")


def _hash_salt_sql(rows: DataFrame, count: str) -> str:
    return f"pmod(xxhash64({', '.join(map(quote_identifier, rows.columns))}), {count})"


def _explode_salts_sql(count: str) -> str:
    return f"explode(sequence(0L, {count} - 1))"
