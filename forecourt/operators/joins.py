"""Null-safe equi-joins with protection against key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from forecourt.workspace import get_conf_bytes, materialize, materialize_with_metrics

ROWS_PER_SALT = 250_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 100_000

_BYTES_PER_COLUMN = 16
_ADAPTIVE_THRESHOLD = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join on shared ``keys``, which appear once in the result. ``how`` is inner, left, semi or anti."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


class Lookup:
    """A lookup table with few rows per key that may grow with the data. It is materialized and sized once.

    Adaptive query execution also measures both sides of a join, but only after shuffling them. Sizing the lookup first
    avoids shuffling the fact table when the lookup is small enough to broadcast. Additional ``metrics`` are computed in
    the same pass and stored in ``measured``.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self.rows, self.measured = materialize_with_metrics(
            df, size_bytes=F.sum(_estimate_row_bytes(df)), **metrics
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the estimated size is within the session's broadcast threshold."""
        return self.measured["size_bytes"] <= _get_broadcast_threshold(
            self.rows.sparkSession
        )

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this table, using a broadcast join if it fits and a salted join otherwise."""
        if self.fits_broadcast:
            return self.join_unsalted(facts, keys, how)
        return join_salted(facts, self.rows, keys, how)

    def join_unsalted(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join without salting, skipping the hot key detection pass. Use when ``facts`` has nearly unique keys."""
        return join_on(
            facts, broadcast(self.rows) if self.fits_broadcast else self.rows, keys, how
        )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a single-use ``Lookup``."""
    return Lookup(lookup).join(facts, keys, how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts the fact rows of each hot key and replicates its lookup rows for every salt.

    Only the hottest keys are broadcast, as at most ``MAX_HOT_KEYS`` (hash, salt count) pairs. All other keys get a
    single salt and are joined normally, so the limits never affect the result.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    n_salts = least(ceil(count("*") / rows_per_salt), lit(MAX_SALTS)).alias("_n_salts")
    hot_keys = facts.groupBy(key_hash).agg(n_salts).filter("_n_salts > 1")
    hottest_keys = materialize(hot_keys.orderBy(desc("_n_salts")).limit(MAX_HOT_KEYS))
    # Put the hash first because it is fast to sort. Wrap the keys in a struct for null-safe equality.
    salted_key = ["_key_hash", "_salt", "_key"]

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = (
            df.select("*", key_hash)
            .join(broadcast(hottest_keys), "_key_hash", "left")
            .fillna(1, "_n_salts")
        )
        return with_salt_counts.select(
            *df.columns, "_key_hash", salt.alias("_salt"), struct(*keys).alias("_key")
        )

    salted_facts = with_salt(
        facts, pmod(xxhash64(*facts.columns, spark_partition_id()), "_n_salts")
    )
    replicated_lookup = with_salt(lookup, explode(F.expr("sequence(0L, _n_salts - 1)")))
    return salted_facts.join(
        replicated_lookup.drop(*keys).hint("merge"), salted_key, how
    ).drop(*salted_key)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes, approximating nested values by their JSON length."""
    var_length_exprs = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    var_length_exprs += [
        f"to_json({name})" for name, dtype in df.dtypes if dtype.endswith(">")
    ]
    lengths = [f"coalesce(octet_length({expr}), 0)" for expr in var_length_exprs]
    return F.expr(
        " + ".join([f"{_BYTES_PER_COLUMN * (len(df.columns) + 1)}L", *lengths])
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's runtime broadcast threshold in bytes, preferring the adaptive setting if it is set."""
    has_adaptive_threshold = spark.conf.get(_ADAPTIVE_THRESHOLD, None) is not None
    return get_conf_bytes(
        spark,
        (
            _ADAPTIVE_THRESHOLD
            if has_adaptive_threshold
            else "spark.sql.autoBroadcastJoinThreshold"
        ),
    )
