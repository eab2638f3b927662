"""Dimension lookups that stay cheap whatever the size of either side.

A dimension is profiled once (rows, measured bytes, repeated keys). When its
measured size is under the broadcast limit it is broadcast and the feed is
never shuffled. Otherwise both sides are shuffled by key and share: the rows of
each key, and those without one, are dealt over a fixed number of shares, and the
dimension is there for each. One dominant key cannot pile into a single task, and
the feed is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SHARE = "_key_share"


class DuplicateDimensionKeyError(ValueError):
    """A dimension key occurs on more than one row, which would multiply fact rows."""


@dataclass(frozen=True)
class DimensionProfile:
    rows: int
    keyed_rows: int
    distinct_keys: int
    measured_bytes: int

    @property
    def has_duplicate_keys(self) -> bool:
        return self.keyed_rows != self.distinct_keys


def _row_bytes(df: DataFrame):
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def _profile_frame(dim: DataFrame, key: str, name: str) -> DataFrame:
    return dim.agg(
        F.lit(name).alias("name"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(key)).alias("keyed"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.coalesce(F.sum(_row_bytes(dim)), F.lit(0)).cast("bigint").alias("bytes"),
    )


def _to_profile(row) -> DimensionProfile:
    return DimensionProfile(int(row["rows"]), int(row["keyed"]),
                            int(row["distinct_keys"]), int(row["bytes"]))


def profile_dimension(dim: DataFrame, key: str) -> DimensionProfile:
    """One aggregate over the dimension: row count, key uniqueness and byte size."""
    return _to_profile(_profile_frame(dim, key, "dim").first())


def profile_dimensions(dims: dict[str, tuple[DataFrame, str]]) -> dict[str, DimensionProfile]:
    """Profile several dimensions in one job: name -> (frame, key column)."""
    frames = [_profile_frame(df, key, name) for name, (df, key) in dims.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return {r["name"]: _to_profile(r) for r in union.collect()}


def require_unique_keys(dim: DataFrame, key: str, name: str,
                        profile: DimensionProfile | None = None) -> DimensionProfile:
    """Profile the dimension and fail clearly if any non-NULL key repeats."""
    profile = profile or profile_dimension(dim, key)
    if profile.has_duplicate_keys:
        repeated = (dim.filter(F.col(key).isNotNull()).groupBy(key).count()
                    .filter(F.col("count") > 1).orderBy(key).limit(10).collect())
        sample = ", ".join(f"{r[key]} ({r['count']} rows)" for r in repeated)
        raise DuplicateDimensionKeyError(
            f"{name}: {profile.keyed_rows - profile.distinct_keys} surplus rows share a "
            f"{key}; a load would multiply fact rows. First repeated keys: {sample}"
        )
    return profile


def attach_dimension(
    df: DataFrame,
    dim: DataFrame,
    df_key: str,
    dim_key: str,
    attributes: list[str],
    marker: str,
    profile: DimensionProfile,
    broadcast_limit_bytes: int,
    key_shares: int,
) -> DataFrame:
    """Left-join the dimension's attributes onto `df`, plus a `marker` column
    that is true when the key was found (NULL otherwise)."""
    side = dim.filter(F.col(dim_key).isNotNull()).select(
        F.col(dim_key).alias(df_key), *[F.col(a) for a in attributes],
        F.lit(True).alias(marker),
    )
    if profile.measured_bytes <= broadcast_limit_bytes:
        return df.join(F.broadcast(side), on=df_key, how="left")
    # By content, not at random, so that a task that runs again deals its rows as before.
    share = F.pmod(F.xxhash64(*df.columns), F.lit(key_shares)).cast("int")
    repeated = side.withColumn(SHARE, F.explode(F.sequence(F.lit(0), F.lit(key_shares - 1))))
    return df.withColumn(SHARE, share).join(repeated, on=[df_key, SHARE], how="left").drop(SHARE)
