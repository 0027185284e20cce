"""Joins used by the jobs.

``lookup_join`` attaches a dimension with one row per key (the gauge
registry) to reading-level facts. A single gauge may carry a large share of
all readings; when the dimension is too large to broadcast, a plain shuffle
join would send all of that gauge's readings to one task. Salting spreads
them: each dimension row is copied once per salt value, and each fact row
takes the salt given by a hash of its own columns. The hash is deterministic,
so a retried task assigns the same salts. When adaptive execution finds the
dimension small enough, it still broadcasts it (the copies are small too).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of each dimension row; a hot key is spread over this many tasks.
DEFAULT_SALTS = 16


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join ``facts.fact_key = dim.dim_key`` with a salted key.

    ``dim`` must hold at most one row per key. ``how`` is 'inner' or 'left'.
    The salt hashes ``salt_cols`` (all fact columns by default); columns that
    vary between the rows of one key spread it best. The dimension key column
    is kept; the salt columns are dropped.
    """
    if salts <= 1:
        return facts.join(dim, facts[fact_key] == dim[dim_key], how)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    hashed = list(salt_cols) if salt_cols else facts.columns
    salted_facts = facts.withColumn("_fsalt", F.pmod(F.xxhash64(*hashed), F.lit(salts)).cast("int"))
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["_fsalt"] == salted_dim["_salt"])
    return salted_facts.join(salted_dim, cond, how).drop("_fsalt", "_salt")


def lookup_join_on(
    facts: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """:func:`lookup_join` on key columns named alike on both sides; the keys
    appear once in the output, as in ``facts.join(dim, keys)``."""
    renamed = dim.select(*[F.col(k).alias(f"_dk_{i}") for i, k in enumerate(keys)], *[c for c in dim.columns if c not in keys])
    if salts <= 1:
        cond = None
        for i, k in enumerate(keys):
            c = facts[k] == renamed[f"_dk_{i}"]
            cond = c if cond is None else cond & c
        out = facts.join(renamed, cond, how)
    else:
        salted_dim = renamed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        salted = facts.withColumn("_fsalt", F.pmod(F.xxhash64(*facts.columns), F.lit(salts)).cast("int"))
        cond = salted["_fsalt"] == salted_dim["_salt"]
        for i, k in enumerate(keys):
            cond = cond & (salted[k] == salted_dim[f"_dk_{i}"])
        out = salted.join(salted_dim, cond, how).drop("_fsalt", "_salt")
    return out.drop(*[f"_dk_{i}" for i in range(len(keys))])


def lookup_climatology(periods: DataFrame, clim: DataFrame, by: Sequence[str]) -> DataFrame:
    """Periods with their calendar month's climatology; periods without one disappear."""
    return periods.join(clim, [*by, "month"], "inner")


def missing_periods(seen: DataFrame, observed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Periods present in ``seen`` but absent from ``observed`` (anti join)."""
    return seen.join(observed.select(*by, "year", "month"), [*by, "year", "month"], "left_anti")

