"""Relational operators: per-key selection, ranking, top-k, joins and set operations.

Selection of one row per key uses ``max(struct(order..., payload...))`` in a grouped
aggregate. Unlike a window, that aggregate combines partially on the map side, so a key
holding a large share of the rows never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, keys, order_by, payload=None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order_by`` (column names compared left to
    right, NULL lowest), carrying ``payload`` columns (default: all other columns).

    Rows equal in every ordered column and every payload column are interchangeable, so
    the result is deterministic whenever ``order_by`` + ``payload`` covers the row.
    """
    keys, order_by = _names(keys), _names(order_by)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order_by]
    fields = order_by + [c for c in _names(payload) if c not in order_by]
    packed = F.max(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in fields]))


def deduplicate(df: DataFrame, partition_by, order_by: Sequence[Column]) -> DataFrame:
    """First row per ``partition_by`` in the order ``order_by`` (Column sort expressions).

    Uses ``row_number() = 1``; Spark plans it with a partial group limit before the
    shuffle, so each map task sends at most one row per key. Rows holding NULL keys are
    kept (NULL keys form their own group)."""
    w = Window.partitionBy(*_names(partition_by)).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def top_n_per_group(df: DataFrame, partition_by, order_by: Sequence[Column], n: int,
                    method: str = "row_number", rank_col: str = "rn") -> DataFrame:
    """First ``n`` rows (row_number), leaders with ties (rank) or first ``n`` distinct
    levels (dense_rank) per group. The filter on the rank lets Spark insert a partial
    per-group limit before the shuffle."""
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*_names(partition_by)).orderBy(*order_by)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` (a take-ordered plan, no global sort)."""
    return df.orderBy(*order_by).limit(k)


def ranked_top_k(df: DataFrame, order_by: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows numbered 1..k in ``order_by``. The limit runs first, so the
    numbering window only ever sees ``k`` rows."""
    head = top_k(df, order_by, k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right`` (NULL keys never match)."""
    return left.join(right, on=on, how="left_anti")


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; keeps one copy of each key column."""
    keys = _names(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def select_star(df: DataFrame, except_cols=(), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but ``except_cols`` (matched case-insensitively), renamed in bulk."""
    drop = {c.lower() for c in except_cols}
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}")
                       for c in df.columns if c.lower() not in drop])


def union_relations(dfs: Sequence[DataFrame], names: Sequence[str],
                    source_column_name: str = "_source_relation",
                    column_override: dict | None = None,
                    include=None, exclude=None) -> DataFrame:
    """Union by column name over the superset of columns in first-seen order.

    A column a relation lacks is NULL; same-named columns take the first relation's type
    (or ``column_override``); ``source_column_name`` tags each row with its relation name.
    ``include`` and ``exclude`` are mutually exclusive column filters.
    """
    if include and exclude:
        raise ValueError("include and exclude are mutually exclusive")
    order: list[str] = []
    types: dict[str, str] = {}
    for df in dfs:
        for f in df.schema.fields:
            if f.name.lower() not in types:
                order.append(f.name)
                types[f.name.lower()] = f.dataType.simpleString()
    if include:
        keep = {c.lower() for c in include}
        order = [c for c in order if c.lower() in keep]
    if exclude:
        drop = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in drop]
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    parts = []
    for df, name in zip(dfs, names):
        present = {c.lower(): c for c in df.columns}
        cols = [F.lit(name).alias(source_column_name)]
        for c in order:
            t = overrides.get(c.lower(), types[c.lower()])
            src = F.col(f"`{present[c.lower()]}`") if c.lower() in present else F.lit(None)
            cols.append(src.cast(t).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_by_key(target: DataFrame, updates: DataFrame, keys, order_by) -> DataFrame:
    """Whole-row replace by key: the row greatest in ``order_by`` (a sequence) wins, last
    write wins. Replaying the same updates changes nothing."""
    return latest_per_key(target.unionByName(updates), keys, order_by)
