"""Feature transforms: imputers, encoders, binning, scaling and simple maths.

Fitted transforms have two steps. ``fit_*`` computes a one-row statistics DataFrame in a
single aggregate pass (all columns and all statistics together); the transform then
applies the statistics as literals, so the data is never joined to them and never
windowed over the whole table. Spreads of zero give NULL rather than a division error.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.operators.ordering import global_index, ntile_from_index, running_total
from stratalake.operators.sampling import unit_draw
from stratalake.operators.stats import quantiles_exact


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ statistics

def fit_numeric_stats(df: DataFrame, cols: Sequence[str],
                      percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """One row of statistics per column: count, min, max, mean, sample stddev, max |x|
    and exact interpolated percentiles, named ``<col>__<stat>`` (percentile p as
    ``<col>__p<100p>``), over the non-NULL values. The percentiles of all columns are selected
    together from counts per value."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.max(F.abs(x)).alias(f"{c}__maxabs")]
    one = df.agg(*aggs)
    if not percentiles:
        return one
    names = [f"p{_pname(p)}" for p in percentiles]
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_x")) for i, c in enumerate(cols)])))
    found = {r["_c"]: r for r in quantiles_exact(stacked, "_x", percentiles, names, "_c").collect()}  # one row per column
    return one.withColumns({f"{c}__{n}": F.lit(found[i][n] if i in found else None).cast("double")
                            for i, c in enumerate(cols) for n in names})


def _pname(p: float) -> str:
    v = p * 100
    return str(int(v)) if float(v).is_integer() else str(v).replace(".", "_")


def collect_stats(stats: DataFrame) -> dict:
    """The one statistics row as a dict (a single row, so bounded)."""
    row = stats.first()
    return {} if row is None else row.asDict()


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def _ratio(num: Column, den) -> Column:
    """num / den, NULL when den is NULL or 0."""
    if den is None or den == 0:
        return F.lit(None).cast("double")
    return num / F.lit(float(den))


# ------------------------------------------------------------- scalers, bins

def scale_min_max(c, stats: dict, name: str, new_min: float = 0.0, new_max: float = 1.0) -> Column:
    lo, hi = stats[f"{name}__min"], stats[f"{name}__max"]
    spread = None if lo is None or hi is None else hi - lo
    base = _ratio(_c(c).cast("double") - _lit(lo), spread)
    if new_min == 0.0 and new_max == 1.0:
        return base
    return base * F.lit(float(new_max - new_min)) + F.lit(float(new_min))


def scale_max_abs(c, stats: dict, name: str) -> Column:
    return _ratio(_c(c).cast("double"), stats[f"{name}__maxabs"])


def scale_robust(c, stats: dict, name: str, lower: str = "p25", upper: str = "p75",
                 center: str = "p50") -> Column:
    lo, hi, mid = stats[f"{name}__{lower}"], stats[f"{name}__{upper}"], stats[f"{name}__{center}"]
    spread = None if lo is None or hi is None else hi - lo
    return _ratio(_c(c).cast("double") - _lit(mid), spread)


def standardize(c, stats: dict, name: str, target_mean: float = 0.0,
                target_stddev: float = 1.0) -> Column:
    z = _ratio(_c(c).cast("double") - _lit(stats[f"{name}__mean"]), stats[f"{name}__stddev"])
    if target_mean == 0.0 and target_stddev == 1.0:
        return z
    return z * F.lit(float(target_stddev)) + F.lit(float(target_mean))


def bins_uniform(c, stats: dict, name: str, k: int) -> Column:
    """floor((x - min) / ((max - min) / (k - 1))) + 1: equal-width bins where only the
    maximum reaches bin k."""
    lo, hi = stats[f"{name}__min"], stats[f"{name}__max"]
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("int")
    width = (hi - lo) / (k - 1)
    return (F.floor((_c(c).cast("double") - F.lit(float(lo))) / F.lit(width)) + 1).cast("int")


def binarize(c, cutoff: float | None, direction: str = ">=") -> Column:
    """1 when ``x <direction> cutoff``, else 0; NULL gives 0."""
    if cutoff is None:
        return F.lit(0)
    ops = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b,
           "<=": lambda a, b: a <= b, "<": lambda a, b: a < b}
    return F.when(ops[direction](_c(c), F.lit(float(cutoff))), 1).otherwise(0).cast("int")


def binarize_cutoff(df: DataFrame, column: str, cutoff: float,
                    strategy: str = "percentile") -> float | None:
    """The threshold for :func:`binarize`: with ``strategy="percentile"`` the
    interpolated ``cutoff`` percentile of the column (one aggregate), with
    ``strategy="value"`` the cutoff itself."""
    if strategy == "value":
        return cutoff
    if strategy != "percentile":
        raise ValueError(f"unknown strategy {strategy!r}")
    stats = collect_stats(fit_numeric_stats(df, [column], [cutoff]))
    return stats[f"{column}__p{_pname(cutoff)}"]


def log_transform(c, base: float = 10.0, offset: float = 0.0) -> Column:
    """log_base(x + offset), NULL when x + offset <= 0."""
    v = _c(c).cast("double") + F.lit(float(offset))
    logged = F.log10(v) if base == 10 else F.log(float(base), v)
    return F.when(v > 0, logged)


def exponentiate(c, base: float | None = None) -> Column:
    """base ** x; ``base=None`` means e."""
    return F.exp(_c(c)) if base is None else F.pow(F.lit(float(base)), _c(c))


def poly_transform(c, degree: float) -> Column:
    """x ** degree (fractional degrees give NaN for negative x)."""
    return F.pow(_c(c).cast("double"), F.lit(float(degree)))


def interact(a, b, interaction: str = "multiplicative") -> Column:
    if interaction == "multiplicative":
        return _c(a) * _c(b)
    if interaction == "additive":
        return _c(a) + _c(b)
    if interaction == "exponential":
        return F.pow(_c(a), _c(b))
    raise ValueError(f"unknown interaction {interaction!r}")


def encode_bool(c, null_as_one: bool = False) -> Column:
    return F.coalesce(_c(c).cast("int"), F.lit(1 if null_as_one else 0))


def bins_quantile(df: DataFrame, column: str, k: int, tiebreak: str, out: str,
                  rows_per_partition: int = 2_000_000) -> DataFrame:
    """NTILE(k) of ``column`` (1-based, larger bins first) over its non-NULL values in
    (column, tiebreak) order; NULL stays NULL. Positions come from :func:`global_index`,
    not from a single-task window."""
    present = df.where(F.col(column).isNotNull())
    n = present.count()
    indexed = global_index(present.select(tiebreak, column),
                           [F.col(column).asc(), F.col(tiebreak).asc()],
                           "_pos", rows_per_partition, n_rows=n)
    bins = indexed.select(tiebreak, ntile_from_index(F.col("_pos"), n, k).alias(out))
    return df.join(bins, tiebreak, "left")


def bins_quantile_many(df: DataFrame, columns: Sequence[str], k: int, tiebreak: str,
                       outs: Sequence[str], rows_per_partition: int = 2_000_000) -> DataFrame:
    """:func:`bins_quantile` for several numeric columns, without sorting or joining the table.

    Counts per value show at which value each bin begins. Only the rows that share such a value are
    put in order of ``tiebreak``, to find the first one of the next bin. A row's bin then follows from
    comparisons with these few values."""
    names = list(columns)
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(names)]))).where("_v IS NOT NULL")
    placed = running_total(stacked.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n")), ["_c", "_v"], "_n", "_upto",
                           rows_per_partition)
    sizes = {r["_c"]: r for r in placed.groupBy("_c").agg(  # one row per column
        F.sum("_n").alias("n"), F.min(F.col("_upto") - F.col("_n")).alias("start")).collect()}
    # Place of the first row of each bin but the lowest; the first bins hold one row more.
    begins = {(i, r["start"] + j * (r["n"] // k) + min(j, r["n"] % k)) for i, r in sizes.items()
              for j in range(1, k) if j * (r["n"] // k) + min(j, r["n"] % k) < r["n"]}
    first = F.col("_upto") - F.col("_n")
    at_cut = F.lit(False)
    for _, place in begins:
        at_cut = at_cut | ((first <= place) & (F.col("_upto") > place))
    cuts = placed.where(at_cut).collect() if begins else []  # at most one row per bin
    # (column, value, rows of that value that stay below) for each begin.
    found = sorted((i, r["_v"], place - r["_upto"] + r["_n"], r["_n"]) for i, place in begins
                   for r in cuts if r["_upto"] - r["_n"] <= place < r["_upto"])
    split = sorted({(i, v, n) for i, v, below, n in found if below})
    starts = {(i, v): sum(n for *_, n in split[:g]) for g, (i, v, _) in enumerate(split)}
    leaders = {}
    if split:
        groups = F.array_compact(F.array(*[F.when(F.col(names[i]).cast("double") == v, g) for g, (i, v, _) in enumerate(split)]))
        tied = df.select(tiebreak, F.explode(groups).alias("_g"))
        wanted = [starts[i, v] + below for i, v, below, _ in found if below]
        order = [F.col("_g").asc(), F.col(tiebreak).asc()]
        leaders = {r["_pos"]: r[tiebreak] for r in global_index(
            tied, order, "_pos", rows_per_partition, n_rows=sum(n for *_, n in split)).where(F.col("_pos").isin(wanted)).collect()}

    def bin_of(i: int) -> Column:
        value, number = F.col(names[i]).cast("double"), F.lit(1)
        for c, v, below, _ in found:
            if c == i:
                above = value > v
                reached = (value == v) & (F.col(tiebreak) >= F.lit(leaders[starts[i, v] + below])) if below else value == v
                number = number + F.when(above | reached, 1).otherwise(0)
        return F.when(value.isNotNull(), number).cast("int")

    return df.select("*", *[bin_of(i).alias(out) for i, out in enumerate(outs)])


# ------------------------------------------------------------------- encoders

def encode_label(df: DataFrame, column: str, out: str) -> DataFrame:
    """0-based position of each value among the distinct values in binary order, NULL
    last (so NULL gets the last code). The distinct values are numbered with
    :func:`global_index` and joined back null-safely."""
    values = df.select(column).distinct()
    order = [F.col(column).asc_nulls_last()]
    codes = global_index(values, order, "_code").select(
        F.col(column).alias("_v"), F.col("_code").cast("int").alias(out))
    return df.join(codes, df[column].eqNullSafe(codes["_v"]), "left").drop("_v")


def slug(text: str) -> str:
    """Column-name form of a value: lower case, spaces and dashes as '_', other symbols
    dropped, '_' before a leading digit."""
    s = re.sub(r"[ \-]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    return f"_{s}" if s[:1].isdigit() else s


def one_hot_columns(column: str, categories: Sequence[str], include_null: bool = True,
                    name: str | None = None) -> list[Column]:
    """0/1 columns ``is_<name>__<slug>`` per category (in the given order) plus
    ``is_<name>__`` for NULL. Raises when two categories share a slug."""
    name = name or column
    seen: dict[str, str] = {}
    cols = []
    for v in categories:
        s = slug(v)
        if s in seen:
            raise ValueError(f"categories {seen[s]!r} and {v!r} share the column name {s!r}")
        seen[s] = v
        cols.append(F.when(F.col(column) == F.lit(v), 1).otherwise(0).cast("int").alias(f"is_{name}__{s}"))
    if include_null:
        cols.append(F.when(F.col(column).isNull(), 1).otherwise(0).cast("int").alias(f"is_{name}__"))
    return cols


def categories_of(df: DataFrame, column: str, max_categories: int = 1000) -> list[str]:
    """Sorted distinct non-NULL values, for building one column per value. Raises above
    ``max_categories``: the values become columns, so they must be few."""
    vals = (df.where(F.col(column).isNotNull()).select(column).distinct()
              .orderBy(column).limit(max_categories + 1).collect())
    if len(vals) > max_categories:
        raise ValueError(f"{column} has more than {max_categories} categories")
    return [r[0] for r in vals]


def encode_one_hot(df: DataFrame, column: str, categories: Sequence[str] | None = None,
                   max_categories: int = 1000) -> DataFrame:
    cats = list(categories) if categories is not None else categories_of(df, column, max_categories)
    return df.select("*", *one_hot_columns(column, cats))


def encode_rare(df: DataFrame, column: str, cutoff: float = 0.05, out: str | None = None,
                other: str = "Other") -> DataFrame:
    """Values whose share of all rows (NULL rows counted in the total) is strictly below
    ``cutoff`` become ``other``; NULL stays NULL. At most 1/cutoff values can reach the
    cutoff; they are fetched and compared as literals, however many distinct values there are."""
    out = out or f"{column}_encoded"
    if cutoff <= 0:
        return df.withColumn(out, F.col(column))
    total = df.count()
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    frequent = [r["_v"] for r in counts.where(F.col("_n") / F.lit(total) >= F.lit(float(cutoff))).collect()]
    return df.withColumn(out, F.when(F.col(column).isNull() | F.col(column).isin(frequent), F.col(column))
                         .otherwise(F.lit(other)))


# ------------------------------------------------------------------- imputers

def impute_numerical(df: DataFrame, cols: Sequence[str], measure: str = "mean",
                     percentile: float = 0.5, suffix: str = "") -> DataFrame:
    """Fill NULLs with the column mean, or the interpolated percentile (median by
    default). One aggregate for all columns; the fills are literals."""
    if measure not in ("mean", "median", "percentile"):
        raise ValueError(f"unknown measure {measure!r}")
    p = 0.5 if measure == "median" else percentile
    stats = collect_stats(fit_numeric_stats(df, cols, [p] if measure != "mean" else []))
    fills = {}
    for c in cols:
        v = stats[f"{c}__mean"] if measure == "mean" else stats[f"{c}__p{_pname(p)}"]
        fills[f"{c}{suffix}"] = F.coalesce(F.col(c).cast("double"), _lit(v))
    return df.withColumns(fills)


def mode_value(df: DataFrame, column: str):
    """Most frequent non-NULL value; ties go to the first value in binary order."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
             .orderBy(F.col("_n").desc(), F.col(column).asc()).limit(1).first())
    return None if row is None else row[0]


def impute_categorical(df: DataFrame, column: str, out: str) -> DataFrame:
    m = mode_value(df, column)
    dtype = df.schema[column].dataType
    return df.withColumn(out, F.coalesce(F.col(column), F.lit(m).cast(dtype)))


def impute_random(df: DataFrame, column: str, key: str, seed: int, out: str,
                  consider_distribution: bool = True) -> DataFrame:
    """Fill a NULL with a value drawn from the column's observed values (with repeats
    when ``consider_distribution``, else the distinct ones). The pool is numbered
    0..size-1 with :func:`global_index`; a NULL row with key k takes the pool entry at
    ``hash(seed, k) mod size`` through an equi-join, so the draw is reproducible."""
    observed = df.where(F.col(column).isNotNull())
    if consider_distribution:
        pool = observed.select(F.col(column).alias("_pv"), F.col(key).alias("_pk"))
        order = [F.col("_pv").asc(), F.col("_pk").asc()]
    else:
        pool = observed.select(F.col(column).alias("_pv")).distinct()
        order = [F.col("_pv").asc()]
    size = pool.count()
    if size == 0:
        return df.withColumn(out, F.col(column))
    numbered = global_index(pool, order, "_slot", n_rows=size).select("_slot", "_pv")
    draw = F.floor(unit_draw(seed, F.col(key)) * F.lit(size)).cast("bigint")
    missing = df.where(F.col(column).isNull()).select(F.col(key).alias("_mk"), draw.alias("_slot"))
    filled = missing.join(numbered, "_slot").select("_mk", F.col("_pv").alias("_fill"))
    j = df.join(filled, df[key] == filled["_mk"], "left")
    return j.withColumn(out, F.coalesce(F.col(column), F.col("_fill"))).drop("_mk", "_fill")
