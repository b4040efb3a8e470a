"""Quality rules whose cutoffs come with a guarantee.

Each rule is a ratio that is high in poor documents. A labelled holdout shows how many good
documents a cutoff would reject. A cutoff may be used in a stratum (a language) only if an
exact binomial bound certifies, at a level corrected for all cutoffs tested, that it rejects no
more than the permitted share of good documents there. Where the holdout is too small to certify
any, the rule does not apply. Everything runs as column expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, saved

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
_PLACE_BITS = 27
_PLACE = (1 << _PLACE_BITS) - 1

#: Each rule's ratio (a count over a count) and the cutoffs tested for it.
RULES: dict[str, tuple[str, str, list[float]]] = {
    "symbols_per_word": ("n_symbols", "n_words", [0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0]),
    "repeated_words": ("n_repeat_words", "n_words", [0.02, 0.05, 0.1, 0.15, 0.2, 0.25]),
    "repeated_lines": ("n_dup_lines", "n_lines", [0.05, 0.1, 0.2, 0.3, 0.5]),
}


def _ratio(rule: str) -> Column:
    above, below, _ = RULES[rule]
    return F.col(f"_measures.{above}") / F.greatest(F.col(f"_measures.{below}"), F.lit(1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more in ``words``.

    A window's hash and place share one long, so that sorting puts equal windows side by side.
    Neighbours with equal hashes are compared word by word."""
    place = lambda v: v.bitwiseAND(F.lit(_PLACE))
    window = lambda v: F.slice(words, place(v).cast("int") + 1, F.lit(WINDOW))

    def repeats(keys: Column) -> Column:
        last = F.size(keys) - 1
        same = lambda v, k: (F.shiftright(v, _PLACE_BITS) == F.shiftright(keys[k], _PLACE_BITS)) & (
            window(v) == window(keys[k]))
        return F.filter(keys, lambda v, i: ((i > 0) & same(v, F.greatest(i - 1, F.lit(0))))
                        | ((i < last) & same(v, F.least(i + 1, last))))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last"))
        return F.aggregate(places, start, lambda acc, p: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW).cast("long"), p - acc["last"])).alias("n"), p.alias("last")),
            lambda acc: acc["n"])

    def count(hashes: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(
            F.slice(hashes, i + 1, F.lit(WINDOW))).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))
        return _let(F.sort_array(keys), lambda k: covered(F.sort_array(F.transform(repeats(k), place))))

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), count))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_measures`` of their text: n_words, word_chars, n_symbols,
    n_lines (those with a word), n_dup_lines and n_repeat_words. A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c, name: c.cast("long").alias(name)
    return docs.withColumn("_measures", _let(F.struct(words.alias("w"), lines.alias("l")), lambda t: F.struct(
        long(F.size(t["w"]), "n_words"),
        long(F.length(F.regexp_replace(text, SPACE + "+", "")), "word_chars"),
        long(F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")), "n_symbols"),
        long(F.size(t["l"]), "n_lines"),
        long(F.size(t["l"]) - F.size(F.array_distinct(t["l"])), "n_dup_lines"),
        long(repeated_window_words(t["w"]), "n_repeat_words"))))


def permitted_rejections(n: Column, rate: float, level: float) -> Column:
    """The largest k with P(X <= k) <= ``level`` for X ~ Binomial(n, ``rate``), or -1.

    If a cutoff rejects at most k of n good documents, its true false-rejection rate is below
    ``rate`` with confidence 1 - ``level`` (the one-sided Clopper-Pearson bound)."""
    odds = rate / (1 - rate)
    number = lambda c: c.cast("double")
    start = F.struct((number(n) * F.log1p(F.lit(-rate))).alias("log_p"), F.lit(0.0).alias("cdf"),
                     F.lit(-1).cast("long").alias("k"))

    def step(acc: Column, i: Column) -> Column:
        cdf = acc["cdf"] + F.exp(acc["log_p"])
        return F.struct((acc["log_p"] + F.log(F.greatest(number(n - i), F.lit(1e-9)) / (i + 1) * odds)).alias("log_p"),
                        cdf.alias("cdf"), F.when(cdf <= level, i.cast("long")).otherwise(acc["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * rate).cast("long")), start, step,
                       lambda acc: acc["k"])


def certified_cutoffs(labelled: DataFrame, stratum: str, max_false_rejection: float = 0.05,
                      confidence: float = 0.95) -> DataFrame:
    """One row per stratum (``_stratum``) with a cutoff per rule, null where none is certified.

    ``labelled`` holds ``_measures`` and ``quality`` (1: good). The permitted share is divided
    over the rules, and the error level over every cutoff of every rule and stratum. Of the
    certified cutoffs the one that best separates poor from good documents is taken, the
    laxest on a tie; one that rejects no poor document is of no use and is left out."""
    m = labelled.select(F.col(stratum).alias("_stratum"), (F.col("quality") == 1).alias("good"), "_measures")
    tests = [(rule, i, c) for rule, (*_, cuts) in RULES.items() for i, c in enumerate(cuts)]
    hits = lambda rule, c, good: F.count_if((_ratio(rule) > c) & (F.col("good") == good))
    counted = m.groupBy("_stratum").agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_poor"),
        *[hits(rule, c, good).alias(f"{rule}_{i}_{good}") for rule, i, c in tests for good in (True, False)])
    counted = saved(counted, "rejection-counts")
    level = (1 - confidence) / max(1, counted.count() * len(tests))
    allowed = counted.withColumn(
        "_allowed", permitted_rejections(F.col("n_good"), max_false_rejection / len(RULES), level))

    def best(rule: str) -> Column:
        options = []
        for _, i, c in (t for t in tests if t[0] == rule):
            good, poor = F.col(f"{rule}_{i}_True"), F.col(f"{rule}_{i}_False")
            gain = poor / F.greatest("n_poor", F.lit(1)) - good / F.greatest("n_good", F.lit(1))
            options.append(F.when((good <= F.col("_allowed")) & (gain > 0),
                                  F.struct(gain.alias("gain"), F.lit(c).alias("cutoff"))))
        return F.array_max(F.array(*options))["cutoff"].alias(f"_{rule}")

    return saved(allowed.select("_stratum", *map(best, RULES)), "cutoffs")


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` with ``base_failed`` (fewer than 20 words, or over 30 percent of them in
    repeated windows) and ``kept`` (no base failure, no certified rule broken).

    ``docs`` holds the ``_measures`` of its texts, best stored since they are read twice.
    ``labels`` (doc_id, quality) may name documents repeatedly: the lowest label counts. With
    no labels only the base rules apply. A null stratum is one of its own."""
    rated = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy(
        F.col("doc_id").alias("_id")).agg(F.min("quality").alias("quality"))
    known = docs.select("doc_id", stratum, "_measures").join(rated, F.col("doc_id") == F.col("_id"))
    cutoffs = certified_cutoffs(known, stratum)
    words, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    failed = (words < 20) | (100 * repeated > 30 * words)
    broken = F.lit(False)
    for rule in RULES:
        broken = broken | F.coalesce(_ratio(rule) > F.col(f"_{rule}"), F.lit(False))
    return docs.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], failed.alias("base_failed"), (~failed & ~broken).alias("kept"))


def document_quality_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    measures = measured(read_corpus(spark, folder)).select("doc_id", "lang", "_measures")
    return judged(saved(measures, "text-measures"), read_corpus(spark, folder, "labels")).select(
        "doc_id", "_measures.n_words", "_measures.word_chars", "_measures.n_symbols",
        "_measures.n_dup_lines", "_measures.n_repeat_words", "base_failed", "kept")
