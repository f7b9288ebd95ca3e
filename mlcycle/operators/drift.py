"""Two-sample drift metrics over long-format samples.

A sample table has group columns (feature, slice, day, ...), a side column
(0 for the baseline, 1 for the current sample) and a double value.  For KS it is
first reduced to a count per distinct value, written once; PSI counts bins
straight from the sample.  No sample is collected to the driver.

* KS: ``max |B(x) - C(x)|`` over every value of either side, with B and C the
  shares of each side at or below x.  Exact, from running counts.
* PSI: ten (``bins``) equal-width bins over the baseline's range, bin =
  ``floor((x - lo) / width)`` limited to the valid bins, shares raised to at
  least 1e-8, ``sum((q - p) * ln(q / p))``; 0.0 for a constant baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlcycle.functions.columns import is_finite
from mlcycle.operators.ranking import levels, null_safe_join, quantile_sketches, running_totals
from mlcycle.session import saved

SIDE = "_side"
VALUE = "x"
N = "_n"     # how often a value occurs on its side
SHARE_FLOOR = 1e-8  # smallest share a PSI bin may take, so empty bins stay finite
CELLS = 1000  # steps in which sliced metrics first count a feature's values


def samples_from(df: DataFrame, value: Column, is_current: Column, groups: dict[str, Column] | None = None) -> DataFrame:
    """Long-format samples: group columns, side (0 baseline, 1 current) and the
    value, keeping only finite values and rows whose side is known."""
    groups = groups or {}
    return (df.select(*[c.alias(n) for n, c in groups.items()],
                      F.when(is_current, F.lit(1)).when(~is_current, F.lit(0)).alias(SIDE),
                      value.cast("double").alias(VALUE))
            .filter(F.col(SIDE).isNotNull() & is_finite(VALUE)))


def value_counts(samples: DataFrame, group_cols: list[str]) -> DataFrame:
    """How often each value occurs per group and side, written once.  Counts
    pass through unchanged, so one table can serve several metrics."""
    if N in samples.columns:
        return samples
    return saved(samples.groupBy(*group_cols, SIDE, VALUE).agg(F.count(F.lit(1)).alias(N)), "value-counts")


def _count_where(condition: Column) -> Column:
    """Sum of the counts that meet a condition, 0 where none does."""
    return F.sum(F.when(condition, F.col(N)).otherwise(F.lit(0)))


def _grouped(fn):
    """Run an ungrouped call as one constant group, so every join has a key
    (the one-row side is then broadcast by adaptive execution)."""
    def wrapper(samples: DataFrame, group_cols: list[str], *args, **kwargs):
        if group_cols:
            return fn(samples, list(group_cols), *args, **kwargs)
        out = fn(samples.withColumn("_all", F.lit(0)), ["_all"], *args, **kwargs)
        return out.drop("_all")
    wrapper.__doc__ = fn.__doc__
    wrapper.__name__ = fn.__name__
    return wrapper


@_grouped
def ks_distance(samples: DataFrame, group_cols: list[str],
                split_cols: list[str] | None = None) -> DataFrame:
    """Exact two-sample KS per group: ``n_baseline``, ``n_current``, ``ks``
    (NULL when a side is empty).

    ``split_cols`` cut the current side into several samples (days, model
    versions, ...) that are each compared with the group's one baseline; the
    baseline rows carry NULL there.  The baseline is never copied per split:
    for a current sample with distinct values ``c_1 < ... < c_n`` the largest
    gap is reached at some ``c_i``, either as ``|B(c_i) - C(c_i)|`` or, just
    below ``c_i``, as ``|B(<c_i) - C(c_(i-1))|``.  So only the baseline's
    running share at the current values is needed, which is one more running
    total over the group's distinct values.
    """
    split_cols = split_cols or []
    values = value_counts(samples, group_cols + split_cols)
    if not split_cols:
        return _ks_single(values, group_cols)
    base = values.filter(F.col(SIDE) == 0).groupBy(*group_cols, VALUE).agg(F.sum(N).alias("nb"))
    cur = values.filter(F.col(SIDE) == 1).select(*group_cols, *split_cols, VALUE, F.col(N).alias("nc"))
    n_base = base.groupBy(*group_cols).agg(F.sum("nb").alias("n_baseline"))
    n_cur = cur.groupBy(*group_cols, *split_cols).agg(F.sum("nc").alias("n_current"))

    # Baseline share at and strictly below every value of either side.
    points = (base.unionByName(cur.select(*group_cols, VALUE, F.lit(0).cast("long").alias("nb")))
              .groupBy(*group_cols, VALUE).agg(F.sum("nb").alias("nb")))
    b_run = running_totals(points, group_cols, VALUE, ["nb"])
    c_run = running_totals(cur, group_cols + split_cols, VALUE, ["nc"])
    both = null_safe_join(c_run, b_run, group_cols + [VALUE], "left")
    both = null_safe_join(both, n_base, group_cols, "left")
    both = null_safe_join(both, n_cur, group_cols + split_cols, "left")
    nb_, nc_ = F.col("n_baseline"), F.col("n_current")
    at = F.abs(F.col("cum_nb") / nb_ - F.col("cum_nc") / nc_)
    below = F.abs((F.col("cum_nb") - F.col("nb")) / nb_ - (F.col("cum_nc") - F.col("nc")) / nc_)
    per_split = both.groupBy(*group_cols, *split_cols).agg(
        F.max(F.when(nb_ > 0, F.greatest(at, below))).alias("ks"))
    keys = group_cols + split_cols
    # Every split exists on the current side; baseline-only groups have no split.
    out = null_safe_join(n_cur, per_split, keys, "left")
    out = null_safe_join(out, n_base, group_cols, "left")
    return out.select(*keys, F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
                      F.col("n_current").cast("long"), "ks")


def _ks_single(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """KS with one current sample per group: one table of both sides' counts
    per distinct value and one running total over it."""
    counts = values.groupBy(*group_cols, VALUE).agg(
        _count_where(F.col(SIDE) == 0).alias("nb"), _count_where(F.col(SIDE) == 1).alias("nc"))
    run = running_totals(counts, group_cols, VALUE, ["nb", "nc"])
    totals = counts.groupBy(*group_cols).agg(F.sum("nb").alias("n_baseline"), F.sum("nc").alias("n_current"))
    gap = F.abs(F.col("cum_nb") / F.col("n_baseline") - F.col("cum_nc") / F.col("n_current"))
    per_group = (null_safe_join(run, totals, group_cols)
                 .groupBy(*group_cols)
                 .agg(F.first("n_baseline").alias("n_baseline"), F.first("n_current").alias("n_current"),
                      F.max(F.when((F.col("n_baseline") > 0) & (F.col("n_current") > 0), gap)).alias("ks")))
    return per_group.select(*group_cols, F.col("n_baseline").cast("long"), F.col("n_current").cast("long"), "ks")


def _bin_expr(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width)
    return F.when(hi > lo, F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")


def _bin_sums(side: Column, bin_: Column, n: Column, bins: int) -> list[Column]:
    """Per side its size and an array of its counts per bin."""
    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")
    return [c for at, name in ((0, "b"), (1, "c")) for c in (
        total(side == at).alias(f"n_{name}"), F.array(*[total((side == at) & (bin_ == i)) for i in range(bins)]).alias(f"{name}_counts"))]


@_grouped
def binned_counts(samples: DataFrame, group_cols: list[str], bins: int = 10,
                  split_cols: list[str] | None = None) -> DataFrame:
    """Per group: baseline range ``lo``/``hi``, sample sizes and per-bin count
    arrays ``b_counts``/``c_counts`` over ``bins`` equal-width baseline bins.
    Groups without a baseline have a NULL range and counts of 0.

    The samples are read twice, for the ranges and for the counts; no value is
    shuffled.  With ``split_cols`` every current split is counted against its
    group's baseline bins; the baseline is counted once per group, not per split.
    """
    split_cols = split_cols or []
    values = samples if N in samples.columns else samples.withColumn(N, F.lit(1))
    bounds = (values.filter(F.col(SIDE) == 0).groupBy(*group_cols)
              .agg(F.min(VALUE).alias("lo"), F.max(VALUE).alias("hi")))
    binned = (null_safe_join(values, bounds, group_cols, "left")
              .withColumn("_bin", F.when(F.col("lo").isNotNull(),
                                         _bin_expr(F.col(VALUE), F.col("lo"), F.col("hi"), bins))))
    sums = _bin_sums(F.col(SIDE), F.col("_bin"), F.col(N), bins)
    out = binned.groupBy(*group_cols, *split_cols, *([SIDE] if split_cols else [])).agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), *sums)
    if split_cols:  # each split takes the baseline's counts from its group, a few rows
        group = Window.partitionBy(*group_cols)
        out = out.select(*group_cols, *split_cols, SIDE, "lo", "hi", "n_c", "c_counts", *[
            F.max(F.when(F.col(SIDE) == 0, F.col(c))).over(group).alias(c) for c in ("n_b", "b_counts")]).filter(F.col(SIDE) == 1)
    zeros = F.array_repeat(F.lit(0).cast("long"), bins)
    return out.select(*group_cols, *split_cols, "lo", "hi", F.coalesce("n_b", F.lit(0)).alias("n_baseline"),
                      F.col("n_c").alias("n_current"), F.coalesce("b_counts", zeros).alias("b_counts"), "c_counts")


def psi_from_counts(b_counts: Column, c_counts: Column, nb: Column, nc: Column,
                    lo: Column, hi: Column) -> Column:
    """PSI from per-bin count arrays; 0.0 for a constant baseline, NULL when a side is empty."""
    floor = F.lit(SHARE_FLOOR)
    terms = F.zip_with(b_counts, c_counts, lambda b, c: F.struct(
        F.greatest(b / nb, floor).alias("p"), F.greatest(c / nc, floor).alias("q")))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + (t["q"] - t["p"]) * F.log(t["q"] / t["p"]))
    return (F.when((nb == 0) | (nc == 0) | lo.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise(total))


def psi(samples: DataFrame, group_cols: list[str], bins: int = 10,
        split_cols: list[str] | None = None) -> DataFrame:
    """PSI per group (and current split): ``n_baseline``, ``n_current``, ``psi``."""
    c = binned_counts(samples, group_cols, bins, split_cols)
    return c.select(*group_cols, *(split_cols or []), "n_baseline", "n_current",
                    psi_from_counts(F.col("b_counts"), F.col("c_counts"), F.col("n_baseline"),
                                    F.col("n_current"), F.col("lo"), F.col("hi")).alias("psi"))


def histogram(samples: DataFrame, group_cols: list[str], bins: int = 10) -> DataFrame:
    """One row per group and bin (empty bins included): bin, its bounds and both
    counts.  A constant baseline gives a single bin 0 holding every value."""
    c = binned_counts(samples, group_cols, bins)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    rows = c.select(*group_cols, "lo", "hi", F.posexplode(F.arrays_zip("b_counts", "c_counts")).alias("bin", "_bc"))
    return (rows.filter((F.col("hi") > F.col("lo")) | (F.col("bin") == 0))
            .select(*group_cols, F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.col("_bc.b_counts").cast("long").alias("baseline_count"),
                    F.col("_bc.c_counts").cast("long").alias("current_count")))


@_grouped
def drift_metrics(samples: DataFrame, group_cols: list[str], bins: int = 10,
                  split_cols: list[str] | None = None) -> DataFrame:
    """KS and PSI per group (and current split), with both sample sizes."""
    split_cols = split_cols or []
    values = value_counts(samples, group_cols + split_cols)
    k = ks_distance(values, group_cols, split_cols)
    p = psi(values, group_cols, bins, split_cols).drop("n_baseline", "n_current")
    return null_safe_join(k, p, group_cols + split_cols, "left")


def sliced_metrics(rows: DataFrame, features: list[str], slices: list[str], is_current: Column,
                   bins: int = 10) -> DataFrame:
    """KS and PSI of several columns, over all rows and within each value of each slice column.

    The values are first only counted in ``CELLS`` steps.  A slice's counts up
    to the end of each step give its gap there, and bound the gap inside the
    step.  Only where that bound exceeds the largest gap found, or where a bin
    of the PSI ends, are single values counted, so few of them are shuffled or
    sorted.  The steps are equal between a feature's outer percentiles.  However
    the values are spread, the results are exact; values huddled in a few steps
    only cost more.

    Returns ``feature_name``, ``slice_column`` (NULL for all rows), ``slice_value``,
    ``n_baseline``, ``n_current``, ``ks`` and ``psi``.  A slice whose values are all
    missing keeps a row, with sizes 0 and NULL metrics; a NULL is no slice value.
    """
    names = [f"_slice{k}" for k in range(len(slices))]
    pairs = F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f).cast("double").alias(VALUE)) for f in features])
    long = (rows.filter(is_current.isNotNull())
            .select(is_current.cast("int").alias(SIDE), *[F.col(s).cast("string").alias(n) for s, n in zip(slices, names)],
                    F.explode(pairs).alias("_f"))
            .select(SIDE, *names, "_f.feature_name", F.when(is_finite(F.col(f"_f.{VALUE}")), F.col(f"_f.{VALUE}")).alias(VALUE)))
    # Saved, as both readings of the log must cut it into the same steps.
    spread = saved(long.groupBy("feature_name").agg(F.percentile_approx(VALUE, [0.01, 0.99]).alias("_p")), "value-spread")
    low, high = F.col("_p")[0], F.col("_p")[1]
    step = F.when(high > low, F.least(F.greatest(F.floor((F.col(VALUE) - low) / (high - low) * CELLS), F.lit(-1)), F.lit(CELLS)))
    long = (long.join(spread, "feature_name", "left")
            .withColumn("_cell", step.otherwise(F.signum(F.col(VALUE) - low)).cast("int")).drop("_p"))
    slice_of = F.array(
        F.struct(F.lit(None).cast("string").alias("slice_column"), F.lit(None).cast("string").alias("slice_value")),
        *[F.struct(F.lit(s).alias("slice_column"), F.col(n).alias("slice_value")) for s, n in zip(slices, names)])

    def by_slice(df: DataFrame) -> DataFrame:
        return (df.withColumn("_s", F.explode(slice_of)).select("*", "_s.*").drop("_s", *names)
                .filter(F.col("slice_column").isNull() | F.col("slice_value").isNotNull()))

    known = F.col(VALUE).isNotNull()
    sizes = [F.count_if(known & (F.col(SIDE) == side)).alias(n) for side, n in ((0, "nb"), (1, "nc"))]
    in_baseline = F.when(F.col(SIDE) == 0, F.col(VALUE))
    extremes = {"first": F.min(VALUE), "last": F.max(VALUE), "lo": F.min(in_baseline), "hi": F.max(in_baseline)}
    coarse = long.groupBy("feature_name", "_cell", *names).agg(*sizes, *[c.alias(n) for n, c in extremes.items()])

    keys = ["feature_name", "slice_column", "slice_value"]
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nb, nc = F.col("n_baseline"), F.col("n_current")

    def when_both(value: Column) -> Column:
        return F.when((nb > 0) & (nc > 0), value)

    def bin_of(value: str) -> Column:
        return _bin_expr(F.col(value), F.col("lo"), F.col("hi"), bins)

    inside = F.greatest(F.col("upto_b") / nb - (F.col("upto_c") - F.col("nc")) / nc,
                        F.col("upto_c") / nc - (F.col("upto_b") - F.col("nb")) / nb)
    cells = (by_slice(coarse).groupBy(*keys, "_cell")
             .agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc"), F.min("first").alias("first"), F.max("last").alias("last"),
                  F.min("lo").alias("lo"), F.max("hi").alias("hi"))
             .select(*keys, "_cell", "nb", "nc", "first", "last", F.min("lo").over(whole).alias("lo"), F.max("hi").over(whole).alias("hi"),
                     F.sum("nb").over(upto).alias("upto_b"), F.sum("nc").over(upto).alias("upto_c"),
                     F.sum("nb").over(whole).alias("n_baseline"), F.sum("nc").over(whole).alias("n_current"))
             .withColumn("gap", when_both(F.abs(F.col("upto_b") / nb - F.col("upto_c") / nc)))
             .withColumn("_open", (F.col("first") < F.col("last")) & when_both(
                 (inside > F.max("gap").over(whole)) | (bin_of("first") != bin_of("last")))))
    cells = saved(cells.withColumn("_open", F.coalesce("_open", F.lit(False))), "value-steps")

    # Saved by themselves, the open steps are seen to be few and can be sent to all tasks.
    opened = saved(cells.filter("_open").select(
        *keys, "_cell", (F.col("upto_b") - F.col("nb")).alias("before_b"), (F.col("upto_c") - F.col("nc")).alias("before_c"),
        "n_baseline", "n_current", "lo", "hi"), "open-steps")
    at = [*keys, "_cell"]
    counts = null_safe_join(by_slice(long), opened.select(*at), at).groupBy(*at, VALUE).agg(*sizes)
    values = (null_safe_join(running_totals(counts, at, VALUE, ["nb", "nc"]), opened, at)
              .withColumn("gap", F.abs((F.col("before_b") + F.col("cum_nb")) / nb - (F.col("before_c") + F.col("cum_nc")) / nc)))
    keys += ["n_baseline", "n_current", "lo", "hi"]
    parts = (cells.filter("not _open").select(*keys, "nb", "nc", "gap", bin_of("first").alias("bin"))
             .unionByName(values.select(*keys, "nb", "nc", "gap", bin_of(VALUE).alias("bin"))))
    totals = [F.array(*[F.sum(F.when(F.col("bin") == i, F.col(n)).otherwise(0)) for i in range(bins)]).alias(f"_{n}") for n in ("nb", "nc")]
    out = parts.groupBy(*keys).agg(F.max("gap").alias("ks"), *totals)
    return out.select("feature_name", "slice_column", "slice_value", "n_baseline", "n_current", "ks", psi_from_counts(
        F.col("_nb"), F.col("_nc"), F.col("n_baseline"), F.col("n_current"), F.col("lo"), F.col("hi")).alias("psi"))


@_grouped
def ks_sketch(samples: DataFrame, group_cols: list[str], points: int = 1000) -> DataFrame:
    """Approximate KS per group from mergeable quantile sketches.

    Each side is reduced to ``points`` quantiles from its sketch, and both
    shares are read off them at every quantile, so the result is within about
    ``2 / points`` of the exact distance while only sketches cross the network.
    """
    def of_side(side: int) -> Column:
        return F.max(F.when(F.col(SIDE) == side, F.col("sketch")))

    both = (quantile_sketches(samples, [*group_cols, SIDE], VALUE).groupBy(*group_cols)
            .agg(of_side(0).alias("_b"), of_side(1).alias("_c")))

    def share(quantiles: str, at: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= at)) / F.lit(float(points))

    gaps = F.transform(F.array_distinct(F.concat("_qb", "_qc")), lambda at: F.abs(share("_qb", at) - share("_qc", at)))
    sizes = [F.coalesce(F.kll_sketch_get_n_double(s), F.lit(0)).cast("long").alias(n)
             for s, n in (("_b", "n_baseline"), ("_c", "n_current"))]
    quantiles = [F.kll_sketch_get_quantile_double(s, levels(points)).alias(q) for s, q in (("_b", "_qb"), ("_c", "_qc"))]
    return both.select("*", *quantiles).select(*group_cols, *sizes, F.array_max(gaps).alias("ks"))
