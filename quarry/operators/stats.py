"""Statistical tests over column lists, each in a fixed number of passes.

Every test reduces the data with Spark first (pair counts, per-level moments,
Gram matrices) and returns a long table with one row per pair or term.  Only
reduced tables, sized by columns and levels, reach the driver where a small
linear-algebra step is needed (two-way ANOVA, VIF, MCA); p-values are evaluated
by pandas UDFs on the result tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_p, corr_p, f_p
from quarry.operators.contingency import cell_moments, pair_counts
from quarry.operators.quantiles import exact_quantiles


def _pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations(list(cols), 2))


# ---------------------------------------------------------------- correlation


def pearson_pairs(df: DataFrame, cols: Sequence[str], a_name: str = "col_a", b_name: str = "col_b", r_name: str = "r") -> DataFrame:
    """n, r and two-sided p for every pair (a before b), over rows where both are present.

    One aggregation computes every pair.  A constant column gives NULL r.
    """
    aggs = []
    for a, b in _pairs(cols):
        x = F.when(F.col(b).isNotNull(), F.col(a).cast("double"))
        y = F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
        r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        aggs.append(F.struct(F.lit(a).alias(a_name), F.lit(b).alias(b_name), F.count(x).alias("n"), r.alias(r_name)))
    out = df.agg(F.array(*aggs).alias("_p")).select(F.explode("_p").alias("p")).select("p.*")
    out = out.withColumn(r_name, F.when(F.abs(F.col(r_name)) > 1, F.signum(F.col(r_name))).otherwise(F.col(r_name)))
    return out.withColumn("p_value", corr_p(F.col(r_name), F.col("n")))


def flag_correlations(df: DataFrame, flags: dict[str, Column], nums: Sequence[str]) -> DataFrame:
    """Point-biserial r (Pearson with a 0/1 column) of each flag with each numeric."""
    aggs = []
    for fname, fcol in flags.items():
        for c in nums:
            x = F.when(F.col(c).isNotNull(), fcol.cast("double"))
            y = F.col(c).cast("double")
            r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
            aggs.append(F.struct(F.lit(fname).alias("flag"), F.lit(c).alias("numeric_column"), F.count(y).alias("n"), r.alias("r")))
    out = df.agg(F.array(*aggs).alias("_p")).select(F.explode("_p").alias("p")).select("p.*")
    return out.withColumn("p_value", corr_p(F.col("r"), F.col("n")))


def average_ranks(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """(key, rank of each column) with tied values sharing their average rank.

    Values of every column are counted in one aggregation (a table sized by
    distinct values), the counts of smaller values are summed with distributed
    running sums (no task holds more than one sorted partition), and each
    column's ranks are joined back to the rows.  No window runs over raw rows.
    The rank tables come from the same query, so adaptive execution broadcasts
    them when their measured size is small.
    """
    from quarry.operators.sampling import group_running_sums

    cols = list(cols)
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "_c", "_v")
    counts = long.filter(F.col("_v").isNotNull()).groupBy("_c", "_v").agg(F.count("*").alias("_n"))
    below = group_running_sums(counts, ["_c"], ["_v"], ["_n"])
    ranks = below.select("_c", "_v", (F.col("_n_before") + (F.col("_n") + 1) / 2.0).alias("_r"))
    out = df.select(key, *cols)
    for c in cols:
        rc = ranks.filter(F.col("_c") == c).select(F.col("_v").alias(f"_v_{c}"), F.col("_r").alias(f"_r_{c}"))
        out = out.join(rc, F.col(c).cast("double") == F.col(f"_v_{c}"), "left")
    return out.select(key, *[F.col(f"_r_{c}").alias(c) for c in cols])


def spearman_pairs(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    ranks = average_ranks(df, cols, key)
    out = pearson_pairs(ranks, cols, r_name="rho")
    return out.select("col_a", "col_b", "rho", "p_value")


# ---------------------------------------------------------------- contingency tables


def chi_square_from_counts(counts: DataFrame, yates: bool = True) -> DataFrame:
    """Chi-square statistic, dof and p per (col_a, col_b) from its observed cells.

    Zero cells are added from the levels present.  With dof = 1 each |O - E| is
    first reduced by min(0.5, |O - E|) (Yates); dof = 0 gives statistic 0, p 1.
    """
    keys = ["col_a", "col_b"]
    rows = counts.groupBy(*keys, "la").agg(F.sum("n").alias("rt"))
    cols = counts.groupBy(*keys, "lb").agg(F.sum("n").alias("ct"))
    shape = counts.groupBy(*keys).agg(
        F.sum("n").alias("_total"), F.countDistinct("la").alias("_nrows"), F.countDistinct("lb").alias("_ncols")
    )
    grid = rows.join(cols, keys).join(counts, keys + ["la", "lb"], "left").fillna(0, ["n"]).join(shape, keys)
    e = F.col("rt") * F.col("ct") / F.col("_total")
    dev = F.abs(F.col("n") - e)
    dof = (F.col("_nrows") - 1) * (F.col("_ncols") - 1)
    if yates:
        dev = F.when(dof == 1, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    cell = dev * dev / e
    agg = grid.groupBy(*keys).agg(F.sum(cell).alias("statistic"), F.first(dof).cast("int").alias("dof"))
    agg = agg.withColumn("statistic", F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("statistic")))
    return agg.withColumn("p_value", F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_p(F.col("statistic"), F.col("dof"))))


def chi_square_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Chi-square independence test for every pair of categorical columns (a before b)."""
    return chi_square_from_counts(pair_counts(df, _pairs(cols))).select("col_a", "col_b", "statistic", "dof", "p_value")


def chi_square_vs(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Chi-square test of each feature against one target column."""
    out = chi_square_from_counts(pair_counts(df, [(f, target) for f in features]))
    return out.select(F.col("col_a").alias("feature"), "statistic", "dof", "p_value")


# ---------------------------------------------------------------- analysis of variance


def level_moments(df: DataFrame, nums: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """(numeric, factor, level, n, mean, m2) over rows with the numeric present; m2 = n var_pop."""
    cells = cell_moments(df, nums, [(f, f) for f in factors])
    return cells.select("numeric_column", F.col("col_a").alias("factor"), F.col("la").alias("level"), "n", "mean", "m2")


def anova_from_moments(m: DataFrame, keys: Sequence[str] = ("numeric_column", "factor")) -> DataFrame:
    """One-way F and p per key from per-level moments; k < 2 or SSW = 0 gives NULL."""
    keys = list(keys)
    tot = m.groupBy(*keys).agg(
        F.sum("n").alias("_total"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_grand"), F.count("*").alias("_k")
    )
    j = m.join(tot, keys)
    agg = j.groupBy(*keys).agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("_ssb"),
        F.sum("m2").alias("_ssw"),
        F.first("_total").alias("_total"),
        F.first("_k").alias("_k"),
    )
    k, total = F.col("_k"), F.col("_total")
    ok = (k >= 2) & (F.col("_ssw") > 0) & (total > k)
    f = F.when(ok, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (total - k)))
    out = agg.select(
        *keys,
        f.alias("f"),
        (k - 1).cast("int").alias("df_between"),
        (total - k).cast("bigint").alias("df_within"),
    )
    return out.withColumn("p_value", F.when(F.col("f").isNull(), F.lit(None)).otherwise(f_p(F.col("f"), F.col("df_between"), F.col("df_within"))))


def anova_one_way(df: DataFrame, nums: Sequence[str], factors: Sequence[str]) -> DataFrame:
    return anova_from_moments(level_moments(df, nums, factors))


def _rss_rank(cells: list[tuple], design) -> tuple[float, int]:
    """Weighted least squares on the cell table: residual sum of squares and rank."""
    ns = np.array([c[2] for c in cells], dtype=float)
    means = np.array([c[3] for c in cells], dtype=float)
    within = float(sum(c[4] for c in cells))
    x = np.array([design(c[0], c[1]) for c in cells], dtype=float)
    w = np.sqrt(ns)
    xw, yw = x * w[:, None], means * w
    beta, *_ = np.linalg.lstsq(xw, yw, rcond=None)
    resid = yw - xw @ beta
    rank = int(np.linalg.matrix_rank(xw))
    return within + float(resid @ resid), rank


def anova_two_way_typeii(spark: SparkSession, df: DataFrame, nums: Sequence[str], a: str, factors: Sequence[str]) -> DataFrame:
    """Type II two-way ANOVA with interaction of each numeric on ``a`` and each factor.

    Cell moments (n, mean, within-cell sum of squares) come from one Spark
    aggregation; the models are fitted by weighted least squares on the cell
    table, which is sized by levels of the two factors.
    """
    cells = cell_moments(df, nums, [(a, b) for b in factors])
    grouped: dict[tuple, list] = {}
    for r in cells.collect():
        grouped.setdefault((r["numeric_column"], r["col_b"]), []).append((r["la"], r["lb"], r["n"], r["mean"], r["m2"]))
    results = []
    for (nc, fb), cl in sorted(grouped.items()):
        la = sorted({c[0] for c in cl})
        lb = sorted({c[1] for c in cl})
        cell_ids = sorted({(c[0], c[1]) for c in cl})

        def dummies(levels, v):
            return [1.0 if v == lv else 0.0 for lv in levels[1:]]

        rss_a, rk_a = _rss_rank(cl, lambda x, y: [1.0] + dummies(la, x))
        rss_b, rk_b = _rss_rank(cl, lambda x, y: [1.0] + dummies(lb, y))
        rss_ab, rk_ab = _rss_rank(cl, lambda x, y: [1.0] + dummies(la, x) + dummies(lb, y))
        rss_full, rk_full = _rss_rank(cl, lambda x, y: [1.0 if (x, y) == cid else 0.0 for cid in cell_ids])
        n = sum(c[2] for c in cl)
        df_res = n - rk_full
        terms = [
            ("A", rss_b - rss_ab, rk_ab - rk_b),
            ("B", rss_a - rss_ab, rk_ab - rk_a),
            ("A:B", rss_ab - rss_full, rk_full - rk_ab),
        ]
        for term, ss, d in terms:
            ss = max(ss, 0.0)
            f = None
            if d > 0 and df_res > 0 and rss_full > 0:
                f = (ss / d) / (rss_full / df_res)
            results.append((nc, fb, term, float(ss), int(d), f, int(df_res)))
    out = spark.createDataFrame(results, "numeric_column string, factor string, term string, ss double, df int, f double, df_res int")
    p = F.when(F.col("f").isNull(), F.lit(None)).otherwise(f_p(F.col("f"), F.col("df"), F.col("df_res")))
    return out.withColumn("p_value", p).drop("df_res")


def levene_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Median-centred Levene test for each pair of columns taken as two samples."""
    cols = list(cols)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    med = {r["_c"]: r["q0"] for r in exact_quantiles(values.unpivot([], cols, "_c", "_v"), ["_c"], "_v", [0.5]).collect()}
    z = values.select(*[F.abs(F.col(c) - F.lit(med.get(c)).cast("double")).alias(c) for c in cols])
    # z moments per column, then each pair's one-way ANOVA from the two samples' moments.
    per = z.agg(*[F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("m2")).alias(c) for c in cols])
    entries = []
    for a, b in _pairs(cols):
        for c in (a, b):
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.lit(c).alias("level"), F.col(f"{c}.n").alias("n"), F.col(f"{c}.mean").alias("mean"), F.col(f"{c}.m2").alias("m2")))
    m = per.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    out = anova_from_moments(m, ("col_a", "col_b"))
    return out.select("col_a", "col_b", F.col("f").alias("w"), "p_value")


# ---------------------------------------------------------------- collinearity


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """X^T X over rows with no NULL among ``cols``, in one aggregation."""
    cols = list(cols)
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"g{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = complete.agg(*aggs).first()
    p = len(cols)
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"g{i}_{j}"] or 0.0
            g[i, j] = g[j, i] = v
    return g


def vif_from_gram(g: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """Uncentred VIF of each column: G_ii / RSS_i, infinite when the column is explained exactly.

    RSS_i is the Schur complement G_ii - g_i' pinv(G_-i) g_i, which stays defined when
    the other columns are collinear among themselves.
    """
    p = g.shape[0]
    out = np.zeros(p)
    for i in range(p):
        if g[i, i] <= 0:
            out[i] = float("inf")
            continue
        if p == 1:
            out[i] = 1.0
            continue
        idx = [j for j in range(p) if j != i]
        sub = g[np.ix_(idx, idx)]
        gi = g[idx, i]
        rss = g[i, i] - gi @ np.linalg.pinv(sub, rcond=1e-13) @ gi
        out[i] = float("inf") if rss <= tol * g[i, i] else g[i, i] / rss
    return out


def prune_by_vif(g: np.ndarray, names: Sequence[str], threshold: float = 5.0) -> list[tuple[str, bool, int | None, float]]:
    """Drop the largest VIF above ``threshold`` until none is; ties go to the earliest.

    The Gram matrix of a subset is the sub-matrix, so the loop never rescans data.
    """
    names = list(names)
    keep = list(range(len(names)))
    dropped: dict[int, tuple[int, float]] = {}
    step = 0
    while keep:
        v = vif_from_gram(g[np.ix_(keep, keep)])
        top = max(v)
        if not top > threshold:
            final = dict(zip(keep, v))
            break
        pos = next(i for i, x in enumerate(v) if x == top)
        step += 1
        dropped[keep[pos]] = (step, float(top))
        del keep[pos]
    else:
        final = {}
    out = []
    for i, n in enumerate(names):
        if i in dropped:
            out.append((n, True, dropped[i][0], dropped[i][1]))
        else:
            out.append((n, False, None, float(final.get(i, float("nan")))))
    return out


# ---------------------------------------------------------------- correspondence analysis


def burt_table(df: DataFrame, cols: Sequence[str]) -> tuple[list[tuple[str, str]], np.ndarray]:
    """The (column, level) pairs present, sorted, and the number of rows that have each two of them."""
    cols = list(cols)
    counts = pair_counts(df, [(a, b) for i, a in enumerate(cols) for b in cols[i:]]).collect()
    levels = sorted({(r["col_a"], r["la"]) for r in counts if r["col_a"] == r["col_b"]})
    index = {lv: i for i, lv in enumerate(levels)}
    b = np.zeros((len(levels), len(levels)))
    for r in counts:
        i, j = index[r["col_a"], r["la"]], index[r["col_b"], r["lb"]]
        b[i, j] = b[j, i] = r["n"]
    return levels, b


@dataclass
class Correspondence:
    """A multiple correspondence analysis: one entry or row for each (column, level) of ``levels``."""

    levels: list[tuple[str, str]]
    inertias: np.ndarray
    total: float
    #: Weight of each level on each component: a row's coordinate is the mean weight of its levels.
    weights: np.ndarray
    #: Coordinates of the levels themselves.
    coordinates: np.ndarray


def correspondence(df: DataFrame, cols: Sequence[str]) -> Correspondence:
    """Multiple correspondence analysis of the categorical ``cols``, largest inertia first.

    The Burt table (all level-pair counts, diagonal blocks included) comes from
    one Spark aggregation.  The inertias are the eigenvalues of
    D_c^-1/2 (B / (n Q^2) - c c') D_c^-1/2, an L x L problem over levels, and its
    eigenvectors give the coordinates of levels and rows.  A component's sign
    makes its level coordinate of largest magnitude positive (of equal ones, the
    first by column and level).
    """
    levels, b = burt_table(df, cols)
    n, q = df.count(), len(cols)
    mass = np.diag(b) / max(n * q, 1)
    root = np.sqrt(mass)
    values, vectors = np.linalg.eigh((b / max(n * q * q, 1) - np.outer(mass, mass)) / np.outer(root, root))
    values, vectors = np.clip(values[::-1], 0.0, None), vectors[:, ::-1]
    weights = vectors / root[:, None]
    coordinates = weights * np.sqrt(values)
    if len(levels):
        size = np.abs(coordinates)
        largest = (size >= size.max(0) * (1 - 1e-9)).argmax(0)
        sign = np.where(coordinates[largest, np.arange(len(levels))] < 0, -1.0, 1.0)
        weights, coordinates = weights * sign, coordinates * sign
    return Correspondence(levels, values, (len(levels) - q) / q, weights, coordinates)


def mean_weight(levels: Sequence[tuple[str, str]], weights: np.ndarray, cols: Sequence[str]) -> Column:
    """The mean, over ``cols``, of the weight of the row's level; missing levels weigh 0."""
    terms = []
    for c in cols:
        known = [x for (name, level), w in zip(levels, weights) if name == c for x in (F.lit(level), F.lit(float(w)))]
        if known:
            terms.append(F.coalesce(F.try_element_at(F.create_map(*known), F.col(c).cast("string")), F.lit(0.0)))
    return sum(terms, F.lit(0.0)) / len(cols)


@dataclass
class CategoricalComponents:
    """Principal components of categoricals that have one optimal number for each level."""

    levels: list[tuple[str, str]]
    #: The number that stands for each level; each column then has mean 0 and variance 1.
    quantifications: np.ndarray
    #: Correlation of each quantified column with each component.
    loadings: np.ndarray
    #: Weight of each level on each component: a row's score is the mean weight of its levels.
    weights: np.ndarray
    #: Share of variance left unexplained after each round.
    losses: list[float]


def categorical_components(df: DataFrame, cols: Sequence[str], k: int, tolerance: float = 1e-12, rounds: int = 5000) -> CategoricalComponents:
    """Nominal principal components by alternating least squares.

    In turn, each column's levels get the numbers (and the column its loadings) that fit the scores best, and the scores
    are refitted to the quantified columns.  Scores are always sums of level weights, so both steps need only the table
    of level pairs, which one Spark aggregation yields; rows are not read again.  Rows have no null levels.
    """
    cols = list(cols)
    start = correspondence(df, cols)
    levels, b = burt_table(df, cols)
    n = float(np.diag(b).sum() / len(cols)) if levels else 0.0
    k = min(k, int((start.inertias > 1e-9).sum()))
    at = [np.array([i for i, (name, _) in enumerate(levels) if name == c], int) for c in cols]
    quantified, loadings, weights = np.zeros(len(levels)), np.zeros((len(cols), k)), start.weights[:, :k]
    losses: list[float] = []

    def orthonormal(w: np.ndarray) -> np.ndarray:
        w = w - np.diag(b) @ w / (n * len(cols))  # rounding would let the constant score grow back
        values, vectors = np.linalg.eigh(w.T @ b @ w / n)
        return w @ (vectors / np.sqrt(values)) @ vectors.T

    while k and len(losses) < rounds and (len(losses) < 2 or losses[-2] - losses[-1] > tolerance):
        weights = orthonormal(weights)
        after = np.zeros_like(weights)
        for j, own in enumerate(at):
            size = np.sqrt(np.diag(b)[own])
            # Mean scores on the column's levels, and the best single direction for them.
            u, s, v = np.linalg.svd((b[own] @ weights) / size[:, None], full_matrices=False)
            quantified[own] = u[:, 0] / size * np.sqrt(n)
            loadings[j] = s[0] * v[0] / np.sqrt(n)
            after[own] = np.outer(quantified[own], loadings[j])
        losses.append(float(1 - (loadings**2).sum() / (len(cols) * k)))
        scores, weights = weights, after
    if k:
        _, turn = np.linalg.eigh(loadings.T @ loadings)  # the component that explains most comes first
        loadings, weights = loadings @ turn[:, ::-1], scores @ turn[:, ::-1]
        sign = np.where(loadings[np.abs(loadings).argmax(0), np.arange(k)] < 0, -1.0, 1.0)
        loadings, weights = loadings * sign, weights * sign
    return CategoricalComponents(levels, quantified, loadings, weights * len(cols), losses)


# ---------------------------------------------------------------- screening


def drop_dependent(tests: Sequence[tuple[str, str, float]], order: Sequence[str]) -> dict[str, tuple[int, str, float]]:
    """Drop one column of each strongly dependent pair: step, partner and statistic of each dropped column.

    ``tests`` holds the strong pairs (earlier column, later column, statistic).  While both columns of a pair remain,
    the pair with the largest statistic loses its later column; ties (up to rounding) go to the pair that comes first
    in ``order``.
    """
    place = {c: i for i, c in enumerate(order)}
    gone: dict[str, tuple[int, str, float]] = {}
    for a, b, statistic in sorted(tests, key=lambda t: (-float(f"{t[2]:.10g}"), place[t[0]], place[t[1]])):
        if a not in gone and b not in gone:
            gone[b] = (len(gone) + 1, a, statistic)
    return gone


def dummy_correlations(df: DataFrame, nums: Sequence[str], dummies: DataFrame) -> DataFrame:
    """n, r and p-value of each numeric with each 0/1 dummy of ``dummies`` (``column_name``, ``level``).

    A dummy stays tied to the column it stands for, whatever its level's text holds.  Correlations follow from the
    numeric's mean on the level and overall, so no dummy column is built.  Pairs with a constant side are left out.
    """
    columns = [r[0] for r in dummies.select("column_name").distinct().collect()]
    moments = level_moments(df, nums, columns)
    whole = moments.groupBy("numeric_column", "factor").agg(F.sum("n").alias("_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean"))
    spread = moments.join(whole, ["numeric_column", "factor"]).groupBy("numeric_column", "factor", "_n", "_mean").agg(
        F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2).alias("_m2")
    )
    share = F.col("n") / F.col("_n")
    r = (F.col("mean") - F.col("_mean")) * F.sqrt(share / (1 - share)) / F.sqrt(F.col("_m2") / F.col("_n"))
    found = moments.join(spread, ["numeric_column", "factor"]).where((F.col("n") < F.col("_n")) & (F.col("_m2") > 0))
    found = found.select(F.col("factor").alias("column_name"), "level", "numeric_column", F.col("_n").alias("n"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r"))
    return found.join(dummies, ["column_name", "level"]).withColumn("p_value", corr_p(F.col("r"), F.col("n")))
