"""Engineered features: power transforms, components, clusters, outliers, discriminants.

Each operator fits on a Spark aggregate (moments, Gram or scatter matrices,
per-lambda variances) whose size is set by the number of columns, then applies
the fitted numbers as column expressions.  Isolation trees, the Nystrom kernel
map and the steps of :func:`kmeans_of_sizes` are the places where per-row Python
runs, in Arrow batches on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalars import hash_uniform, hash_unit

# ---------------------------------------------------------------- Yeo-Johnson


def yeo_johnson_expr(x: Column, lam: float) -> Column:
    """The Yeo-Johnson transform of ``x`` for a fixed lambda."""
    pos = (F.pow(x + 1, lam) - 1) / lam if abs(lam) > 1e-12 else F.log1p(x)
    neg = -(F.pow(1 - x, 2 - lam) - 1) / (2 - lam) if abs(lam - 2) > 1e-12 else -F.log1p(-x)
    return F.when(x >= 0, pos).otherwise(neg)


def _psi(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform with lambda as a column (one expression for every grid point)."""
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], lo: float = -6.0, hi: float = 6.0, step: float = 0.5, rounds: int = 7, points: int = 9) -> dict[str, tuple[float, float]]:
    """Maximum-likelihood lambda per column: a coarse grid, widened until it holds the maximum, then shrinking local grids.

    loglik(l) = -n/2 log(var_pop(psi(x, l))) + (l - 1) sum sign(x) log(|x| + 1).
    Values are unpivoted once and crossed with each column's grid, so one
    aggregation grouped by (column, lambda) scores every grid point of a round;
    the partial aggregation collapses the crossing inside each task.
    """
    cols = list(cols)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols])).alias("e")).select("e.*")
    long = long.filter(F.col("x").isNotNull())
    base = {r["c"]: (r["n"], r["s"]) for r in long.groupBy("c").agg(F.count("*").alias("n"), F.sum(F.signum("x") * F.log1p(F.abs("x"))).alias("s")).collect()}
    best: dict[str, tuple[float, float]] = {}

    def search(grid: dict[str, list[float]]) -> None:
        gmap = F.create_map(*[x for c in grid for x in (F.lit(c), F.array(*[F.lit(v) for v in grid[c]]))])
        crossed = long.filter(F.col("c").isin(list(grid))).withColumn("lam", F.explode(F.element_at(gmap, F.col("c"))))
        for c, lam, v in crossed.groupBy("c", "lam").agg(F.var_pop(_psi(F.col("x"), F.col("lam"))).alias("v")).collect():
            if c not in base or v is None or not v > 0 or math.isinf(v) or math.isnan(v):
                continue
            n, s = base[c]
            ll = -n / 2.0 * math.log(v) + (lam - 1.0) * (s or 0.0)
            if c not in best or ll > best[c][1]:
                best[c] = (float(lam), float(ll))

    # A maximum at the edge of the grid may lie beyond it: go on from there, twice as far each time.
    width = dict.fromkeys(cols, step)
    grid = {c: [float(v) for v in np.arange(lo, hi + 1e-9, step)] for c in cols}
    ends = {c: (g[0], g[-1]) for c, g in grid.items()}
    while grid:
        search(grid)
        # Beyond a step of 1000 the likelihood has no maximum that matters, as for a nearly constant column.
        on = [c for c in grid if c in best and best[c][0] in ends[c] and width[c] < 1e3]
        width |= {c: 2 * width[c] for c in on}
        grid = {c: [best[c][0] + math.copysign(width[c] * j, best[c][0]) for j in range(points)] for c in on}
        ends = {c: g[-1:] for c, g in grid.items()}
    while max(width.values(), default=0) > step * (2.0 / (points - 1)) ** rounds:
        width = {c: w * 2.0 / (points - 1) for c, w in width.items()}
        search({c: [best.get(c, (0.0, 0.0))[0] + width[c] * (j - (points - 1) / 2) for j in range(points)] for c in cols})
    return best


def yeo_johnson_passes(df: DataFrame, cols: Sequence[str], fit_rows: Column, passes: int = 2) -> tuple[DataFrame, list[dict[str, float]]]:
    """Apply the maximum-likelihood Yeo-Johnson transform ``passes`` times, then
    rescale each column to the unit interval.

    Each pass fits one lambda per column on the rows where ``fit_rows`` holds
    (the transformed values of the previous pass) and applies it to every row
    as a column expression, so no pass gathers rows.  The final min-max range
    also comes from the fitting rows.  Returns the frame and the lambdas of
    each pass.
    """
    from quarry.operators.encoding import min_max_columns, minmax_params

    cols = list(cols)
    out = df.withColumn("_fit", fit_rows)
    lambdas: list[dict[str, float]] = []
    for _ in range(passes):
        best = fit_yeo_johnson(out.filter("_fit"), cols)
        lam = {c: best[c][0] for c in cols if c in best}
        out = out.withColumns({c: yeo_johnson_expr(F.col(c).cast("double"), v) for c, v in lam.items()})
        lambdas.append(lam)
    params = minmax_params(out.filter("_fit"), cols)
    rescaled = dict(zip(cols, min_max_columns(params)))
    return out.withColumns(rescaled).drop("_fit"), lambdas


# ---------------------------------------------------------------- moments, PCA, LDA


def moment_matrices(df: DataFrame, cols: Sequence[str], by: str | None = None) -> dict:
    """Count, sums and cross-products of ``cols`` (per level of ``by``) in one aggregation."""
    cols = list(cols)
    aggs = [F.count("*").alias("_n")] + [F.sum(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"_g{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    rows = (df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)).collect()
    p = len(cols)
    out = {}
    for r in rows:
        g = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                g[i, j] = g[j, i] = r[f"_g{i}_{j}"] or 0.0
        s = np.array([r[f"_s{i}"] or 0.0 for i in range(p)])
        out[r[by] if by else None] = (r["_n"], s, g)
    return out


def pca_fit(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean, eigenvalues descending, components as rows) of the sample covariance.

    Each component is signed so its largest-magnitude loading is positive.
    """
    n, s, g = moment_matrices(df, cols)[None]
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for i in range(vecs.shape[0]):
        j = int(np.argmax(np.abs(vecs[i])))
        if vecs[i, j] < 0:
            vecs[i] = -vecs[i]
    return mean, vals, vecs


def dot(cols: Sequence[str], weights: Sequence[float], center: Sequence[float] | None = None) -> Column:
    """sum_i w_i (x_i - c_i) as a column expression."""
    terms = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        if center is not None:
            x = x - F.lit(float(center[i]))
        terms.append(x * F.lit(float(weights[i])))
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def lda_direction(df: DataFrame, cols: Sequence[str], label: str, positive) -> tuple[np.ndarray, np.ndarray]:
    """(overall mean, unit w = S^+ (m_pos - m_neg)) with S the within-class scatter."""
    mm = moment_matrices(df, cols, by=label)
    p = len(cols)
    scatter = np.zeros((p, p))
    means = {}
    tot_n, tot_s = 0, np.zeros(p)
    for k, (n, s, g) in mm.items():
        m = s / n
        means[k] = m
        scatter += g - n * np.outer(m, m)
        tot_n += n
        tot_s += s
    neg = [k for k in means if k != positive]
    diff = means[positive] - means[neg[0]]
    w = np.linalg.pinv(scatter) @ diff
    norm = np.linalg.norm(w)
    return tot_s / tot_n, (w / norm if norm > 0 else w)


# ---------------------------------------------------------------- k-means


def total_sum_of_squares(df: DataFrame, cols: Sequence[str]) -> float:
    n, s, g = moment_matrices(df, cols)[None]
    return float(np.trace(g) - (s @ s) / n)


def kmeans(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1, max_iter: int = 300):
    """MLlib k-means (k-means|| start) iterated until centres stop moving."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=list(cols), outputCol="_x").transform(df)
    return KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter, tol=0.0).fit(data)


def _spread_points(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` of the different ``points``, each drawn by its squared distance to those before it (k-means++)."""
    chosen, gap = [int(rng.integers(len(points)))], np.full(len(points), np.inf)
    while len(chosen) < k:
        gap = np.minimum(gap, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(rng.choice(len(points), p=gap / gap.sum())))
    return points[chosen]


def kmeans_of_sizes(df: DataFrame, cols: Sequence[str], sizes: Sequence[int], seed: int = 1, start_from: int = 5000) -> dict[int, tuple[np.ndarray, float]]:
    """Centres and within-cluster sum of squares for each number of clusters in ``sizes``.

    All clusterings share one pass over the rows for each step, and each goes on until its centres stay where they are.
    They start at points drawn from ``start_from`` different rows; every step takes all rows.  A centre that no row is
    nearest to moves to the row farthest from its own centre.  Rows that miss a value are left out, and ``sizes`` may not
    exceed the number of different rows.
    """
    cols, rng = list(cols), np.random.default_rng(seed)
    points = df.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("x")).where(~F.exists("x", F.isnull)).cache()
    first = points.distinct().orderBy(F.xxhash64("x"), "x").limit(max(start_from, *sizes, 1)).collect()
    first = np.array([r["x"] for r in first]).reshape(-1, len(cols))
    centers = {k: _spread_points(first, k, rng) for k in sizes}
    found: dict[int, tuple[np.ndarray, float]] = {}
    while len(found) < len(centers):
        tried = {k: c for k, c in centers.items() if k not in found}

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {k: np.zeros((k, len(cols) + 1)) for k in tried}
            cost, far = dict.fromkeys(tried, 0.0), {k: (-1.0, np.zeros(len(cols))) for k in tried}
            for batch in batches:
                x = batch.column(0).flatten().to_numpy().reshape(-1, len(cols))
                for k, c in tried.items() if len(x) else ():
                    near = ((c**2).sum(axis=1) - 2 * x @ c.T).argmin(axis=1)
                    gap = ((x - c[near]) ** 2).sum(axis=1)
                    total[k] += np.column_stack([np.bincount(near, w, k) for w in (None, *x.T)])
                    cost[k] += gap.sum()
                    far[k] = max(far[k], (float(gap.max()), x[gap.argmax()]), key=lambda f: f[0])
            yield pa.RecordBatch.from_pydict({
                "k": pa.array(list(tried), pa.int32()), "total": [t.tobytes() for t in total.values()], "cost": list(cost.values()),
                "gap": [g for g, _ in far.values()], "far": [x.tobytes() for _, x in far.values()],
            })

        def together(parts: pa.Table) -> pa.Table:
            k = parts["k"][0].as_py()
            total = sum(np.frombuffer(t) for t in sorted(parts["total"].to_pylist()))  # in one order, so that equal clusters give equal sums
            top = int(np.argmax(parts["gap"].to_numpy()))
            return pa.table({"k": pa.array([k], pa.int32()), "total": [total.tobytes()], "cost": [float(parts["cost"].to_numpy().sum())], "far": [parts["far"][top].as_py()]})

        steps = points.mapInArrow(sums, "k int, total binary, cost double, gap double, far binary")
        for k, total, cost, far in steps.groupBy("k").applyInArrow(together, "k int, total binary, cost double, far binary").collect():
            table = np.frombuffer(total).reshape(k, -1)
            moved = table[:, 1:] / np.maximum(table[:, :1], 1)
            empty = np.flatnonzero(table[:, 0] == 0)
            moved[empty] = centers[k][empty]
            moved[empty[:1]] = np.frombuffer(far)
            if np.abs(moved - centers[k]).max() <= 1e-12:
                found[k] = (moved, cost)
            centers[k] = moved
    points.unpersist()
    return found


def nearest_centroid(cols: Sequence[str], centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, Euclidean distance to it) as column expressions."""
    d2 = []
    for ctr in centers:
        terms = [(F.col(c).cast("double") - F.lit(float(v))) ** 2 for c, v in zip(cols, ctr)]
        e = terms[0]
        for t in terms[1:]:
            e = e + t
        d2.append(e)
    arr = F.array(*d2)
    best = F.array_min(arr)
    idx = (F.array_position(arr, best) - 1).cast("int")
    return idx, F.sqrt(best)


# ---------------------------------------------------------------- isolation forest


def _c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng: np.random.Generator, depth: int, limit: int) -> dict:
    n = x.shape[0]
    if depth >= limit or n <= 1:
        return {"n": int(n)}
    spans = x.max(axis=0) - x.min(axis=0)
    usable = np.flatnonzero(spans > 0)
    if usable.size == 0:
        return {"n": int(n)}
    f = int(rng.choice(usable))
    t = float(rng.uniform(x[:, f].min(), x[:, f].max()))
    left = x[:, f] < t
    return {"f": f, "t": t, "l": _grow(x[left], rng, depth + 1, limit), "r": _grow(x[~left], rng, depth + 1, limit)}


def _flatten(tree: dict) -> tuple[np.ndarray, ...]:
    """Arrays (feature, threshold, left, right, leaf value) of a grown tree; leaves have feature -1.

    A leaf's value is its depth plus the expected remaining path length of its size.
    """
    feat, thr, left, right, leaf = [], [], [], [], []

    def add(node, depth):
        i = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(i)
        right.append(i)
        leaf.append(0.0)
        if "f" in node:
            feat[i], thr[i] = node["f"], node["t"]
            left[i] = add(node["l"], depth + 1)
            right[i] = add(node["r"], depth + 1)
        else:
            leaf[i] = depth + _c_factor(node["n"])
        return i

    add(tree, 0)
    return np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(leaf)


def _paths(flat: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    """Path lengths of every row of ``x`` through one tree, routed level by level in numpy."""
    feat, thr, left, right, leaf = flat
    node = np.zeros(len(x), dtype=int)
    rows = np.arange(len(x))
    while True:
        f = feat[node]
        inner = f >= 0
        if not inner.any():
            return leaf[node]
        go_left = x[rows[inner], f[inner]] < thr[node[inner]]
        node[inner] = np.where(go_left, left[node[inner]], right[node[inner]])


def isolation_forest(df: DataFrame, cols: Sequence[str], key: str, trees: int = 100, sample: int = 256, seed: int = 0) -> DataFrame:
    """(key, score, label): anomaly score 2^(-E[h] / c(sample)); label -1 when score > 0.5.

    Each tree draws its own ``sample`` rows by hashing (seed, tree, key) and keeping the
    smallest hashes (a per-tree top-k that Spark limits per partition before the
    shuffle).  Trees are grown per group with ``applyInPandas``, gathered (their
    size is bounded by the sample size, not the data) and broadcast to score every
    row in ``mapInPandas``.
    """
    cols = list(cols)
    n = df.count()
    frac = min(1.0, 3.0 * sample / max(n, 1))
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))
    cand = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]).withColumn(
        "_tree", F.explode(F.filter(tree_ids, lambda t: hash_uniform(seed, F.concat_ws(":", t.cast("string"), F.col(key).cast("string"))) < frac))
    )
    cand = cand.withColumn("_h", hash_unit(seed, F.concat_ws(":", F.col("_tree").cast("string"), F.col(key).cast("string"))))
    from pyspark.sql import Window

    w = Window.partitionBy("_tree").orderBy("_h", key)
    samples = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample).drop("_r", "_h")
    limit = int(math.ceil(math.log2(max(sample, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tid = int(pdf["_tree"].iloc[0])
        rng = np.random.default_rng([seed, tid])
        tree = _grow(pdf[cols].to_numpy(dtype=float), rng, 0, limit)
        return pd.DataFrame({"_tree": [tid], "model": [json.dumps(tree)], "size": [len(pdf)]})

    forest = samples.groupBy("_tree").applyInPandas(grow, "_tree int, model string, size long").collect()
    models = [_flatten(json.loads(r["model"])) for r in forest]
    sizes = [r["size"] for r in forest]
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((models, sizes))
    c_n = _c_factor(min(sample, n))

    def score(batches):
        ms, _ = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            h = np.mean([_paths(m, x) for m in ms], axis=0) if len(x) else np.array([])
            s = np.power(2.0, -h / c_n) if c_n > 0 else np.full(len(x), 0.5)
            yield pd.DataFrame({key: pdf[key], "score": s, "label": np.where(s > 0.5, -1, 1).astype("int32")})

    key_type = dict(df.dtypes)[key]
    return df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(score, f"`{key}` {key_type}, score double, label int")


# ---------------------------------------------------------------- Nystrom kernel map


def nystrom_components(df: DataFrame, cols: Sequence[str], key: str, k: int = 20, landmarks: int = 100, gamma: float | None = None, seed: int = 0) -> DataFrame:
    """Approximate RBF kernel principal components (the Nystrom method).

    ``landmarks`` rows chosen by hash stand in for the full kernel matrix: each row
    maps to K(x, L) U diag(1/sqrt(lambda)); the top ``k`` principal components of
    that map are the approximate kernel components.  Landmarks (bounded by the
    parameter) and the fitted projection are broadcast; rows are mapped in Arrow
    batches.  Output is long: (key, component, score).
    """
    cols = list(cols)
    gamma = gamma if gamma is not None else 1.0 / len(cols)
    lm = df.select(key, *cols).orderBy(hash_unit(seed, key), key).limit(landmarks).collect()
    lmx = np.array([[float(r[c]) for c in cols] for r in lm])
    kmm = np.exp(-gamma * ((lmx[:, None, :] - lmx[None, :, :]) ** 2).sum(axis=2))
    vals, vecs = np.linalg.eigh(kmm)
    keep = vals > 1e-10 * vals.max()
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((lmx, proj))
    m = proj.shape[1]

    def feature_map(pdf: pd.DataFrame) -> np.ndarray:
        lx, pj = bc.value
        x = pdf[cols].to_numpy(dtype=float)
        kx = np.exp(-gamma * ((x[:, None, :] - lx[None, :, :]) ** 2).sum(axis=2))
        return kx @ pj

    def partial(batches):
        s, g, n = np.zeros(m), np.zeros((m, m)), 0
        for pdf in batches:
            z = feature_map(pdf)
            s += z.sum(axis=0)
            g += z.T @ z
            n += len(z)
        yield pd.DataFrame({"n": [n], "s": [s.tolist()], "g": [g.ravel().tolist()]})

    parts = df.select(*cols).mapInPandas(partial, "n long, s array<double>, g array<double>").collect()
    n = sum(p["n"] for p in parts)
    s = sum(np.array(p["s"]) for p in parts)
    g = sum(np.array(p["g"]).reshape(m, m) for p in parts)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / max(n - 1, 1)
    ev, evec = np.linalg.eigh(cov)
    order = np.argsort(ev)[::-1][:k]
    comps = evec[:, order]
    for i in range(comps.shape[1]):
        j = int(np.argmax(np.abs(comps[:, i])))
        if comps[j, i] < 0:
            comps[:, i] = -comps[:, i]
    bc2 = spark.sparkContext.broadcast((mean, comps))
    key_type = dict(df.dtypes)[key]

    def scores(batches):
        mu, cp = bc2.value
        for pdf in batches:
            z = (feature_map(pdf) - mu) @ cp
            ids = np.repeat(pdf[key].to_numpy(), cp.shape[1])
            comp = np.tile(np.arange(1, cp.shape[1] + 1, dtype="int32"), len(pdf))
            yield pd.DataFrame({key: ids, "component": comp, "score": z.ravel()})

    return df.select(key, *cols).mapInPandas(scores, f"`{key}` {key_type}, component int, score double")
