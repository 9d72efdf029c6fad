"""Regression-tree ensembles: many fits side by side over sums that Spark has made of all rows.

A least-squares tree sees of its training rows only how many have the same
feature values, and the sum of their targets.  So Spark first adds up all rows
with equal features and folds into one *cell*; copies of a municipality's
features in every year, for one, meet in a few cells.  No row is left out, and
none goes through the driver.  The cells are broadcast, and every task grows
whole models on them, as tuning and validation need hundreds of models at once.

Where features have so many values that there would be more than ``MAX_CELLS``
cells, they are cut at quantiles first, coarser and coarser until the cells fit.
A cell then stands for similar rows, at the mean of their features; still every
row counts.  Predictions and scores of finished models are made row by row.

A deep forest is much larger than the rows it has learnt from.  Such models stay
a table of pieces, which is joined to the rows to score; none goes through the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

MAX_CELLS = 100_000
QUANTILES = 64  # most parts that a feature is cut into

# Rows that a scoring step sends through all trees at once.
SCORING_BLOCK = 2_000

PIECE_NODES = 50_000  # a piece of a model has about so many nodes, or one tree
JOINED_ROWS = 50_000  # about so many rows meet the pieces of a model in one task


@dataclass(frozen=True)
class TreeFit:
    """One model to fit: rows whose column ``held[0]`` equals ``held[1]`` are left out of the training."""

    family: str
    params: dict
    features: tuple[str, ...]
    target: str
    held: tuple[str, object] | None = None


@dataclass
class TreeEnsemble:
    """Nodes of all trees in shared arrays; a prediction is ``base`` plus one leaf value per tree.

    ``left`` is the position of the left child (the right one follows it), or -1
    in a leaf.  A row goes left if its value is at most the threshold.
    """

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """Leaf value of every row (down) in every tree (across)."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        while True:
            left = self.left[node]
            inner = left >= 0
            if not inner.any():
                return self.value[node]
            node = np.where(inner, left + (x[rows, self.feature[node]] > self.threshold[node]), node)

    def predict(self, x: np.ndarray) -> np.ndarray:
        parts = [self.leaf_values(x[i:i + SCORING_BLOCK]).sum(axis=1) for i in range(0, len(x), SCORING_BLOCK)]
        return self.base + np.concatenate(parts) if parts else np.zeros(0)

    def importances(self, n_features: int) -> np.ndarray:
        """Share of the squared error that the splits on each feature removed."""
        inner = np.flatnonzero(self.left >= 0)
        weight = self.cover * self.value ** 2
        removed = weight[self.left[inner]] + weight[self.left[inner] + 1] - weight[inner]
        total = np.bincount(self.feature[inner], weights=removed, minlength=n_features)
        return total / total.sum() if total.sum() > 0 else total

    def pieces(self) -> Iterator["TreeEnsemble"]:
        """Small ensembles whose predictions add up to this one's."""
        first, ends = 0, [*self.roots[1:], len(self.left)]
        for i, end in enumerate(ends):
            begin = self.roots[first]
            if end - begin >= PIECE_NODES or i == len(ends) - 1:
                own = {name: getattr(self, name)[begin:end] for name in ("feature", "threshold", "value", "cover")}
                left = self.left[begin:end]
                yield TreeEnsemble(0.0 if first else self.base, self.roots[first:i + 1] - begin,
                                   left=np.where(left >= 0, left - begin, -1), **own)
                first = i + 1


def _best_splits(values, rest, counts, node, starts, totals, min_leaf, allowed):
    """Per node the best gain, its feature and threshold.

    ``values``, ``rest`` (targets less their node's mean) and ``counts`` have one
    line per feature, in order of node and value.  As ``rest`` adds up to 0 in a
    node, a cut after ``k`` of ``m`` rows removes sum(rest[:k])^2 * m / (k * (m - k)).
    """
    left = np.cumsum(counts, axis=1) - (np.cumsum(totals) - totals)[node]
    right = totals[node] - left
    gain = np.cumsum(rest, axis=1) ** 2 * totals[node] / np.maximum(left * right, 1.0)
    gain[np.minimum(left, right) < max(min_leaf, 1)] = 0.0
    gain[:, :-1][values[:, 1:] <= values[:, :-1]] = 0.0
    if not allowed.all():
        gain *= allowed[:, node]
    per_feature = np.maximum.reduceat(gain, starts, axis=1)
    feature = per_feature.argmax(axis=0)
    best = per_feature[feature, np.arange(len(starts))]
    hits = np.flatnonzero(gain[feature[node], np.arange(len(node))] == best[node])
    cut = hits[np.searchsorted(node[hits], np.arange(len(starts)))]
    low, high = values[feature, cut], values[feature, np.minimum(cut + 1, len(node) - 1)]
    middle = low + (high - low) / 2
    return best, feature, np.where(middle < high, middle, low)


def grow_tree(x, order, counts, sums, max_depth, min_leaf, n_candidates, rng) -> list[np.ndarray]:
    """One least-squares tree, level by level: arrays feature, threshold, left, value and cover.

    ``x`` has one line per feature and a column for each distinct row; ``counts``
    and ``sums`` are the number of drawn rows there and the sum of their targets.
    ``order`` lists the distinct rows by each feature's value.  Every split looks
    at ``n_candidates`` features.
    """
    starts, sizes = np.array([0]), np.array([order.shape[1]])
    least_gain = 1e-10 * float(np.sum(sums[order[0]] ** 2 / counts[order[0]]))
    levels, first, depth = [], 0, 0
    while len(starts):
        rows, node = order[0], np.repeat(np.arange(len(starts)), sizes)
        cover = np.add.reduceat(counts[rows], starts)
        value = np.add.reduceat(sums[rows], starts) / cover
        feature, threshold = np.zeros(len(starts), dtype=int), np.zeros(len(starts))
        split = np.zeros(len(starts), dtype=bool)
        if max_depth is None or depth < max_depth:
            allowed = np.ones((len(x), len(starts)), dtype=bool)
            if n_candidates < len(x):
                allowed = rng.random(allowed.shape).argsort(axis=0).argsort(axis=0) < n_candidates
            rest = np.zeros(len(sums))
            rest[rows] = sums[rows] - counts[rows] * value[node]
            gain, feature, threshold = _best_splits(np.take_along_axis(x, order, axis=1), rest[order], counts[order],
                                                    node, starts, cover, min_leaf, allowed)
            split = gain > least_gain
        n_children = 2 * int(split.sum())
        left = np.full(len(starts), -1)
        left[split] = first + len(starts) + np.arange(0, n_children, 2)
        levels.append((feature, threshold, left, value, cover))
        child = np.full(len(sums), -1)
        child[rows] = np.where(split[node], left[node] - first - len(starts) + (x[feature[node], rows] > threshold[node]), -1)
        child_of = child[order]
        if not split.all():
            order = order[child_of >= 0].reshape(len(x), -1)
            child_of = child[order]
        # Small integers are sorted in linear time.
        child_of = child_of.astype(np.uint16 if n_children < 2 ** 16 else np.int64)
        order = np.take_along_axis(order, child_of.argsort(axis=1, kind="stable"), axis=1)
        first, depth = first + len(starts), depth + 1
        sizes = np.bincount(child[order[0]], minlength=n_children)
        starts = np.cumsum(sizes) - sizes
    return [np.concatenate(part) for part in zip(*levels)]


def _candidates(max_features, n_features: int) -> int:
    if max_features in ("sqrt", "log2"):
        return max(1, int(getattr(np, max_features)(n_features)))
    return n_features if max_features is None else max(1, int(float(max_features) * n_features))


def grow_ensemble(x: np.ndarray, n: np.ndarray, total: np.ndarray, family: str, params: dict) -> TreeEnsemble:
    """A random forest or a boosted model on cells: features ``x``, ``n`` rows each and the ``total`` of their targets.

    A forest draws as many rows as there are, with replacement; a drawn row
    brings its cell's mean target.  Boosting takes each row with the chance ``subsample``.
    """
    if family not in ("random_forest", "gradient_boosting"):
        raise ValueError(f"not a tree family: {family}")
    if not n.sum():
        raise ValueError("no training rows")
    rng = np.random.default_rng(int(params.get("seed", 42)))
    distinct, place = np.unique(x, axis=0, return_inverse=True)
    rows = np.bincount(place, weights=n, minlength=len(distinct)).astype(np.int64)
    by_feature = np.ascontiguousarray(distinct.T)
    order = np.argsort(by_feature, axis=1, kind="stable")
    n_trees, share = int(params["n_estimators"]), float(params.get("subsample", 1.0))
    grow = dict(max_depth=params.get("max_depth"), min_leaf=int(params.get("min_samples_leaf", 1)),
                n_candidates=_candidates(params.get("max_features"), x.shape[1]), rng=rng)
    base, trees = float(total.sum() / n.sum()), []
    rest = np.bincount(place, weights=total, minlength=len(distinct)) / rows - base
    for _ in range(n_trees):
        if family == "random_forest":
            drawn, rate = rng.multinomial(rows.sum(), rows / rows.sum()), 1.0 / n_trees
        else:
            drawn, rate = rows if share >= 1 else rng.binomial(rows, share), float(params["learning_rate"])
            drawn = drawn if drawn.any() else rows
        counts = drawn.astype(float)
        drawn_order = order[counts[order] > 0].reshape(len(order), -1)
        feature, threshold, left, value, cover = grow_tree(by_feature, drawn_order, counts, counts * rest, **grow)
        tree = TreeEnsemble(0.0, np.array([0]), feature, threshold, left, rate * value, cover)
        trees.append(tree)
        if family == "gradient_boosting":
            rest = rest - tree.leaf_values(distinct)[:, 0]
    sizes = [len(t.left) for t in trees]
    roots = np.cumsum(sizes) - sizes
    left = np.concatenate([np.where(t.left >= 0, t.left + r, -1) for t, r in zip(trees, roots)])
    joined = {name: np.concatenate([getattr(t, name) for t in trees]) for name in ("feature", "threshold", "value", "cover")}
    return TreeEnsemble(base, roots, left=left, **joined)


def _quantile_parts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with ``_part<i>``, the number of the quantile part that each feature's value lies in (null stays null)."""
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    edges = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(f"e{i}") for i, c in enumerate(features)]).first()

    def part(i: int, c: str) -> Column:
        cuts = F.array(*map(F.lit, sorted(set(edges[i] or []))))
        return F.when(F.col(c).isNotNull(), F.size(F.filter(cuts, lambda e: e < F.col(c).cast("double"))))

    return rows.withColumns({f"_part{i}": part(i, c) for i, c in enumerate(features)})


def training_cells(rows: DataFrame, features: Sequence[str], targets: Sequence[str], marks: Sequence[str],
                   max_cells: int = MAX_CELLS) -> pd.DataFrame:
    """At most ``max_cells`` sums over all rows: of each target its number, sum and sum of squares.

    Rows of a cell agree in ``marks`` (folds, holdouts) and, as far as the bound
    allows, in ``features``.
    """
    features, targets, marks = (list(dict.fromkeys(c)) for c in (features, targets, marks))
    sums = [f(F.col(t).cast("double")).alias(f"{t}:{name}") for t in targets
            for name, f in (("n", F.count), ("sum", F.sum), ("squares", lambda y: F.sum(y * y)))]

    def fitting(cells: DataFrame) -> pd.DataFrame | None:
        found = cells.limit(max_cells + 1).toPandas()
        return found if len(found) <= max_cells else None

    cells, parts = fitting(rows.groupBy(*features, *marks).agg(*sums)), QUANTILES
    if cells is None:
        cut = cut_lineage(_quantile_parts(rows, features))
        means = [F.avg(F.col(c).cast("double")).alias(c) for c in features]
        named = [*features, *marks, *[f"`{t}:{name}`" for t in targets for name in ("n", "sum", "squares")]]
        while cells is None and parts > 1:
            keys = [F.floor(F.col(f"_part{i}") * parts / QUANTILES).alias(f"_key{i}") for i in range(len(features))]
            cells = fitting(cut.groupBy(*keys, *marks).agg(*means, *sums).select(*named))
            parts //= 4
        if cells is None:
            # Halves of as many features as surely fit; the others enter with their means only.
            kinds = cut.select(*marks).distinct().count() if marks else 1
            halves = [(F.col(f"_part{i}") >= QUANTILES // 2).alias(f"_key{i}") for i in range(len(features))]
            keys = halves[:int(np.log2(max(1, max_cells / kinds)))]
            cells = cut.dropna(subset=features).groupBy(*keys, *marks).agg(*means, *sums).select(*named).toPandas()
    return cells.sort_values([*features, *marks], ignore_index=True)


@dataclass
class Cells:
    """What a fit uses of the training cells."""

    x: np.ndarray
    n: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    def where(self, chosen: np.ndarray) -> "Cells":
        return Cells(self.x[chosen], self.n[chosen], self.total[chosen], self.squares[chosen])

    def r_squared(self, predicted: np.ndarray) -> float:
        """1 - SSE/SST over the rows of all cells; without any spread, 1 for a perfect fit and else 0."""
        sse = float((self.squares - 2 * predicted * self.total + self.n * predicted ** 2).sum())
        sst = float(self.squares.sum() - self.total.sum() ** 2 / self.n.sum())
        noise = 1e-12 * float(self.squares.sum())
        return 1 - max(sse, 0.0) / sst if sst > noise else float(sse <= noise)


def _cells_of(cells: pd.DataFrame, fit: TreeFit) -> tuple[Cells, np.ndarray]:
    """The cells with all features and the target of ``fit``, and which of them it leaves out of the training."""
    own = cells.dropna(subset=list(fit.features))
    own = own[own[f"{fit.target}:n"] > 0]
    held = (own[fit.held[0]] == fit.held[1]).to_numpy(bool) if fit.held else np.zeros(len(own), dtype=bool)
    numbers = [own[f"{fit.target}:{name}"].to_numpy(float) for name in ("n", "sum", "squares")]
    return Cells(own[list(fit.features)].to_numpy(float), *numbers), held


def _run_fits(rows: DataFrame, fits: Sequence[TreeFit], result, kind: str, gather) -> object:
    """``gather`` of a table with the values ``result(model, held-out cells)`` of every fit; each fit is a task of its own."""
    cells = training_cells(rows, [c for f in fits for c in f.features], [f.target for f in fits], [f.held[0] for f in fits if f.held])
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((cells, list(fits)))

    def work(batches):
        sums, todo = shared.value
        for batch in batches:
            for i in batch["fit"]:
                own, held = _cells_of(sums, todo[i])
                train = own.where(~held)
                model = grow_ensemble(train.x, train.n, train.total, todo[i].family, todo[i].params)
                for piece, found in enumerate(result(model, own.where(held))):
                    yield pd.DataFrame({"fit": [i], "piece": [piece], "result": [found]})

    ids = spark.range(0, len(fits), 1, len(fits)).withColumnRenamed("id", "fit")
    found = gather(ids.mapInPandas(work, f"fit bigint, piece int, result {kind}"))
    shared.unpersist()
    return found


def _collected(found: DataFrame) -> list:
    return [r["result"] for r in sorted(found.collect(), key=lambda r: r["fit"])]


def fit_trees(rows: DataFrame, fits: Sequence[TreeFit]) -> list[TreeEnsemble]:
    """The fitted models, in the order of ``fits``; for trees of bounded depth, as the driver gets them whole."""
    found = _run_fits(rows, fits, lambda model, held: [pickle.dumps(vars(model))], "binary", _collected)
    return [TreeEnsemble(**pickle.loads(arrays)) for arrays in found]


def grow_table(rows: DataFrame, fits: Sequence[TreeFit]) -> DataFrame:
    """The fitted models as a table of pieces: ``fit`` (place in ``fits``), ``piece`` and ``result``, its arrays."""
    return _run_fits(rows, fits, lambda model, held: (pickle.dumps(vars(p)) for p in model.pieces()), "binary", cut_lineage)


def tuning_scores(rows: DataFrame, fits: Sequence[TreeFit]) -> list[float]:
    """R^2 of every fit over the rows it left out; the models themselves stay in their tasks."""
    return _run_fits(rows, fits, lambda model, held: [held.r_squared(model.predict(held.x))], "double", _collected)


def table_predictions(rows: DataFrame, key: str, fits: Sequence[TreeFit], grown: DataFrame) -> DataFrame:
    """``key``, ``fit`` and ``prediction`` of every row by every model of ``grown`` (null if one of its features is).

    Blocks of rows are brought together with the pieces of a model, which pass one after another.
    """
    names = list(dict.fromkeys(c for f in fits for c in f.features))
    places = [[names.index(c) for c in f.features] for f in fits]
    blocks = -(-rows.count() // JOINED_ROWS) or 1
    asked = rows.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(len(fits) - 1))).alias("fit"),
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("piece"),
        F.col(key), F.array(*[F.col(c).cast("double") for c in names]).alias("x"), F.lit(None).cast("binary").alias("result"))
    pieces = grown.select("fit", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "piece", "result")
    together = asked.unionByName(pieces, allowMissingColumns=True).repartition(
        len(fits) * blocks, "fit", "block").sortWithinPartitions("fit", "block", "piece")

    def score(batches):
        at, keys, features, total = None, [], [], None

        def scored():
            return pd.DataFrame({key: np.concatenate(keys), "fit": at[0], "prediction": total})

        for batch in batches:
            for place, part in batch.groupby(["fit", "block"]):
                if place != at:
                    if total is not None:
                        yield scored()
                    at, keys, features, total = place, [], [], None
                asking = part["piece"] < 0
                if asking.any():
                    keys.append(part.loc[asking, key].to_numpy(np.int64))
                    features.append(np.array(part.loc[asking, "x"].tolist(), dtype=float)[:, places[place[0]]])
                for arrays in part.loc[~asking, "result"] if keys else ():
                    if total is None:
                        x = np.concatenate(features)
                        total = np.where(np.isnan(x).any(axis=1), np.nan, 0.0)
                    total += TreeEnsemble(**pickle.loads(arrays)).predict(x)
        if total is not None:
            yield scored()

    found = together.mapInPandas(score, f"{key} bigint, fit bigint, prediction double")
    return found.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))


def predictions(rows: DataFrame, fits: Sequence[TreeFit], models: Sequence[TreeEnsemble]) -> Column:
    """An array column: every model's prediction for the row (null if one of its features is)."""
    names = list(dict.fromkeys(c for f in fits for c in f.features))
    shared = rows.sparkSession.sparkContext.broadcast([([names.index(c) for c in f.features], m) for f, m in zip(fits, models)])

    @F.pandas_udf("array<double>")
    def predict(features: pd.DataFrame) -> pd.Series:
        x = features.to_numpy(float)
        found = np.column_stack([np.where(np.isnan(x[:, at]).any(axis=1), np.nan, m.predict(x[:, at])) for at, m in shared.value])
        return pd.Series(list(found))

    scored = predict(F.struct(*[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(names)]))
    return F.transform(scored, lambda p: F.when(~F.isnan(p), p))


def r2_sums(scored: DataFrame, target: str, prediction: str = "prediction",
            group: str | Sequence[str] | None = None) -> DataFrame:
    """SSE, SST, n and R^2 = 1 - SSE/SST (1 for a perfect fit of a constant, else 0)."""
    y = F.col(target).cast("double")
    e = y - F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        (F.coalesce(F.var_pop(y), F.lit(0.0)) * F.count(F.lit(1))).alias("sst"),
    ]
    out = scored.groupBy(*([group] if isinstance(group, str) else group)).agg(*aggs) if group else scored.agg(*aggs)
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).when(F.col("sse") <= 1e-12, 1.0).otherwise(0.0)
    return out.withColumn("r2", r2)


def _cases(fits: Sequence[TreeFit]) -> Column:
    """An array with the target of every fit, and whether the row was left out of its training."""
    return F.array(*[F.struct(F.lit(i).cast("bigint").alias("fit"), F.col(f.target).cast("double").alias("y"),
                              (F.col(f.held[0]) == F.lit(f.held[1])).alias("held")) for i, f in enumerate(fits)])


def _split_scores(scored: DataFrame, n_fits: int) -> list[dict]:
    sums = {(r["fit"], r["held"]): r for r in r2_sums(scored.dropna(), "y", group=["fit", "held"]).collect()}
    return [{"train_r2": float(sums[i, False]["r2"]), "test_r2": float(sums[i, True]["r2"]), "n_test": int(sums[i, True]["n"])}
            for i in range(n_fits)]


def score_models(rows: DataFrame, fits: Sequence[TreeFit], models: Sequence[TreeEnsemble]) -> list[dict]:
    """Per model train R^2, test R^2 and test size over all rows, the test rows being those that its fit left out."""
    scored = rows.select(_cases(fits).alias("case"), predictions(rows, fits, models).alias("prediction"))
    scored = scored.select(F.explode(F.arrays_zip("case", "prediction")).alias("_z")).select("_z.case.*", "_z.prediction")
    return _split_scores(scored, len(fits))


def held_out_scores(rows: DataFrame, fits: Sequence[TreeFit]) -> list[dict]:
    """Fit everything in ``fits`` and score it over all rows, like :func:`score_models`."""
    numbered = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    found = table_predictions(numbered, "_row", fits, grow_table(rows, fits))
    cases = numbered.select("_row", F.explode(_cases(fits)).alias("_case")).select("_row", "_case.*")
    return _split_scores(cases.join(found, ["_row", "fit"]), len(fits))
