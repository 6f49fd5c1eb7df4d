"""Laws of the fitted models on a small invented panel with a planted signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models.clusters import fit_clusters
from demandgrid.models.linear import fit_least_squares, fit_scheduled_descent_grid
from demandgrid.models.nnr import MIX_CHUNK, _mix, predict_network, train_network
from demandgrid.models.patterns import collect_patterns
from demandgrid.models.svr import KERNELS, _featured, fit_svr, fit_svr_grid, nystroem, pick_landmarks, point_set, validation_r2
from demandgrid.models.tree import TREE_TEMPLATES, fit_tree, leaf_count, tree_nodes
from demandgrid.operators import explain as X
from demandgrid.operators.encode import feature_frame, fit_vocabulary, with_indices
from demandgrid.operators.splits import train_test
from demandgrid.plans.curve_jobs import summarise_curves
from demandgrid.plans.linear_jobs import fit_linear


@pytest.fixture(scope="module")
def panel(spark):
    """Three zones over 15 days; demand depends on zone, weekday and hour, plus noise."""
    rng = np.random.default_rng(4)
    start = dt.datetime(2026, 3, 2)
    rows, k = [], 0
    for h in range(15 * 24):
        ts = start + dt.timedelta(hours=h)
        for z in (14901, 15102, 16307):
            base = (z % 7) + (ts.hour % 6) + (2 if ts.weekday() >= 5 else 0)
            k += 1
            rows.append((k, ts, z, int(max(0, base + rng.integers(-2, 3)))))
    return spark.createDataFrame(rows, "id long, start_datetime timestamp_ntz, zone_id int, num_pickups long")


@pytest.fixture(scope="module")
def linear_setup(panel):
    feats = feature_frame(panel, FT.CALENDAR_TEMPLATES).cache()
    train, test, cut = train_test(feats)
    model, vocab = fit_linear(train, FT.CALENDAR_TEMPLATES)
    return feats, train, test, model, vocab


def test_least_squares_predicts_cell_means(linear_setup):
    _, train, test, model, _ = linear_setup
    means = train.groupBy(FT.ZONE_WEEKDAY_HOUR).agg(F.avg("num_pickups").alias("m"))
    got = model.predict(test).join(means, FT.ZONE_WEEKDAY_HOUR).select("raw_prediction", "m").toPandas()
    assert len(got) > 0
    assert np.allclose(got.raw_prediction, got.m, atol=1e-6)


def test_weights_add_up_to_predictions(spark, linear_setup):
    _, train, _, model, _ = linear_setup
    weights = X.feature_weights(model, spark).toPandas().set_index("token")["weight"]
    rows = model.predict(train).limit(200).toPandas()
    for _, r in rows.iterrows():
        total = weights["(intercept)"] + sum(weights.get(f"{t}={r[t]}", 0.0) for t in FT.CALENDAR_TEMPLATES)
        assert total == pytest.approx(r.raw_prediction, abs=1e-9)


def test_zone_filter_is_exact(spark, linear_setup):
    _, _, _, model, _ = linear_setup
    tokens = [r.token for r in X.feature_weights(model, spark, zone_id=15102).collect()]
    assert tokens and all(t.split("=")[1].split("_")[0] == "15102" for t in tokens)
    assert not X.feature_weights(model, spark, zone_id=1510).collect()


def test_extreme_weights_match_a_sort(spark, linear_setup):
    _, _, _, model, _ = linear_setup
    weights = X.feature_weights(model, spark)
    got = X.extreme_weights(weights, n=5).orderBy("rank").toPandas()
    w = weights.where(F.col("token") != "(intercept)").toPandas()
    low = w.sort_values(["weight", "token"]).head(5)
    high = w.assign(neg=-w.weight).sort_values(["neg", "token"]).head(5)
    want = pd.concat([low, high]).drop_duplicates("token").sort_values(["weight", "token"])
    assert list(got.token) == list(want.token)
    assert list(got["rank"]) == list(range(1, len(want) + 1))


def test_contributions_stack_and_sum(spark, linear_setup):
    _, _, _, model, _ = linear_setup
    weights = X.feature_weights(model, spark)
    grid = X.hour_grid(spark, [14901, 99999], "2026-03-08 00:00:00", 30)
    contrib = X.weight_contributions(grid, weights)
    assert contrib.count() == 2 * 30 * 5
    stacked = X.stacked_contributions(contrib).toPandas()
    for _, g in stacked.groupby(["zone_id", "start_datetime"]):
        g = g.sort_values("stack_order")
        assert list(g.template) == ["Zone", "DayOfWeek", "HourOfDay", "Zone_HourOfDay", "Zone_DayOfWeek_Hour"]
        assert np.allclose(g.cum_positive, np.cumsum(np.maximum(g.contribution, 0)))
        assert np.allclose(g.cum_negative, np.cumsum(np.minimum(g.contribution, 0)))
    unseen = stacked[stacked.zone_id == 99999]
    assert (unseen[unseen.template.str.startswith("Zone")].contribution == 0).all()


def test_scheduled_descent_approaches_least_squares(linear_setup):
    _, train, _, _, vocab = linear_setup
    pat = collect_patterns(with_indices(train, vocab), vocab.size, 5)
    exact = pat.sse(fit_least_squares(pat))
    out = fit_scheduled_descent_grid(pat, 300, [(0.3, 0.05), (0.1, 0.2)], snapshots=(10,))
    assert pat.sse(out[(0.3, 0.05, 300)]) <= pat.sse(out[(0.3, 0.05, 10)])
    assert pat.sse(out[(0.3, 0.05, 300)]) == pytest.approx(exact, rel=1e-3)


def test_tree_laws(spark, linear_setup):
    feats, train, test, _, _ = linear_setup
    fit = fit_tree(train, TREE_TEMPLATES)
    pred = fit.predict(test).toPandas()
    top = train.agg(F.max("num_pickups")).first()[0]
    assert ((pred.raw_prediction >= 0) & (pred.raw_prediction <= top)).all()
    assert (pred.groupby(list(TREE_TEMPLATES)).raw_prediction.nunique() == 1).all()
    nodes = tree_nodes(fit).toPandas()
    root = nodes[nodes.parent_id.isna()]
    assert len(root) == 1 and root.row_count.iloc[0] == train.count()
    assert nodes[nodes.is_leaf].row_count.min() >= 2
    inner = nodes[~nodes.is_leaf].set_index("node_id")
    kids = nodes.groupby("parent_id").row_count.sum()
    assert (inner.row_count == kids.loc[inner.index].values).all()
    relabelled = fit.predict(test.withColumn("num_pickups", F.lit(999))).toPandas()
    assert np.allclose(sorted(relabelled.raw_prediction), sorted(pred.raw_prediction))
    deeper = fit_tree(train, TREE_TEMPLATES, max_depth=10)
    shallow = fit_tree(train, TREE_TEMPLATES, max_depth=3)
    assert leaf_count(deeper) >= leaf_count(shallow)


def test_feature_shares_grow_different_trees(linear_setup):
    _, train, _, _, _ = linear_setup
    fits = [fit_tree(train, TREE_TEMPLATES, max_depth=6, feature_share=share) for share in ("0.7", "0.9", "sqrt")]
    splits = {str(sorted(map(str, tree_nodes(fit).select("node_id", "split_feature", "split_rule").collect()))) for fit in fits}
    assert len(splits) == 3


def test_clusters(linear_setup):
    feats, train, _, _, _ = linear_setup
    fit = fit_clusters(train, FT.CALENDAR_TEMPLATES, k=4)
    out = fit.assign(feats, out="cluster").toPandas()
    assert out.cluster.nunique() <= 4
    assert (out.groupby(list(FT.CALENDAR_TEMPLATES)).cluster.nunique() == 1).all()


def test_cluster_centres_are_the_means_of_their_rows(linear_setup):
    _, train, _, _, _ = linear_setup
    templates = FT.CALENDAR_TEMPLATES
    fit = fit_clusters(train, templates, k=4)
    rows = fit.assign(train, out="cluster").toPandas()
    vocab = {t: i for i, t in enumerate(fit.encoder.vocabulary)}
    onehot = np.zeros((len(rows), len(vocab)))
    for r, row in enumerate(rows.itertuples(index=False)):
        for t in templates:
            onehot[r, vocab[f"{t}={getattr(row, t)}"]] = 1.0
    centres = np.asarray(fit.model.clusterCenters())
    labels = rows.cluster.astype(int).to_numpy()
    # Converged: every centre is the mean of the rows assigned to it, and each
    # row sits at its nearest centre.
    for c in np.unique(labels):
        assert np.allclose(onehot[labels == c].mean(axis=0), centres[c], atol=1e-9)
    dist = ((onehot[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (dist[np.arange(len(labels)), labels] <= dist.min(axis=1) + 1e-9).all()


def test_svr_and_network_ignore_test_labels(spark, linear_setup):
    _, train, test, _, _ = linear_setup
    vocab = fit_vocabulary(train, FT.CALENDAR_TEMPLATES)
    tr, te = with_indices(train, vocab), with_indices(test, vocab)
    for kind in ("linear", "rbf", "poly", "sigmoid"):
        feature_map = nystroem(kind, pick_landmarks(tr, m=40), 1.0 / vocab.size)
        points = point_set(tr)
        model = fit_svr(points, feature_map, c=1e3, epsilon=0.1)
        points.release()
        a = model.predict(te.select("id", "num_pickups", "indices")).orderBy("id").toPandas()
        b = model.predict(te.select("id", F.lit(0).cast("long").alias("num_pickups"), "indices")).orderBy("id").toPandas()
        assert np.isfinite(a.raw_prediction).all() and np.allclose(a.raw_prediction, b.raw_prediction)
    net, errors = train_network(tr, vocab.size, hidden=70, epochs=3, replicas=3)
    assert net.b1.shape == (70,)
    assert len(errors) == 3 and all(np.isfinite(errors))
    p = predict_network(net, te.select("id", "num_pickups", "indices"), vocab.size).toPandas()
    assert len(p) == te.count() and np.isfinite(p.raw_prediction).all()


def _least_objective(x, y, weight, c, epsilon, steps=1000):
    """Long plain solve: each step minimises a quadratic that lies above the objective everywhere."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0 / c)
    penalty[-1] = 0.0
    least = np.inf
    for _ in range(steps):
        r = y - x @ w
        least = min(least, weight @ np.maximum(np.abs(r) - epsilon, 0) + 0.5 * penalty @ w**2)
        above, below = (0.5 / np.maximum(np.abs(r + e), 1e-7) for e in (-epsilon, epsilon))
        right = x.T @ (weight * ((above + below) * y + (below - above) * epsilon))
        w = np.linalg.solve((x * (weight * (above + below))[:, None]).T @ x + np.diag(penalty + 1e-9), right)
    return least


@pytest.mark.parametrize(("kind", "epsilon"), [*((kind, 0.1) for kind in KERNELS), ("rbf", 1.0)])
def test_svr_reaches_the_least_objective_on_any_partitioning(linear_setup, kind, epsilon):
    _, train, test, _, _ = linear_setup
    vocab = fit_vocabulary(train, FT.CALENDAR_TEMPLATES)
    tr, te = with_indices(train, vocab), with_indices(test, vocab)
    feature_map = nystroem(kind, pick_landmarks(tr, m=30), 1.0 / vocab.size)
    one, many, val = point_set(tr), point_set(tr, per_partition=100), point_set(te)
    assert one.frame.rdd.getNumPartitions() == 1 < many.frame.rdd.getNumPartitions()
    settings = [(1e7, epsilon), (1e3, epsilon)]
    fits, spread = fit_svr_grid(one, feature_map, settings), fit_svr_grid(many, feature_map, settings)
    scores = validation_r2(val, feature_map, fits)
    features = lambda pts: np.column_stack([feature_map.transform([list(x) for x in pts["indices"]]), np.ones(len(pts))])
    pts, held = one.frame.toPandas(), val.frame.toPandas()
    x, y, weight = features(pts), pts["y"].to_numpy(), pts["weight"].to_numpy()
    for (c, eps), (w, b), (w2, b2), r2 in zip(settings, fits, spread, scores):
        p = x @ np.append(w, b)
        objective = weight @ np.maximum(np.abs(y - p) - eps, 0) + 0.5 * w @ w / c
        assert objective <= 1.01 * _least_objective(x, y, weight, c, eps)
        assert np.allclose(p, x @ np.append(w2, b2), atol=1e-3)
        mean = np.average(held["y"], weights=held["weight"])
        errors = held["weight"] @ (held["y"] - features(held) @ np.append(w, b)) ** 2
        assert r2 == pytest.approx(1 - errors / (held["weight"] @ (held["y"] - mean) ** 2), abs=1e-9)
    for p_ in (one, many, val):
        p_.release()


def test_svr_computes_the_features_of_a_token_set_once(spark):
    rows = spark.createDataFrame([([i % 2, 2], i % 50) for i in range(300)], "indices array<int>, num_pickups long")
    points, feature_map = point_set(rows), nystroem("rbf", [[0, 2], [1, 2]], 0.5)
    assert points.frame.count() == 50
    featured = _featured(points, feature_map)
    assert sorted(len(r.y) for r in featured.collect()) == [25, 25]
    featured.unpersist()
    points.release()


def test_network_recovers_a_planted_signal(spark):
    """Made-up demand that depends on two tokens; the network must explain most of it on rows it has not seen."""
    rng = np.random.default_rng(17)
    zone, hour = rng.integers(0, 6, 12_000), rng.integers(0, 4, 12_000)
    y = 1.0 + 0.8 * (zone % 3) + 1.5 * (hour == 2) + rng.normal(0, 0.2, len(zone))
    rows = [([int(z), 6 + int(h)], float(v)) for z, h, v in zip(zone, hour, y)]
    frame = lambda part: spark.createDataFrame(part, "indices array<int>, num_pickups double")
    net, errors = train_network(frame(rows[:10_000]), 10, hidden=8)
    p = predict_network(net, frame(rows[10_000:]), 10).toPandas()
    assert errors[-1] < errors[0]
    assert 1 - ((p.num_pickups - p.raw_prediction) ** 2).sum() / ((p.num_pickups - p.num_pickups.mean()) ** 2).sum() > 0.8


def test_network_mixing_is_the_row_weighted_average(spark):
    rng = np.random.default_rng(11)
    length = 2 * MIX_CHUNK + 5
    replicas = [(rng.normal(size=length), float(rows), float(sse)) for rows, sse in ((3, 1.5), (10, 4.0), (1, 0.25))]
    slices = []
    for vec, rows, sse in replicas:
        flat = vec * rows
        for c, i in enumerate(range(0, length, MIX_CHUNK)):
            slices.append((c, rows, sse if i == 0 else 0.0, flat[i : i + MIX_CHUNK].tolist()))
    frame = spark.createDataFrame(slices, "chunk int, rows double, sse double, params array<double>")
    mixed, mse = _mix(frame)
    total = sum(r for _, r, _ in replicas)
    expected = sum(v * r for v, r, _ in replicas) / total
    assert mixed.shape == (length,) and np.allclose(mixed, expected, atol=1e-12)
    assert mse == pytest.approx(sum(e for _, _, e in replicas) / total)


def test_curve_summary_uses_population_sd(spark):
    rows = [("linear", i, 10, 0.5 + 0.1 * i, 0.2) for i in range(5)]
    curves = spark.createDataFrame(rows, "model string, iteration int, train_rows bigint, train_r2 double, test_r2 double")
    s = summarise_curves(curves).first()
    assert s.train_r2_mean == pytest.approx(0.7)
    assert s.train_r2_sd == pytest.approx(np.std([0.5, 0.6, 0.7, 0.8, 0.9]))
    assert s.test_r2_sd == pytest.approx(0.0)
    assert s.train_r2_lower <= s.train_r2_mean <= s.train_r2_upper
