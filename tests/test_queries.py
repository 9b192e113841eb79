"""Every clustered query against NumPy on the same assignment, on clean and on odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shapescope.functions.columns import AXES
from shapescope.plans import reports, shapes

KEYS = ["dataset_id", "cluster_id"]


class Cluster:
    """One cluster measured with NumPy; components follow the library's sign rule."""

    def __init__(self, x: np.ndarray):
        self.x, self.n = x, len(x)
        self.std = x.std(axis=0, ddof=1) if self.n > 1 else None
        cov = np.cov(x.T) if self.n > 1 else np.zeros((6, 6))
        if self.n > 1 and (x == x[0]).all():
            cov[:] = 0  # equal points have no spread; rounding of their mean may say otherwise
        values, vectors = np.linalg.eigh(cov)
        self.values, vectors = values[::-1].copy(), vectors[:, ::-1].copy()
        low = self.values <= 1e-12 * self.values[0]
        self.values[low], vectors[:, low] = 0, 0
        signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(6)])
        self.scores = x @ (vectors * np.where(signs == 0, 1, signs))
        self.extents = np.ptp(self.scores, axis=0)
        total = self.values.sum()
        self.ratios = self.values / total if total > 0 else None
        share = np.cumsum(self.values) / total if total > 0 else np.zeros(6)
        share[-1] = 1.0 if total > 0 else 0.0
        self.dimension = int(np.argmax(share >= 0.99)) + 1 if total > 0 else 0
        # Directions are settled only where no two eigenvalues are close.
        kept = self.values[self.values > 0]
        gaps = kept[1:] / kept[:-1] if len(kept) > 1 else np.zeros(1)
        # A sign is settled only where one loading is the largest.
        lead = np.sort(np.abs(vectors[:, :len(kept)]), axis=0)
        self.settled = bool(total > 0 and self.n > 8 and (gaps < 0.98).all() and kept[-1] > 1e-6 * kept[0]
                            and (lead[-1] - lead[-2] > 1e-3).all())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, sf0001, odd):
    root = sf0001 if request.param == "sf0.001" else odd
    pts = shapes.context(spark, root).assigned().select("point_id", *KEYS, *AXES).toPandas()
    found = {key: Cluster(part[list(AXES)].to_numpy()) for key, part in pts.groupby(KEYS)}
    return root, pts, found


def by_cluster(df, *more: str) -> dict:
    rows = df.collect()
    out = {(r["dataset_id"], r["cluster_id"], *(r[m] for m in more)): r for r in rows}
    assert len(out) == len(rows)
    return out


def near(want, scale: float = 1.0):
    return pytest.approx(want, rel=1e-6, abs=1e-6 * max(1.0, scale))


def test_sizes_centres_and_spread(spark, case):
    root, _, found = case
    sizes = by_cluster(shapes.cluster_size_summary(spark, root))
    fit = by_cluster(shapes.kmeans_fit(spark, root))
    profile = by_cluster(shapes.variance_profile(spark, root))
    centers = by_cluster(shapes.cluster_centers(spark, root), "axis")
    spread = by_cluster(shapes.axis_stddev(spark, root), "axis")
    dims = by_cluster(shapes.intrinsic_dimension(spark, root))
    assert set(sizes) == set(profile) == set(dims) == set(fit) == set(found)
    assert len(centers) == len(spread) == 6 * len(found)
    for key, c in found.items():
        far = np.abs(c.x).max()
        assert sizes[key]["n"] == fit[key]["n"] == profile[key]["n"] == c.n
        assert sizes[key]["center"] == near(c.x.mean(axis=0), far)
        assert [centers[*key, a]["center"] for a in range(1, 7)] == fit[key]["center"]
        got = [spread[*key, a]["stddev"] for a in range(1, 7)]
        assert got == (near(c.std, far) if c.n > 1 else [None] * 6)
        if c.settled:
            assert profile[key]["ratios"] == near(c.ratios)
            assert profile[key]["dimension"] == dims[key]["dimension"] == c.dimension
    listed = [tuple(r)[:2] for r in shapes.list_clusters(spark, root).collect()]
    assert listed == sorted(found)[:20]


def test_labels_and_selection(spark, case):
    root, pts, _ = case
    labels = shapes.label_clusters(spark, root).toPandas()
    assert (labels["cluster_label"] == labels["cluster_id"] + 1).all() and len(labels) == len(pts)
    chosen = shapes.select_cluster(spark, root, 1).toPandas().sort_values("point_id")
    want = pts[pts.cluster_id == 1].sort_values("point_id")
    assert np.array_equal(chosen[list(AXES)].to_numpy(), want[list(AXES)].to_numpy())
    raw = shapes.raw_view_3d(spark, root).toPandas().merge(pts, on="point_id")
    assert len(raw) == len(pts) and (raw.px == raw.x).all() and (raw.pz == raw.z).all()


def test_scores_and_views(spark, case):
    root, pts, found = case
    views = [f(spark, root).toPandas().set_index("point_id") for f in (
        shapes.unpack_scores, shapes.view_1d, shapes.view_2d, shapes.view_3d)]
    assert all(len(v) == len(pts) for v in views) and (views[1]["py"] == 0).all()
    for key, part in pts.groupby(KEYS):
        c = found[key]
        if c.settled:
            scores, one, two, three = (v.loc[part["point_id"]] for v in views)
            far = np.abs(c.x).max()
            real = c.values > 0  # far from the origin, rounding alone can make up another component
            got = scores[[f"pc{j}" for j in range(1, 7)]].to_numpy()
            assert np.allclose(got[:, real], c.scores[:, real], atol=1e-5 * far)
            assert (one["px"] == scores["pc1"]).all() and (two["py"] == scores["pc2"]).all()
            assert (three["pz"] == scores["pc3"]).all()


def test_bounds_and_sizes(spark, case):
    root, _, found = case
    bounds = by_cluster(shapes.component_bounds(spark, root), "component")
    extents = by_cluster(shapes.component_extents(spark, root), "component")
    tables = {f.__name__: by_cluster(f(spark, root)) for f in (
        shapes.shape_measure, shapes.line_length, shapes.cuboid_size, shapes.ellipse_size,
        shapes.sphere_diameter, shapes.mean_side_length, shapes.shape_size_summary)}
    for key, c in found.items():
        e = tables["shape_measure"][key]["extents"]
        assert [extents[*key, j]["extent"] for j in range(1, 7)] == e
        assert e == near([bounds[*key, j]["hi"] - bounds[*key, j]["lo"] for j in range(1, 7)])
        assert tables["line_length"][key]["length"] == e[0]
        assert list(tables["cuboid_size"][key])[2:] == e[:3] and list(tables["ellipse_size"][key])[2:] == e[:2]
        mean = near(np.mean(e))
        assert tables["sphere_diameter"][key]["diameter"] == mean == tables["mean_side_length"][key]["side"]
        named = tables["shape_size_summary"][key]
        r = named["dimension"]
        assert named["size1"] == (0 if r == 0 else e[0] if r <= 3 else mean)
        assert (named["size2"], named["size3"]) == (e[1] if r in (2, 3) else None, e[2] if r == 3 else None)
        if c.settled:
            assert e == near(c.extents, np.abs(c.x).max())
            lam = c.values[:r].mean()
            assert tables["sphere_diameter"][key]["diameter_moment"] == near(2 * np.sqrt((r + 2) * lam))
            assert tables["mean_side_length"][key]["side_moment"] == near(np.sqrt(12 * lam))


def test_hand_set_bounds_change_sizes(spark, case):
    root, _, _ = case
    sizes, bounds = by_cluster(shapes.rectangle_size(spark, root)), by_cluster(shapes.component_bounds(spark, root), "component")
    sets = pd.read_parquet(f"{root}/bound_overrides.parquet").sort_values(["set_at", "override_id"])
    latest = {(r.dataset_id, r.cluster_id, r.component): r for r in sets.itertuples()}
    changed = 0
    for key, r in sizes.items():
        for component, size in ((1, r["length"]), (2, r["breadth"])):
            lo, hi = bounds[*key, component]["lo"], bounds[*key, component]["hi"]
            own = latest.get((*key, component))
            if own is not None:
                lo, hi = (b if pd.isna(a) else a for a, b in ((own.lo, lo), (own.hi, hi)))
                changed += 1
            assert size == near(abs(hi - lo))
    assert changed


def test_rollups_agree_with_names(spark, case):
    root, _, found = case
    named = shapes.classify_shapes(spark, root).toPandas().set_index(KEYS)
    named["n"] = pd.Series({k: c.n for k, c in found.items()})
    named = named.reset_index()
    assert (named[named["dimension"] == 0]["shape"] == "point").all() and (named[named["dimension"] == 1]["shape"] == "line").all()
    assert (named[(named["dimension"] > 1) & (named["n"] < 200)]["shape"] == "unknown").all()
    catalog = reports.shape_catalog(spark, root).toPandas().set_index("shape")
    for shape, part in named.groupby("shape"):
        assert tuple(catalog.loc[shape]) == (len(part), part["n"].sum(), part["dataset_id"].nunique())
    census = {(r[0], r[1]): (r[2], r[3]) for r in reports.dimension_census(spark, root).collect()}
    assert census == {k: (len(p), p["n"].sum()) for k, p in named.groupby(["dataset_id", "dimension"])}
    rate = reports.stray_rate_by_dataset(spark, root).toPandas()
    report = reports.shape_report(spark, root).toPandas()
    assert rate.set_index("dataset_id")["strays"].to_dict() == report.groupby("dataset_id")["strays"].sum().to_dict()
    assert np.allclose(rate["share"], rate["strays"] / rate["n"])


def test_trimmed_reports_account_for_every_point(spark, case):
    root, pts, _ = case
    sizes = pts.groupby("dataset_id").size().to_dict()
    plain, trimmed = by_cluster(reports.shape_report(spark, root)), by_cluster(reports.shape_report_trimmed(spark, root))
    assert set(plain) == set(trimmed)
    for key, r in trimmed.items():
        assert r["n"] + r["strays"] == plain[key]["n"] and r["strays"] == plain[key]["strays"]
        if r["strays"] == 0:
            assert (r["dimension"], r["shape"]) == (plain[key]["dimension"], plain[key]["shape"])
            assert r["mean_extent"] == near(plain[key]["mean_extent"], 1e3)
    found = reports.discover_shapes(spark, root).toPandas()
    assert (found["n"] + found["strays"]).groupby(found["dataset_id"]).sum().to_dict() == sizes
    best = {r["dataset_id"]: r["k"] for r in reports.k_sweep(spark, root).where("is_best").collect()}
    assert all(k == best.get(d, 1) for d, k in zip(found["dataset_id"], found["k"]))


def test_whole_dataset_components(spark, case):
    root, pts, _ = case
    got = reports.global_pca(spark, root).toPandas().set_index("point_id")
    assert len(got) == len(pts)
    for _, part in pts.groupby("dataset_id"):
        c = Cluster(part[list(AXES)].to_numpy())
        if c.settled:
            mine = got.loc[part["point_id"]]
            assert np.allclose(mine[["pc1", "pc2", "pc3"]], c.scores[:, :3], atol=1e-5 * np.abs(c.x).max())
            assert np.allclose(mine["ratio3"], c.ratios[:3].sum())
    cells = reports.global_pca_views(spark, root).toPandas()
    assert cells["n"].sum() == len(pts) and cells[["bin1", "bin2"]].to_numpy().max() <= 49
