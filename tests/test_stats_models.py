import math

import numpy as np
import pytest

from realtyflow.operators import models, stats


def _values(spark, rows, schema="ListingKey string, ClosePrice double, LivingArea double, DaysOnMarket double"):
    return spark.createDataFrame(rows, schema)


def test_quantiles_interpolate_and_max_lands_in_last_bin(spark):
    df = _values(spark, [(str(i), v, 5.0, None) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])])
    got = {r["Field"]: r.asDict() for r in stats.distribution_stats(
        df, ["ClosePrice", "LivingArea", "DaysOnMarket"]).collect()}
    c = got["ClosePrice"]
    assert (c["P10"], c["P25"], c["Median"], c["P90"]) == pytest.approx((1.3, 1.75, 2.5, 7.9))
    assert got["DaysOnMarket"]["Min"] is None and got["DaysOnMarket"]["Median"] is None
    hist = stats.histograms(df, ["ClosePrice", "LivingArea", "DaysOnMarket"], bins=50).collect()
    price = {r["bin"]: r["count"] for r in hist if r["Field"] == "ClosePrice"}
    assert len(price) == 50 and price[50] == 1 and price[1] == 1 and sum(price.values()) == 4
    area = {r["bin"]: r["count"] for r in hist if r["Field"] == "LivingArea"}
    assert area[1] == 4 and sum(area.values()) == 4
    assert not [r for r in hist if r["Field"] == "DaysOnMarket"]


def test_box_summary_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = _values(spark, [(str(i), v, None, None) for i, v in enumerate(vals)])
    r = stats.box_summary(df, "ClosePrice").first()
    q1, q3 = np.percentile(vals, [25, 75])
    iqr = q3 - q1
    assert (r["q1"], r["q3"], r["iqr"]) == pytest.approx((q1, q3, iqr))
    assert r["upper_whisker"] == 4.0 and r["lower_whisker"] == 1.0 and r["outliers"] == 1


def test_kernel_density_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(10, 3, 60).round(1)
    df = _values(spark, [(str(i), float(v), 1.0, None) for i, v in enumerate(vals)])
    got = stats.kernel_density(df, ["ClosePrice", "LivingArea"], points=200).collect()
    assert {r["Field"] for r in got} == {"ClosePrice"}
    n, h = len(vals), vals.std(ddof=1) * len(vals) ** -0.2
    grid = np.linspace(vals.min(), vals.max(), 200)
    expected = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    got_sorted = [r["density"] for r in sorted(got, key=lambda r: r["j"])]
    assert got_sorted == pytest.approx(expected.tolist(), rel=1e-9)


def test_sample_is_exact_and_independent_of_partitioning(spark):
    rows = [(f"k{i}", *([float(i % 7 + 1)] * 7)) for i in range(200)]
    schema = "ListingKey string, " + ", ".join(f"{f} double" for f in models.MODEL_FEATURES)
    df = spark.createDataFrame(rows, schema)
    a = {r["ListingKey"] for r in models.fixed_size_sample(df.repartition(7), 50, 42).collect()}
    b = {r["ListingKey"] for r in models.fixed_size_sample(df.coalesce(1), 50, 42).collect()}
    assert a == b and len(a) == 50
    import hashlib
    expected = sorted((hashlib.md5(f"42:{k}".encode()).hexdigest(), k) for k, *_ in rows)[:50]
    assert a == {k for _, k in expected}
    with pytest.raises(models.SampleTooSmall):
        models.fixed_size_sample(df, 201, 42)


def test_model_features_drop_incomplete_and_infinite(spark):
    cols = ["ListingKey", "ClosePrice", "LivingArea", "DaysOnMarket", "rate_30yr_fixed",
            "BedroomsTotal", "BathroomsTotalInteger", "OriginalListPrice"]
    df = spark.createDataFrame([("a", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
                                ("b", float("inf"), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
                                ("c", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                               ", ".join(f"{c} {'string' if c == 'ListingKey' else 'double'}" for c in cols))
    out = models.model_features(df).collect()
    assert [r["ListingKey"] for r in out] == ["a"] and out[0]["BathroomsTotal"] == 1.0


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 3)) * [100, 2, 1e5] + [1500, 3, 8e5]
    y = 5 + x @ [2.0, -3.0, 0.9] + rng.normal(scale=50, size=n)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    fit = models.OlsFit(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(n), x])
    beta, ssr, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.coef == pytest.approx(beta, rel=1e-7)
    sigma2 = ssr[0] / (n - 4)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    assert fit.std_error == pytest.approx(se, rel=1e-6)
    stats_row = fit.fit_statistics()
    r2 = 1 - ssr[0] / ((y - y.mean()) ** 2).sum()
    assert stats_row[3] == pytest.approx(r2, rel=1e-9)
    resid = y - design @ beta
    m2 = (resid ** 2).mean()
    assert stats_row[10] == pytest.approx((resid ** 3).mean() / m2 ** 1.5, rel=1e-6)
    assert stats_row[11] == pytest.approx((resid ** 4).mean() / m2 ** 2, rel=1e-6)


def test_vif_is_infinite_for_a_copied_feature(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(a), float(c)) for a, b, c in rng.normal(size=(100, 3))]
    df = spark.createDataFrame(rows, "LivingArea double, BedroomsTotal double, BathroomsTotal double, "
                                     "OriginalListPrice double")
    got = {f: v for f, v, _ in models.variance_inflation(df)}
    assert math.isinf(got["LivingArea"]) and math.isinf(got["BathroomsTotal"])
    assert got["BedroomsTotal"] < 2


def test_kmeans_recovers_planted_blobs_and_labels(spark):
    rng = np.random.default_rng(5)
    centers = [(200e3, 900, 10), (600e3, 1500, 90), (650e3, 1600, 20), (3e6, 4000, 30)]
    rows = []
    for b, (p, a, d) in enumerate(centers):
        for i in range(40):
            rows.append((f"{b}-{i}", p * (1 + rng.normal() * 0.01), a * (1 + rng.normal() * 0.01),
                         d + rng.normal() * 0.5))
    df = spark.createDataFrame(rows, "ListingKey string, ClosePrice double, LivingArea double, "
                                     "DaysOnMarket double")
    seg = models.kmeans_segments(models.standardize(df), starts=3)
    by_blob = {}
    for r in seg.collect():
        by_blob.setdefault(r["ListingKey"].split("-")[0], set()).add(r["Cluster"])
    assert all(len(v) == 1 for v in by_blob.values()) and len(set.union(*by_blob.values())) == 4
    labels = {r["MeanDaysOnMarket"] > 50: r["MarketSegment"]
              for r in models.label_segments(models.cluster_profile(df, seg)).collect()
              if 400e3 < r["MeanClosePrice"] < 1e6}
    assert labels == {True: models.SLOW_MOVING, False: models.INVESTMENT}


def test_correlations_null_for_constant(spark):
    df = spark.createDataFrame([("g", float(i), 1.0, float(i) * 2) for i in range(5)],
                               "band string, a double, b double, c double")
    got = {(r["var_a"], r["var_b"]): r["correlation"]
           for r in stats.correlations(df, "band", ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("a", "c")] == pytest.approx(1.0)


def test_pair_bin_counts_marginals(spark):
    df = spark.createDataFrame([("g", float(i), float(i % 2)) for i in range(10)],
                               "band string, a double, b double")
    got = stats.pair_bin_counts(df, "band", ["a", "b"], bins=20).collect()
    marg = [r for r in got if r["var_a"] == "a" and r["var_b"] == "a"]
    assert sum(r["count"] for r in marg) == 10 and all(r["bin_a"] == r["bin_b"] for r in marg)
    assert {r["bin_a"] for r in got if r["var_a"] == "b" and r["var_b"] == "b"} == {1, 20}
