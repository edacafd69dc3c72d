"""Whole-table checks of queries over the sf0.01 and sf0.1 tables: parity, counts, sample rules."""

import os

import pytest

from realtyflow.operators.models import SampleTooSmall
from realtyflow.plans import audit, curation, modeling
from realtyflow.plans.curation import curated_ledger
from realtyflow.plans.ledgers import ledger
from realtyflow.schema import LEDGERS
from realtyflow.sources.tables import Workspace


@pytest.fixture(scope="module")
def root_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="module")
def sf001(root_dir):
    return f"{root_dir}/sf0.01"


def test_curated_flags_agree_with_the_audit(spark, sf001):
    assert audit.flag_parity_diff(spark, sf001).count() == 0


def test_curation_statistics_keep_every_row(spark, sf001):
    ws = Workspace(spark, sf001)
    stats = {r["ledger"]: r for r in curation.curation_run_statistics(spark, sf001).collect()}
    for name, spec in LEDGERS.items():
        r = stats[name]
        cur = curated_ledger(ws, spec)
        assert r["rows_in"] == r["rows_out"] == ledger(ws, spec).count() == cur.count()
        assert r["columns_in"] == len(spec.fields)
        assert r["columns_out"] == len(cur.columns)
        assert 0 <= r["rows_without_rate"] <= r["rows_out"]


def test_model_sample_fails_when_fewer_complete_rows_than_n(spark, sf001):
    with pytest.raises(SampleTooSmall):
        modeling.model_input_sample(spark, sf001).count()


def test_model_sample_at_scale_has_exactly_n_distinct_complete_rows(spark, root_dir):
    sample = modeling.model_input_sample(spark, f"{root_dir}/sf0.1")
    rows = sample.collect()
    assert len(rows) == modeling.SAMPLE_SIZE
    assert len({r["ListingKey"] for r in rows}) == modeling.SAMPLE_SIZE
    assert all(v is not None for r in rows for v in r)


def test_regression_and_vif_at_scale_match_numpy_on_the_sample(spark, root_dir):
    import numpy as np
    sf = f"{root_dir}/sf0.1"
    rows = modeling.model_input_sample(spark, sf).collect()
    area = np.array([r["LivingArea"] for r in rows])
    beds = np.array([r["BedroomsTotal"] for r in rows])
    baths = np.array([r["BathroomsTotal"] for r in rows])
    orig = np.array([r["OriginalListPrice"] for r in rows])
    rate = np.array([r["rate_30yr_fixed"] for r in rows])
    y = np.array([r["ClosePrice"] for r in rows])
    x = np.column_stack([np.ones(len(rows)), area, beds, orig, rate, area * beds, orig * rate])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(rows) - x.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    terms = ["const", "LivingArea", "BedroomsTotal", "OriginalListPrice", "rate_30yr_fixed",
             "LivingArea_x_BedroomsTotal", "OriginalListPrice_x_rate_30yr_fixed"]
    got = {r["term"]: r for r in modeling.ols_coefficients(spark, sf).collect()}
    assert set(got) == set(terms)
    for i, t in enumerate(terms):
        assert got[t]["coefficient"] == pytest.approx(beta[i], rel=1e-6, abs=1e-6 * abs(beta).max())
        assert got[t]["std_error"] == pytest.approx(se[i], rel=1e-5)
    features = {"LivingArea": area, "BedroomsTotal": beds, "BathroomsTotal": baths,
                "OriginalListPrice": orig}
    vif = {r[0]: r[1] for r in modeling.variance_inflation(spark, sf).collect()}
    for f, v in features.items():
        others = np.column_stack([np.ones(len(rows))] + [w for g, w in features.items() if g != f])
        fitted = others @ np.linalg.lstsq(others, v, rcond=None)[0]
        r2 = 1 - ((v - fitted) ** 2).sum() / ((v - v.mean()) ** 2).sum()
        assert vif[f] == pytest.approx(1 / (1 - r2), rel=1e-6)


def test_kmeans_at_scale_is_a_fixed_point_and_labels_follow_the_rule(spark, root_dir):
    import numpy as np
    from realtyflow.operators import models
    sf = f"{root_dir}/sf0.1"
    seg = modeling.kmeans_segments(spark, sf).collect()
    zcols = [c for c in seg[0].asDict() if c.endswith("_z")]
    z = np.array([[r[c] for c in zcols] for r in seg])
    cluster = np.array([r["Cluster"] for r in seg])
    assert len(seg) == modeling.SAMPLE_SIZE and set(cluster) == {0, 1, 2, 3}
    # Converged k-means: every row lies at its nearest cluster mean.
    centers = np.array([z[cluster == c].mean(axis=0) for c in range(4)])
    dist = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(seg)), cluster]
    assert np.all(own <= dist.min(axis=1) + 1e-6)
    profile = sorted(modeling.cluster_profile(spark, sf).collect(), key=lambda r: r["Cluster"])
    assert sum(r["Records"] for r in profile) == modeling.SAMPLE_SIZE
    prices = [r["MeanClosePrice"] for r in profile]
    assert prices == sorted(prices)
    labels = {r["Cluster"]: r["MarketSegment"] for r in modeling.market_segment_labels(spark, sf).collect()}
    by_price = sorted(profile, key=lambda r: (r["MeanClosePrice"], r["Cluster"]))
    middle = sorted(by_price[1:3], key=lambda r: (-r["MeanDaysOnMarket"], r["MeanClosePrice"]))
    assert labels[by_price[0]["Cluster"]] == models.ENTRY_LEVEL
    assert labels[by_price[3]["Cluster"]] == models.LUXURY
    assert labels[middle[0]["Cluster"]] == models.SLOW_MOVING
    assert labels[middle[1]["Cluster"]] == models.INVESTMENT


def test_bands_correlations_fit_and_zscores_at_scale_match_numpy(spark, root_dir):
    import numpy as np
    sf = f"{root_dir}/sf0.1"
    rows = modeling.model_input_sample(spark, sf).collect()
    cols = {c: np.array([r[c] for r in rows]) for c in
            ("ClosePrice", "LivingArea", "DaysOnMarket", "rate_30yr_fixed", "BedroomsTotal",
             "OriginalListPrice")}
    cutoff = np.median(cols["rate_30yr_fixed"])
    band = np.where(cols["rate_30yr_fixed"] <= cutoff, "Low rate", "High rate")
    got_band = {r["ListingKey"]: (r["MortgageRateBand"], r["cutoff"])
                for r in modeling.median_rate_band(spark, sf).collect()}
    for r, b in zip(rows, band):
        assert got_band[r["ListingKey"]][0] == b
        assert got_band[r["ListingKey"]][1] == pytest.approx(cutoff)
    variables = ["ClosePrice", "LivingArea", "DaysOnMarket", "rate_30yr_fixed"]
    for r in modeling.pairwise_correlations(spark, sf).collect():
        mask = band == r["MortgageRateBand"]
        a, b = cols[r["var_a"]][mask], cols[r["var_b"]][mask]
        assert r["n"] == mask.sum()
        assert r["var_a"] in variables and r["var_b"] in variables
        if a.std() == 0 or b.std() == 0:
            assert r["correlation"] is None
        else:
            assert r["correlation"] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)
    area, beds = cols["LivingArea"], cols["BedroomsTotal"]
    orig, rate, y = cols["OriginalListPrice"], cols["rate_30yr_fixed"], cols["ClosePrice"]
    x = np.column_stack([np.ones(len(rows)), area, beds, orig, rate, area * beds, orig * rate])
    resid = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    fit = modeling.ols_fit_statistics(spark, sf).collect()[0]
    assert (fit["n"], fit["df_model"], fit["df_resid"]) == (len(rows), 6, len(rows) - 7)
    assert fit["r_squared"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    coef = {r["term"]: r for r in modeling.ols_coefficients(spark, sf).collect()}
    for r in modeling.interaction_significance(spark, sf).collect():
        assert r["Coefficient"] == pytest.approx(coef[r["Interaction"]]["coefficient"])
        assert r["PValue"] == pytest.approx(coef[r["Interaction"]]["p_value"])
        assert r["SignificantAt5Pct"] == (r["PValue"] < 0.05)
    z = {r["ListingKey"]: r for r in modeling.standardized_features(spark, sf).collect()}
    for f in ("ClosePrice", "LivingArea", "DaysOnMarket"):
        want = (cols[f] - cols[f].mean()) / cols[f].std()
        got = np.array([z[r["ListingKey"]][f + "_z"] for r in rows])
        assert np.allclose(got, want, rtol=1e-9, atol=1e-9)
