"""Model jobs against closed-form or brute-force fits computed with numpy, and
properties of the splits and trainers that SQL cannot state."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeshore.plans import prices


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pandas()


def _model_bars(base):
    b = _table(base, "price_bars").drop_duplicates()
    b = b.dropna(subset=["open", "high", "low", "close", "volume"])
    return b[b.open > 0]


def test_linear_regression_matches_least_squares(spark, sf_small):
    b = _model_bars(sf_small)
    x = np.column_stack([b.open, b.high, b.low, b.volume.astype(float), np.ones(len(b))])
    coef, *_ = np.linalg.lstsq(x, b.close.to_numpy(), rcond=None)
    rows = {r.term: r for r in prices.price_linear_regression(spark, sf_small).collect()}
    for term, want in zip(["open", "high", "low", "volume", "intercept"], coef):
        assert rows[term].coefficient == pytest.approx(want, rel=1e-5, abs=1e-7)
    resid = b.close.to_numpy() - x @ coef
    assert rows["open"].rmse == pytest.approx(np.sqrt(np.mean(resid**2)), rel=1e-6)
    assert rows["open"].n == len(b)


def _logistic_irls(x, y, iters=50):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ w)))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(hess, grad)
    return w


def test_price_model_training_split_and_save(spark, sf_small):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir(), "model-test")
    out = prices.price_model_training(spark, sf_small, model_path=root).first()
    n = len(_model_bars(sf_small))
    assert out.n_train + out.n_test == n
    assert 0.18 <= out.n_test / n <= 0.22
    again = prices.price_model_training(spark, sf_small, model_path=root).first()
    assert again.n_test == out.n_test and again.rmse == pytest.approx(out.rmse, rel=1e-9)
    assert out.rmse_over_mean_label == pytest.approx(out.rmse / out.mean_label)
    assert out.r2 > 0.9
    assert os.path.isdir(os.path.join(root, "stages"))


def test_tree_regressors_report_test_error(spark, sf_small):
    for fn in (prices.price_tree_regressor, prices.price_forest_regressor):
        r = fn(spark, sf_small).first()
        assert r.n_test > 0 and r.rmse > 0 and r.r2 > 0.5


def _walk_forward(rows):
    """Quarter by quarter, least squares on all earlier rows."""
    data = np.array([[r.open, r.high, r.low, r.volume, r.close] for r in rows], float)
    quarters = np.array([r.bar_date.year * 4 + (r.bar_date.month - 1) // 3 for r in rows])
    for quarter in sorted(set(quarters)):
        train, test = data[quarters < quarter], data[quarters == quarter]
        scaled = np.column_stack([np.ones(len(train)), train[:, :4] / np.maximum(np.abs(train[:, :4]).max(0, initial=1), 1)])
        if len(train) and np.linalg.matrix_rank(scaled, tol=1e-9) == 5:
            x = np.column_stack([np.ones(len(test)), test[:, :4] / np.maximum(np.abs(train[:, :4]).max(0, initial=1), 1)])
            error = x @ np.linalg.lstsq(scaled, train[:, 4], rcond=None)[0] - test[:, 4]
            root = lambda e: float(np.sqrt((e**2).mean()))
            yield len(train), len(test), root(error), root(test[:, 0] - test[:, 4]), root(error) / test[:, 4].mean()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_walk_forward_equals_refitting_each_quarter(spark, request, which):
    base = request.getfixturevalue(which)
    got = [tuple(r)[1:] for r in prices.price_walk_forward_test(spark, base).orderBy("quarter_start").collect()]
    want = list(_walk_forward(prices.model_bars(spark, base).collect()))
    assert len(got) == len(want) > 5
    for g, w in zip(got, want):
        assert g == pytest.approx(w, rel=1e-6)


def test_undetermined_coefficients_give_no_model():
    from lakeshore.operators.ml import solve_least_squares

    def solve(rows):
        x = np.array(rows, float)
        full = np.column_stack([np.ones(len(x)), x])
        return solve_least_squares((full.T @ full)[np.triu_indices(full.shape[1])], x.shape[1] - 1)

    assert solve([(1, 2, 9), (2, 4, 8), (3, 6, 7), (4, 8, 1)]) is None  # one feature doubles the other
    assert solve([(1, 5, 9), (2, 5, 8), (3, 5, 7), (4, 5, 1)]) is None  # a constant feature
    assert solve([(1, 2, 9), (2, 5, 8)]) is None
    assert solve([(1, 2, 9), (2, 5, 17), (4, 4, 19)]) == pytest.approx([3, 2, 2])


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_forecast_uses_each_bars_next_close(spark, request, which):
    base = request.getfixturevalue(which)
    rows = sorted(prices.model_bars(spark, base).collect(), key=lambda r: (r.symbol, r.bar_date))
    features = lambda r: [1, r.open, r.high, r.low, r.close, r.volume / 1e6]
    pairs = [(features(a), b.close) for a, b in zip(rows, rows[1:]) if a.symbol == b.symbol]
    weights = np.linalg.lstsq(np.array([x for x, _ in pairs]), np.array([y for _, y in pairs]), rcond=None)[0]
    latest = {r.symbol: r for r in rows}
    got = prices.price_next_close_forecast(spark, base).collect()
    assert len(got) == len(latest) > 0
    for r in got:
        assert (r.last_date, r.last_close) == (latest[r.symbol].bar_date, latest[r.symbol].close)
        assert r.next_close == pytest.approx(float(weights @ features(latest[r.symbol])), rel=1e-6)
