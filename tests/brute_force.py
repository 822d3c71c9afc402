"""Brute-force reference implementations of the models. They run in memory and share no code with the package."""

from datetime import date

import numpy as np
import pandas as pd


def features(
    sorted_pdf: pd.DataFrame, lag_sizes=(1, 7, 14), window_sizes=(7, 14)
) -> np.ndarray:
    y, rows = sorted_pdf.y.to_numpy(float), []
    for i, ds in enumerate(sorted_pdf.ds):
        lags = [y[i - k] if i >= k else 0.0 for k in lag_sizes]
        rolling_means = [y[i - k : i].mean() if i >= k else 0.0 for k in window_sizes]
        rows.append(
            [
                *lags,
                *rolling_means,
                *(float(ds.weekday() == day) for day in range(1, 7)),
            ]
        )
    return np.array(rows)


def build_design_matrix(
    pdf: pd.DataFrame, pooled: bool, *sizes
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the rows sorted by date and file name, along with their feature matrix."""
    sorted_pdf = pdf.sort_values(["ds", "file_name"], ignore_index=True)
    if pooled:
        return sorted_pdf, features(sorted_pdf, *sizes)
    x = np.empty((len(sorted_pdf), features(sorted_pdf[:1], *sizes).shape[-1]))
    for _, file_pdf in sorted_pdf.groupby("file_name"):
        x[file_pdf.index] = features(file_pdf, *sizes)
    return sorted_pdf, x


def coordinate_descent(
    gram: np.ndarray, target: np.ndarray, alpha: float, coef_init=None
) -> np.ndarray:
    w = np.zeros(len(target)) if coef_init is None else coef_init.copy()
    for _ in range(200_000):
        w_prev = w.copy()
        for j in np.flatnonzero(np.diag(gram) > 1e-12):
            residual_corr = target[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = (
                np.sign(residual_corr) * max(abs(residual_corr) - alpha, 0) / gram[j, j]
            )
        if np.abs(w - w_prev).max() <= 1e-13 * np.abs(w).max():
            return w
    raise AssertionError("no convergence")


class Lasso:
    def __init__(self, x: np.ndarray, y: np.ndarray, scale: np.ndarray | None = None):
        # The mean of a constant target can have rounding error, which would leave only floating-point noise to fit.
        self.mean = x.mean(axis=0)
        self.level = y.mean() if np.ptp(y) > 0 else y[0]
        self.scale = (
            np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
            if scale is None
            else scale
        )
        z = (x - self.mean) / self.scale
        self.gram, self.target = z.T @ z / len(y), z.T @ (y - self.level) / len(y)
        self.zeroing_alpha = np.abs(self.target).max()
        self.coef = None

    def fit(self, alpha: float | None = None) -> "Lasso":
        self.alpha = self.zeroing_alpha / 100 if alpha is None else alpha
        self.coef = coordinate_descent(self.gram, self.target, self.alpha, self.coef)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.level + (x - self.mean) / self.scale @ self.coef


def cross_validate(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Lasso]:
    full_model, fold_size = Lasso(x, y), len(y) // 6
    alphas = full_model.zeroing_alpha / 1000 ** (np.arange(100) / 99)
    mse = np.empty((100, 5))
    for fold in range(5):
        end = len(y) - (5 - fold) * fold_size
        model = Lasso(x[:end], y[:end], full_model.scale)
        held_out = slice(end, end + fold_size)
        for i, alpha in enumerate(alphas):
            mse[i, fold] = np.mean(
                (model.fit(alpha).predict(x[held_out]) - y[held_out]) ** 2
            )
    return alphas, mse, full_model.fit(alphas[mse.mean(axis=1).argmin()])


def additive_forecast(
    history: pd.DataFrame, dates, changepoint_prior: float = 0.5
) -> np.ndarray:
    """Forecast with the MAP estimate, fitted to the raw rows by iteratively reweighting the L1 penalty (IRLS)."""
    sorted_pdf = history.sort_values("ds")
    days, forecast_days = (
        np.array([(ds - date(1970, 1, 1)).days for ds in column])
        for column in (sorted_pdf.ds, dates)
    )
    y = sorted_pdf.y.to_numpy(float)
    n = len(sorted_pdf)
    knots = np.array([days[round(j * (n * 4 // 5 - 1) / 25)] for j in range(1, 26)])

    def build_basis(d: np.ndarray) -> np.ndarray:
        span = days[-1] - days[0]
        harmonics = [k / 365.25 for k in range(1, 11)] + [k / 7 for k in range(1, 4)]
        fourier = [
            trig_fn(2 * np.pi * frequency * d)
            for frequency in harmonics
            for trig_fn in (np.sin, np.cos)
        ]
        return np.column_stack(
            [
                d * 0 + 1,
                (d - days[0]) / span,
                np.maximum(d[:, None] - knots, 0) / span,
                *fourier,
            ]
        )

    x = build_basis(days)
    y_scaled = y / np.abs(y).max()
    gram = x.T @ x
    target = x.T @ y_scaled
    variance = y_scaled.var()
    deltas = np.ones(25)
    for _ in range(3000):
        precision = np.concatenate(
            [
                [1 / 25] * 2,
                1 / (changepoint_prior * (np.abs(deltas) + 1e-12)),
                [1 / 100] * 26,
            ]
        )
        coef = np.linalg.solve(gram + variance * np.diag(precision), target)
        sse = y_scaled @ y_scaled - 2 * coef @ target + coef @ gram @ coef
        deltas = coef[2:27]
        variance = (np.sqrt(n * n + 16 * sse) - n) / 8
    return build_basis(forecast_days) @ coef * np.abs(y).max()


def lstm_forward(tensors: dict, window: np.ndarray) -> np.ndarray:
    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    sequence = window[:, None]
    for layer in ("l1", "l2"):
        w, u, b = (tensors[f"{layer}_{suffix}"] for suffix in "wub")
        h = np.zeros(len(u))
        c = np.zeros(len(u))
        outputs = []
        for x_t in sequence:
            i, f, g, o = np.split(x_t @ w + h @ u + b[0], 4)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        sequence = outputs
    return sequence[-1] @ tensors["out_w"] + tensors["out_b"][0]


def transformer_forward(tensors: dict, window: np.ndarray) -> np.ndarray:
    def affine(name, values):
        return values @ tensors[f"{name}_w"] + tensors[f"{name}_b"]

    def layer_norm(name, values):
        normalized = (values - values.mean(axis=1, keepdims=True)) / np.sqrt(
            values.var(axis=1, keepdims=True) + 1e-5
        )
        return normalized * tensors[f"{name}_w"] + tensors[f"{name}_b"]

    x = affine("in", window[:, None])
    for layer in ("l1", "l2"):
        heads = []
        for q, k, v in zip(
            *(np.split(affine(f"{layer}_{name}", x), 4, axis=1) for name in "qkv")
        ):
            scores = q @ k.T / 4
            weights = np.exp(scores - scores.max(axis=1, keepdims=True))
            heads.append(weights / weights.sum(axis=1, keepdims=True) @ v)
        x = layer_norm(f"{layer}_n1", x + affine(f"{layer}_o", np.hstack(heads)))
        x = layer_norm(
            f"{layer}_n2",
            x + affine(f"{layer}_f2", np.maximum(affine(f"{layer}_f1", x), 0)),
        )
    return affine("out", x)[-1]
