"""Unoptimized Python reference implementations used to verify the Spark results."""

import json
import math
import re
from datetime import date, timedelta
from statistics import fmean, stdev

import numpy as np


def features(history: list[float], ds: date) -> dict[str, float]:
    return {
        "lag_1": history[-1],
        "lag_7": history[-7],
        "lag_14": history[-14],
        "roll_mean_7": fmean(history[-7:]),
        "roll_std_7": stdev(history[-7:]),
        "roll_mean_28": fmean(history[-28:]),
        "roll_std_28": stdev(history[-28:]),
        "dayofweek": ds.weekday(),
        "month": ds.month,
        "is_weekend": int(ds.weekday() > 4),
    }


def predict_tree(tree: list[dict], x) -> float:
    node = tree[0]
    while node.get("feature") is not None:
        node = tree[
            node[
                (
                    "left_child"
                    if x[node["feature"]] <= node["threshold"]
                    else "right_child"
                )
            ]
        ]
    return node["leaf_value"]


def predict_member(member: dict, x) -> float:
    if member.get("trees"):
        return fmean(predict_tree(tree, x) for tree in member["trees"])
    return member["intercept"] + float(np.dot(member["coef"], x))


def prediction(bundle: dict, row: dict) -> float:
    x = [row[name] for name in bundle["feature_cols"]]
    return sum(
        member["weight"] * predict_member(member, x) for member in bundle["members"]
    )


def forecast(bundle: dict, history: list, last_ds: date, horizon: int) -> list[float]:
    history = list(history)
    for step in range(1, horizon + 1):
        last_non_null = next(value for value in reversed(history) if value is not None)
        imputed = [last_non_null if value is None else value for value in history]
        history.append(
            prediction(bundle, features(imputed, last_ds + timedelta(days=step)))
        )
    return history[-horizon:]


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> list[float]:
    """Fit ridge regression by augmented least squares and return `[intercept, *coef]`."""
    n_features = x.shape[1]
    design = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(n_features)])
    coef = np.linalg.lstsq(design, np.append(y - y.mean(), np.zeros(n_features)))[0]
    return [y.mean() - x.mean(axis=0) @ coef, *coef]


def compute_ecdf_differences(a, b) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of both samples and the absolute ECDF difference at each."""
    values = np.union1d(a, b)
    ecdfs = [
        np.searchsorted(np.sort(sample), values, "right") / len(sample)
        for sample in (a, b)
    ]
    return values, np.abs(ecdfs[0] - ecdfs[1])


def ks(a, b) -> float:
    return compute_ecdf_differences(a, b)[1].max()


def wasserstein(a, b) -> float:
    values, ecdf_diffs = compute_ecdf_differences(a, b)
    return float(ecdf_diffs[:-1] @ np.diff(values))


def get_request_error(body: str) -> str | None:
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(value) -> float:
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", value
        )
        return (
            float(value) if is_numeric_string or isinstance(value, float) else math.nan
        )

    def is_valid_point(point) -> bool:
        try:
            is_iso_date = date.fromisoformat(point["ds"]).isoformat() == point["ds"]
            return is_iso_date and math.isfinite(parse_number(point["demand"]))
        except (KeyError, TypeError, ValueError):
            return False

    try:
        request = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return "bad_json"
    history = request.get("history")
    if not isinstance(history, list):
        return "no_history"
    if not all(map(is_valid_point, history)):
        return "bad_point"
    if parse_number(request.get("horizon", 1.0)) not in range(1, 91):
        return "bad_horizon"
    if not history:
        return "empty_history"
    return "short_history" if len(history) < 28 else None
