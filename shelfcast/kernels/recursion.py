"""Batch scoring and recursive multi-step forecasting with model bundles.

Forecast steps run sequentially, but each step is vectorized across all series in the batch.
"""

import numpy as np
import pyarrow as pa

from shelfcast.defaults import FULL_FEATURES, LAGS, MIN_HISTORY, WINDOWS
from shelfcast.kernels.members import MemberBatch
from shelfcast.kernels.ragged import (
    lengths,
    to_list_array,
    to_numpy_filled,
    starts,
    unnest_indices,
)

# Features available at each step: the full feature set, then the weekday in each profile's encoding.
STEP_FEATURES = (*FULL_FEATURES, "full weekday", "mart weekday")

EPOCH_WEEKDAY = 3


def to_padded_matrix(lists: pa.ListArray, dtype: type) -> np.ndarray:
    """Convert lists to a zero-padded matrix with one row per list."""
    counts = lengths(lists)
    matrix = np.zeros((len(lists), counts.max(initial=0)), dtype)
    matrix[unnest_indices(counts)] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def compute_step_features(history: np.ndarray, epoch_day: np.ndarray) -> np.ndarray:
    """Compute `STEP_FEATURES` for the day after each row of demand history.

    `epoch_day` is that day, in days since 1970-01-01.
    """
    weekday = (epoch_day + EPOCH_WEEKDAY) % 7
    columns = {
        "dayofweek": weekday,
        "full weekday": weekday,
        "mart weekday": (weekday + 1) % 7 + 1,
        "month": epoch_day.astype("datetime64[D]").astype("datetime64[M]").astype(int)
        % 12
        + 1,
        "is_weekend": weekday >= 5,
        **{f"lag_{k}": history[:, -k] for k in LAGS},
        **{f"roll_mean_{w}": history[:, -w:].mean(axis=1) for w in WINDOWS},
        **{f"roll_std_{w}": history[:, -w:].std(axis=1, ddof=1) for w in WINDOWS},
    }
    return np.column_stack([columns[name] for name in STEP_FEATURES])


def score_block(
    bundles: pa.RecordBatch, rows: pa.StructArray, bundle: np.ndarray
) -> list[pa.Array]:
    """Return the blended and per-member predictions for each row's `features`.

    Both are null if the bundle has no members or a required feature is missing.
    """
    members = MemberBatch(bundles["members"])
    input_idx = to_padded_matrix(bundles["inputs"], np.intp)
    x = np.take_along_axis(
        to_padded_matrix(rows.field("features"), float), input_idx[bundle], axis=1
    )
    blended, member_preds = members.blend(bundle, x)
    is_input = np.arange(x.shape[1]) < lengths(bundles["inputs"])[bundle, None]
    is_missing = (members.counts[bundle] == 0) | (np.isnan(x) & is_input).any(axis=1)
    member_preds = member_preds[np.repeat(~is_missing, members.counts[bundle])].astype(
        float
    )
    return [
        pa.array(blended, mask=is_missing),
        to_list_array(member_preds, members.counts[bundle] * ~is_missing),
    ]


def forecast_block(
    bundles: pa.RecordBatch, states: pa.StructArray, bundle: np.ndarray
) -> list[pa.Array]:
    """Return the blended and per-member forecasts for each state, or nulls if it has no horizon.

    Missing demand is imputed with the last known value, which from the second step on is the
    previous prediction. Only the blended prediction is fed back into the history.
    """
    members = MemberBatch(bundles["members"])
    input_idx = to_padded_matrix(bundles["inputs"], np.intp)
    horizon = to_numpy_filled(states.field("horizon"), 0) * (members.counts[bundle] > 0)
    n_members = members.counts[bundle] * (horizon > 0)
    blended = np.empty(horizon.sum())
    member_preds = np.empty((horizon * n_members).sum())
    blended_start = starts(horizon)
    member_start = starts(horizon * n_members)

    active = np.flatnonzero(horizon)
    active_states = states.take(active)
    history = to_numpy_filled(active_states.field("recent").flatten()).reshape(
        len(active), MIN_HISTORY
    )
    last_known = to_numpy_filled(active_states.field("last_known"))
    last_day = to_numpy_filled(states.field("last_ds").cast(pa.int32()), 0)
    for step in range(horizon.max(initial=0)):
        in_horizon = horizon[active] > step
        active = active[in_horizon]
        history = history[in_horizon]
        last_known = last_known[in_horizon]
        imputed = np.where(np.isnan(history), last_known[:, None], history)
        features = compute_step_features(imputed, last_day[active] + step + 1)
        x = np.take_along_axis(features, input_idx[bundle[active]], axis=1)
        last_known, predictions = members.blend(bundle[active], x)
        history = np.column_stack([history[:, 1:], last_known])
        blended[blended_start[active] + step] = last_known
        row_idx, position = unnest_indices(n_members[active])
        member_preds[
            member_start[active][row_idx] + position * horizon[active][row_idx] + step
        ] = predictions
    return [
        to_list_array(blended, horizon),
        to_list_array(
            to_list_array(member_preds, np.repeat(horizon, n_members)), n_members
        ),
    ]
