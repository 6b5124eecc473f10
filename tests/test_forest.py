import numpy as np
import pyarrow as pa
import pytest
from shelfcast.operators.features import full_features
from shelfcast.operators.splits import IS_TRAIN, with_holdout
from shelfcast.plans import training
from shelfcast.plans.common import load_full_features
from tests.builders import collect_sorted_tuples


def iter_nodes(tree, x, sample_indices, node_index=0, depth=0):
    """Yield each node in preorder, with the sampled row indices that reach it and its depth."""
    node = tree[node_index]
    yield node, sample_indices, depth
    if node["feature"] is not None:
        left_mask = x[sample_indices, node["feature"]] <= node["threshold"]
        yield from iter_nodes(
            tree, x, sample_indices[left_mask], node["left_child"], depth + 1
        )
        yield from iter_nodes(
            tree, x, sample_indices[~left_mask], node["right_child"], depth + 1
        )


def compute_split_sse(y, left_mask) -> float:
    return sum(
        ((child_y - child_y.mean()) ** 2).sum()
        for child_y in (y[left_mask], y[~left_mask])
    )


def test_per_series_forests_fit_training_data_and_predict_within_its_range(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    predictions_pdf = training.forest_fit_per_series(spark, data_dir).toPandas()
    counts_df = (
        load_full_features(spark, data_dir)
        .groupBy("series_id")
        .count()
        .where("count >= 2")
    )
    assert predictions_pdf.groupby("series_id").size().to_dict() == dict(
        collect_sorted_tuples(counts_df)
    )
    good_fit_flags = []
    for _, series_pdf in predictions_pdf.groupby("series_id"):
        train_pdf = series_pdf[series_pdf.split == "train"]
        assert series_pdf.prediction.between(
            train_pdf.demand.min(), train_pdf.demand.max()
        ).all()
        if len(train_pdf) >= 100 and train_pdf.demand.nunique() > 1:
            rmse = np.sqrt(((train_pdf.demand - train_pdf.prediction) ** 2).mean())
            good_fit_flags.append(rmse < train_pdf.demand.std() / 2)
    assert np.mean(good_fit_flags) > 0.75


def test_pooled_forest_outperforms_naive_lag_1_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    features_pdf = with_holdout(load_full_features(spark, data_dir)).toPandas()
    train_pdf = features_pdf[features_pdf.split == "train"]
    predictions_pdf = (
        training.forest_fit_pooled(spark, data_dir).toPandas().merge(features_pdf)
    )
    assert (
        len(predictions_pdf)
        == (
            (features_pdf.split == "validation")
            & features_pdf.series_id.isin(train_pdf.series_id)
        ).sum()
    )
    assert predictions_pdf.prediction.between(
        train_pdf.demand.min(), train_pdf.demand.max()
    ).all()
    assert (predictions_pdf.demand - predictions_pdf.prediction).abs().mean() < (
        predictions_pdf.demand - predictions_pdf.lag_1
    ).abs().mean()
