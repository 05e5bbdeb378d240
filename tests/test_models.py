"""Tests for the ML models on held-out payments and on synthetic data with little or no training signal."""

import math

import numpy as np
import pytest

from tallyhouse.models import amounts, natures, segments
from tallyhouse.queries.catalog import QUERIES, render_sql
from tallyhouse.sources.tables import Table
from tests.made_up import record, make_silver_df
from tests.support import collect_multiset, connect_duckdb


@pytest.fixture(scope="module")
def payments(folders):
    """Return the sample payments with a positive amount, computed by DuckDB."""
    return (
        connect_duckdb(folders["sample"])
        .sql(render_sql("described_payments"))
        .filter("amount_usd > 0")
        .df()
    )


def test_amount_model_beats_per_nature_mean_baseline(spark, folders, payments):
    payments = payments.dropna(subset="payment_id").assign(
        log_amount=lambda pdf: np.log(pdf.amount_usd)
    )
    training, held_out = (
        payments[payments.program_year == year] for year in (2024, 2025)
    )
    mean_by_nature = training.groupby(
        "nature_of_payment", dropna=False
    ).log_amount.mean()
    baseline = held_out.nature_of_payment.map(mean_by_nature).fillna(
        training.log_amount.mean()
    )

    result = QUERIES["expected_amount_model"](spark, folders["sample"]).toPandas()
    assert sorted(result.payment_id) == sorted(held_out.payment_id)
    assert np.allclose(
        result.expected_log_amount + result.residual,
        np.log(result.amount_usd.astype(float)),
    )
    assert np.linalg.norm(result.residual) <= 0.97 * np.linalg.norm(
        held_out.log_amount - baseline
    )
    feature_groups = held_out.merge(result, on="payment_id").groupby(
        list(amounts.FEATURES), dropna=False
    )
    assert feature_groups.expected_log_amount.nunique().max() == 1


def test_nature_classifier_beats_majority_class_baseline(spark, folders, payments):
    general = payments[payments.payment_category == "GENERAL"].dropna(
        subset="payment_id"
    )
    training = general[general.program_year == 2024].dropna(subset="nature_of_payment")

    result = QUERIES["nature_classifier"](spark, folders["sample"]).toPandas()
    assert sorted(result.payment_id) == sorted(general.drop(training.index).payment_id)
    assert result.confidence.between(0, 1).all()
    labelled = result.dropna(subset="reported_nature")
    baseline = (labelled.reported_nature == training.nature_of_payment.mode()[0]).mean()
    assert (
        labelled.reported_nature == labelled.predicted_nature
    ).mean() >= baseline + 0.08


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, folders, payments):
    result = (
        QUERIES["recipient_peer_segments"](spark, folders["sample"])
        .toPandas()
        .set_index("recipient_key")
    )
    recipients = payments[payments.is_known].groupby("recipient_key")
    assert result.payments.to_dict() == recipients.size().to_dict()
    assert (
        result.manufacturers.to_dict()
        == recipients.manufacturer_key.nunique().to_dict()
    )

    log_features = np.log(
        [result.payments, result.total_usd.astype(float), result.manufacturers + 1]
    )
    features = np.column_stack([*log_features, result.high_scrutiny_share])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(
            points, segments.SEGMENTS, replace=False
        )
        for _ in range(50):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(axis=1)
            )
        return compute_squared_distances(centroids).min(axis=1).sum()

    assert set(result.segment) == set(range(segments.SEGMENTS))
    centroid_distances = compute_squared_distances(
        compute_centroids(result.segment.to_numpy())
    )
    assigned_distances = centroid_distances[np.arange(len(points)), result.segment]
    assert (assigned_distances == centroid_distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 1.2 * min(map(compute_kmeans_inertia, range(20)))


def test_models_handle_unseen_categories_and_return_null_without_training_data(
    spark, tmp_path
):
    seen_df = make_silver_df(
        spark, [record(id=str(n), amount="100", form="Cash") for n in range(6)]
    )
    unseen_df = make_silver_df(
        spark,
        [record(id="new", amount="0.01", nature=None, form="Barter", specialty="Toes")],
    )

    def fit_and_predict(train_df, model_dir):
        amounts_df = amounts.with_expected_amounts(
            unseen_df, amounts.fit_amount_model(train_df, f"{model_dir}/amounts")
        )
        natures_df = natures.with_predicted_natures(
            unseen_df, natures.fit_nature_rules(train_df, f"{model_dir}/natures")
        )
        return (
            amounts_df.first().expected_log_amount,
            *natures_df.select("predicted_nature", "confidence").first(),
        )

    assert fit_and_predict(seen_df, tmp_path / "few") == (
        pytest.approx(math.log(100)),
        "Gift",
        pytest.approx(6 / 7),
    )
    assert fit_and_predict(seen_df.where("amount_usd < 0"), tmp_path / "none") == (
        None,
        None,
        None,
    )


@pytest.mark.parametrize("recipients", [0, 1, 7])
def test_identical_recipients_share_one_persisted_segment(spark, tmp_path, recipients):
    payments = make_silver_df(
        spark,
        [record(id=str(n), person=str(n), amount="0.70") for n in range(recipients)],
    )
    segmented_df = segments.segment_recipients(
        segments.build_recipient_features(payments), str(tmp_path / "model")
    )
    sizes = collect_multiset(segmented_df, "segment")
    assert list(sizes.values()) == [recipients][:recipients]
    assert {
        (row.segment,): row.recipients
        for row in Table(spark, str(tmp_path / "model")).read().collect()
    } == sizes


@pytest.mark.parametrize("kinds", [2, 6, 7])
def test_segment_count_matches_distinct_feature_vectors_up_to_k(spark, tmp_path, kinds):
    rows = [
        record(id=str(n), person=str(n), amount=str(10 ** (n % kinds)))
        for n in range(30)
    ]
    segmented_df = segments.segment_recipients(
        segments.build_recipient_features(make_silver_df(spark, rows)), str(tmp_path)
    )
    assert len(collect_multiset(segmented_df, "total_usd", "segment")) == kinds
    assert len(collect_multiset(segmented_df, "segment")) == min(
        kinds, segments.SEGMENTS
    )
