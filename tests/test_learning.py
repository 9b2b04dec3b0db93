"""Tests for the ML models: accuracy on held-out data and absence of target leakage."""

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse import defaults
from tallyhouse.learning import (
    categories,
    descriptors,
    forecast,
    late_invoices,
    profiles,
    queries,
)
from tallyhouse.learning.temperature import fit_daily_cycle
from tallyhouse.operators.frames import literal_frame
from tallyhouse.silver.snapshot import Snapshot
from tallyhouse.sql_definitions import load_definition
from tests.support import (
    assert_tables_equal,
    collect_rows,
    run_sql,
    sample_folder,
    to_arrow,
)

parametrize_edge_case_folders = pytest.mark.parametrize("folder", ["awkward", "empty"])

# Maps each query to the SQL definition of its deterministic columns and baseline prediction.
BASELINES = {
    queries.learn_transaction_category: "category_baseline",
    queries.forecast_monthly_spend: "spend_forecast_baseline",
    queries.predict_late_invoices: "late_invoice_baseline",
}


def with_baseline(query, spark, data_dir):
    """Check the query's deterministic columns and return its rows with a ``baseline`` column."""
    reference = run_sql(data_dir, load_definition(BASELINES[query]))
    actual = to_arrow(query(spark, data_dir))
    deterministic_cols = reference.column_names[:-1]
    assert_tables_equal(
        actual.select(deterministic_cols), reference.select(deterministic_cols)
    )
    sort_keys = [(name, "ascending") for name in deterministic_cols]
    baseline = reference.sort_by(sort_keys)["baseline"]
    return actual.sort_by(sort_keys).append_column("baseline", baseline).to_pandas()


def test_category_accuracy_meets_payee_majority_baseline(spark):
    data_dir = sample_folder("sf0.1")
    predictions = with_baseline(queries.learn_transaction_category, spark, data_dir)
    labelled = predictions.dropna(subset="actual_label")
    is_correct = labelled.predicted_label == labelled.actual_label
    assert is_correct.mean() >= (labelled.baseline == labelled.actual_label).mean()
    assert labelled.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.1)


@parametrize_edge_case_folders
def test_every_new_transaction_gets_a_prediction(spark, folders, folder):
    predictions = with_baseline(
        queries.learn_transaction_category, spark, folders[folder]
    )
    assert (
        predictions.predicted_label.notna().all()
        and predictions.confidence.between(0, 1).all()
    )


def test_category_predictions_have_no_label_leakage(spark, folders):
    snapshot = Snapshot.open(spark, folders["sample"])
    start = defaults.CATEGORIES_PREDICTED_FROM
    examples = categories.build_labelled_examples(
        snapshot.live_transactions, snapshot.categories, snapshot.payees
    )
    training_label = when(col("transaction_date") < start, col("label"))
    unmasked_df, masked_df = (
        categories.predict_categories(df, start).drop("actual_label")
        for df in (examples, examples.withColumn("label", training_label))
    )
    assert collect_rows(unmasked_df) == collect_rows(masked_df)

    untrained_df = categories.predict_categories(examples, date(2000, 1, 1))
    assert set(collect_rows(untrained_df, "predicted_label", "confidence")) == {
        (None, 0.0)
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_mae_is_within_tolerance_of_historical_mean_baseline(spark, scale):
    data_dir = sample_folder(scale)
    predictions = with_baseline(queries.forecast_monthly_spend, spark, data_dir)
    mae = (
        predictions[["forecast", "baseline"]]
        .sub(predictions.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast"] <= 1.05 * mae["baseline"]


@parametrize_edge_case_folders
def test_forecasts_are_finite(spark, folders, folder):
    predictions = with_baseline(queries.forecast_monthly_spend, spark, folders[folder])
    assert np.isfinite(predictions.forecast).all()


def test_forecast_ignores_outliers_and_future_data(spark):
    spend = {month: 100 for month in range(1, 9)} | {4: 1_000_000, 9: 777}
    rows = [
        ("steady", date(2026, month, 1), Decimal(n * 1000))
        for month, n in spend.items()
    ]
    rows.append(("young", date(2026, 4, 1), Decimal(5)))
    expenses = literal_frame(
        spark, rows, "budget_id string, month date, spend decimal(38,0)"
    )
    assert collect_rows(forecast.forecast_spend(expenses, date(2026, 9, 1), 1)) == [
        ("steady", date(2026, 9, 1), 8, 777.0, pytest.approx(100.0))
    ]


def area_under_curve(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    concordant_pairs = (
        scores.rank()[is_positive].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


def test_late_invoice_auc_and_brier_score_meet_baseline(spark):
    data_dir = sample_folder("sf0.1")
    predictions = with_baseline(queries.predict_late_invoices, spark, data_dir)
    labels = predictions.was_late
    probs = predictions.late_probability
    assert (
        area_under_curve(probs, labels)
        >= area_under_curve(predictions.baseline, labels) - 0.01
    )
    assert ((probs - labels) ** 2).mean() < (
        (predictions.baseline - labels) ** 2
    ).mean()


@parametrize_edge_case_folders
def test_every_invoice_gets_a_probability(spark, folders, folder):
    predictions = with_baseline(queries.predict_late_invoices, spark, folders[folder])
    assert predictions.late_probability.between(0, 1).all()


def test_late_probabilities_ignore_future_payments(spark, folders):
    snapshot = Snapshot.open(spark, folders["sample"])
    start = defaults.INVOICES_SCORED_FROM
    end = defaults.INVOICES_SCORED_THROUGH
    unmasked_df, masked_df = (
        late_invoices.score_invoices(snapshot.invoices, payments, start, end).drop(
            "was_late"
        )
        for payments in (
            snapshot.payments,
            snapshot.payments.where(col("txn_date") < start),
        )
    )
    assert_tables_equal(unmasked_df, to_arrow(masked_df))


def assert_valid_clusters(segments, shares, num_clusters):
    """Check cluster count, centroid distances and assignments against dense vectors."""
    rows = collect_rows(segments)
    assert [row[0] for row in rows] == sorted(shares)
    names = list({name for profile in shares.values() for name in profile})
    vectors = np.array(
        [[shares[row[0]].get(name, 0.0) for name in names] for row in rows]
    )
    labels = np.array([row[2] for row in rows])
    assert set(labels) == set(range(num_clusters))

    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[1] for row in rows] == pytest.approx(vectors.max(axis=1))
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1) + 1e-7).mean() >= 0.99


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_budgets_are_assigned_to_nearest_centroid(spark, folders, folder):
    spend = defaultdict(Counter)
    expenses = run_sql(folders[folder], load_definition("expenses"))
    for budget, name, amount in collect_rows(
        expenses, "budget_id", "category_group_name", "spend"
    ):
        if amount > 0:
            spend[budget][name] += amount
    shares = {
        budget: {
            name: amount / group_spend.total() for name, amount in group_spend.items()
        }
        for budget, group_spend in spend.items()
    }
    distinct_count = len({frozenset(profile.items()) for profile in shares.values()})
    segments = queries.cluster_budget_profiles(spark, folders[folder])
    assert_valid_clusters(segments, shares, min(distinct_count, 5))


def profile_frame(spark, shares):
    rows = (
        (budget, *entry)
        for budget, profile in shares.items()
        for entry in profile.items()
    )
    return literal_frame(spark, rows, "budget_id string, name string, share double")


def test_hashed_features_include_rare_names(spark):
    shares = {f"b{n}": {"common": 0.75, f"rare {n}": 0.25} for n in range(300)}
    vectors = profiles.build_hashed_features(profile_frame(spark, shares), 64).collect()
    assert len(vectors) == 300 and all(row.features.norm(1) != 0.75 for row in vectors)


def test_hash_collisions_during_seeding_do_not_merge_clusters(spark):
    shares = {f"b{n:02}": {"common": 0.5, f"rare {n % 3}": 0.5} for n in range(12)}
    segments = profiles.cluster_profiles(
        profile_frame(spark, shares), clusters=5, hashed_width=1
    )
    assert_valid_clusters(segments, shares, 3)


@pytest.mark.parametrize("distinct", [1, 4, 5])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, distinct):
    unique_profiles = [
        {"rent": (n + 1) / 8, "food": (7 - n) / 8} for n in range(distinct)
    ]
    shares = {f"b{n:02}": unique_profiles[n % distinct] for n in range(10)}
    assert_valid_clusters(
        profiles.cluster_profiles(profile_frame(spark, shares), 5), shares, distinct
    )


def test_empty_input_returns_no_clusters(spark, folders):
    assert queries.cluster_budget_profiles(spark, folders["empty"]).isEmpty()


def test_fit_daily_cycle_recovers_known_parameters(spark):
    def generate_readings(entity_id, hours, spike=0.0):
        for hour in hours:
            angle = math.tau * hour / 24
            value = (
                20 + 3 * math.sin(angle) - 4 * math.cos(angle) + spike * (hour == 30)
            )
            yield entity_id, datetime(2026, 8, 1, tzinfo=UTC) + timedelta(
                hours=hour
            ), repr(value)

    rows = [
        *generate_readings("sensor.exact_temperature", range(12)),
        *generate_readings("sensor.spiked_temperature", range(240), spike=24.0),
        *generate_readings("sensor.mornings_temperature", [*range(11), *range(24, 35)]),
    ]
    df = literal_frame(spark, rows, "entity_id string, at timestamp, state string")
    exact, spiked = collect_rows(fit_daily_cycle(df))
    assert exact[1:] == pytest.approx((12, 20, 5, 0, 0), abs=1e-9)
    assert (spiked[2], spiked[5]) == pytest.approx((20.1, 1))


def test_descriptor_resolution_has_high_pairwise_precision_and_recall(spark):
    data_dir = sample_folder("sf0.1")
    transactions = run_sql(data_dir, load_definition("live_transactions"))
    true_names = dict(
        collect_rows(transactions, "import_payee_name_original", "import_payee_name")
    )
    true_names.pop(None)
    result_df = queries.resolve_bank_descriptors(spark, data_dir)
    resolved = collect_rows(result_df, "descriptor", "merchant_key")
    assert [descriptor for descriptor, _ in resolved] == sorted(true_names)

    def count_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    true_positives = count_pairs(
        (true_names[descriptor], key) for descriptor, key in resolved
    )
    assert true_positives / count_pairs(key for _, key in resolved) > 0.99
    assert true_positives / count_pairs(true_names.values()) > 0.99


def resolve(spark, examples):
    """Resolve bank descriptors, placing each (descriptor, payee name) pair in its own budget."""
    df = literal_frame(
        spark,
        ((f"b{i}", "p", *example[:2]) for i, example in enumerate(examples)),
        "budget_id string, payee_id string, import_payee_name_original string, payee_name string",
    )
    return to_arrow(descriptors.resolve(df, df.drop("import_payee_name_original")))


def test_learns_prefixes_and_locations_without_merging_similar_merchants(spark):
    # All merchants and bank descriptors here are fictional.
    examples = [
        ("KAUF/ALDER BAKERY #1 OSTHEIM", "Alder Bakery", "Alder Bakery"),
        ("KAUF/BRAMBLE TOYS #22 OSTHEIM", "Bramble Toys", "Bramble Toys"),
        ("KAUF/CONCH #3 OSTHEIM", "Conch", "Conch"),
        ("KAUF/CONCH SHELL DINER 0417", "Conch Shell Diner", "Conch Shell Diner"),
        ("ALDER BAK #9 WESTHEIM", " alder bakery & co", "Alder Bakery"),
        ("KAUF/BRAMBLE TO OSTHEIM", "Birthday", "Bramble Toys"),
        ("KAUF/DUNE SURF #4", None, "Dune Surf"),
        ("DUNE SU", None, "Dune Surf"),
        ("DUNE S #", None, "Dune Surf"),
        ("DUNE TAXIS", None, "Dune Taxis"),
        ("DUNE", None, "Dune"),
    ]
    resolved = resolve(spark, examples)
    assert collect_rows(resolved, "descriptor", "merchant") == sorted(
        (d, m) for d, _, m in examples
    )
    assert Counter(resolved["matched_by"].to_pylist()) == {
        "payees": 5,
        "spelling": 3,
        "none": 3,
    }


def test_long_descriptors_are_matched_without_truncation(spark):
    name = "Long Name " * 20_000
    examples = [
        (f"{name}{suffix} #1", f"{name}{suffix}ern") for suffix in ("North", "South")
    ]
    resolved = resolve(spark, [*examples, (f"{name}Sou", None)])
    merchants = [
        merchant[-8:]
        for _, merchant in collect_rows(resolved, "descriptor", "merchant")
    ]
    assert merchants == ["Northern", "Southern", "Southern"]


@parametrize_edge_case_folders
def test_every_descriptor_is_resolved_once(spark, folders, folder):
    transactions = run_sql(folders[folder], load_definition("live_transactions"))
    expected = Counter(
        transactions["import_payee_name_original"].drop_null().to_pylist()
    )
    resolved = queries.resolve_bank_descriptors(spark, folders[folder]).dropna()
    assert collect_rows(resolved, "descriptor", "transaction_count") == sorted(
        expected.items()
    )
