"""Tests for model accuracy against brute-force solutions or held-out data, and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.models import clusters, flags, forecast, reconstruction, sites
from isotherm.models.year_effects import network_series
from isotherm.operators.daily import compute_monthly_totals
from isotherm.plans import models, sql
from isotherm.plans.models import TEST_FROM
from isotherm.sources.tables import load_table, load_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_columns,
    parse_date,
    make_df,
    make_observation,
    rmse,
    collect_rows,
    run_sql,
)

DETERMINISTIC_COLUMNS_SQL = {
    "climate_clusters": f"""
        WITH {sql.DAILY_MAXIMA}
        SELECT station_id, list(mean ORDER BY month) AS profile
        FROM (SELECT station_id, month(obs_date) AS month, avg(tmax) AS mean
              FROM maxima GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 12""",
    "next_day_tmax_forecast": f"""
        WITH {sql.DAILY_MAXIMA}
        SELECT station_id, today.obs_date, before.tmax AS previous, today.tmax AS actual
        FROM maxima today JOIN maxima before USING (station_id)
        WHERE before.obs_date = today.obs_date - 1 AND today.obs_date >= '1991-01-01'""",
    "quality_flag_classifier": f"""
        WITH {sql.READINGS}
        SELECT station_id, obs_date, element, value, count(q_flag) > 0 AS flagged
        FROM readings WHERE value <> -9999 AND obs_date >= '1991-01-01' GROUP BY ALL""",
    "site_temperature_model": f"""
        WITH {sql.DAILY_MAXIMA}, {sql.LOCATED}
        FROM (SELECT station_id, unnest(range(1, 13))::INT AS month FROM located) NATURAL LEFT JOIN
             (SELECT station_id, month(obs_date) AS month, avg(tmax) AS observed
              FROM maxima GROUP BY ALL)""",
    "homogenized_series": f"""
        WITH {sql.DAILY}
        SELECT station_id, element, year(obs_date)::INT AS year, count(*) AS n_days,
               avg(value) AS raw_mean
        FROM daily GROUP BY ALL""",
    "network_year_effects": f"""
        WITH {sql.SCREENED_YEARS}
        SELECT element, year, count(*) AS n_stations, avg(mean) AS plain_mean
        FROM yearly GROUP BY ALL""",
}


@pytest.mark.parametrize("name", DETERMINISTIC_COLUMNS_SQL)
def test_deterministic_columns_match_sql_and_estimates_are_finite(
    spark, awkward_tables, name
):
    result_df = getattr(models, name)(spark, awkward_tables)
    deterministic_cols = run_sql(
        DETERMINISTIC_COLUMNS_SQL[name], awkward_tables
    ).column_names
    assert_matches_sql(
        result_df.select(deterministic_cols),
        DETERMINISTIC_COLUMNS_SQL[name],
        awkward_tables,
    )
    estimates = collect_columns(result_df.drop("shift", *deterministic_cols), "*")
    assert all(len(column) and np.isfinite(column).all() for column in estimates)


def test_year_effects_match_least_squares_solution(spark):
    rng = np.random.default_rng(0)
    groups = {
        "early": range(1880, 1886),
        "late": range(1980, 1984),
        "lone": range(1950, 1951),
    }
    rows, expected = [], {}
    for group, years in groups.items():
        is_observed = rng.random((8, len(years))) < 0.5
        is_observed[0], is_observed[:, 0] = True, True
        station_indices, year_indices = np.nonzero(is_observed)
        values = rng.integers(-300, 300, len(year_indices))
        rows += [
            make_observation(
                f"{group}{station_idx}", None, "TMAX", int(value), year=years[year_idx]
            )
            for station_idx, year_idx, value in zip(
                station_indices, year_indices, values
            )
        ]
        design_matrix = np.hstack(
            [np.eye(8)[station_indices], np.eye(len(years))[year_indices]]
        )
        solution = np.linalg.lstsq(design_matrix, values)[0]
        expected |= dict(zip(years, solution[8:] + solution[:8].mean()))
    adjusted_means = collect_rows(
        network_series(make_df(spark, "observations", rows)), "year", "adjusted_mean"
    )
    assert dict(adjusted_means) == pytest.approx(expected)


def test_year_effects_are_recovered_from_chain_of_overlapping_stations(spark):
    rows = [
        make_observation(
            f"S{n}",
            None,
            "TMIN",
            100 * (n - 10) + (n + year_offset),
            year=1900 + n + year_offset,
        )
        for n in range(21)
        for year_offset in (0, 1)
    ]
    adjusted_means = collect_rows(
        network_series(make_df(spark, "observations", rows)), "year", "adjusted_mean"
    )
    assert dict(adjusted_means) == pytest.approx(
        {1900 + n: n for n in range(22)}, abs=1e-8
    )


def test_clusters_beat_quantile_baseline_and_do_not_depend_on_partitioning(
    spark, medium_tables
):
    result_df = models.climate_clusters(spark, medium_tables)
    profiles, labels, centroids = collect_columns(
        result_df, "profile", "cluster", "centre"
    )
    unique_centroids = np.unique(centroids, axis=0)
    assert set(labels) <= set(range(5)) and len(unique_centroids) == len(set(labels))
    squared_distances = ((profiles - centroids) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((profiles[:, None] - unique_centroids) ** 2).sum(axis=2).min(axis=1)
    )
    quantile_bands = np.array_split(profiles[np.argsort(profiles.mean(axis=1))], 5)
    assert squared_distances.sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in quantile_bands
    )
    repartitioned_df = load_table(spark, medium_tables, "observations").repartition(3)
    assert_same_rows(
        collect_rows(clusters.climate_clusters(repartitioned_df)),
        collect_rows(result_df),
    )


def test_forecast_beats_persistence_baseline(spark, medium_tables):
    result_df = models.next_day_tmax_forecast(spark, medium_tables)
    previous, actual, predicted = collect_columns(
        result_df, "previous", "actual", "predicted"
    )
    assert len(actual) >= 1000 and rmse(predicted, actual) <= 0.98 * rmse(
        previous, actual
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, small_tables):
    observations_df = load_table(spark, small_tables, "observations")
    cutoff_date = parse_date("1991-06-15")
    perturbed_value = F.col("value") + F.when(
        F.col("obs_date") >= cutoff_date, 77
    ).otherwise(0)
    perturbed_df = observations_df.withColumn(
        "value", F.when(F.col("value") != -9999, perturbed_value)
    )
    expected_df, actual_df = (
        forecast.forecast_maxima(df, TEST_FROM)
        .filter(F.col("obs_date") <= cutoff_date)
        .drop("actual")
        for df in (observations_df, perturbed_df)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_models_fall_back_without_training_data(spark):
    rows = [
        make_observation("A", parse_date("1991-03-01", n), "TMAX", 10 * n)
        for n in range(3)
    ]
    observations_df = make_df(spark, "observations", rows)
    assert collect_rows(
        forecast.forecast_maxima(observations_df, TEST_FROM), "predicted"
    ) == [(0,), (10,)]
    assert (
        collect_rows(flags.score_readings(observations_df, TEST_FROM), "score")
        == [(0.5,)] * 3
    )


def test_flag_classifier_meets_auc_threshold_without_label_leakage(
    spark, medium_tables
):
    result_df = models.quality_flag_classifier(spark, medium_tables)
    flagged, score = collect_columns(result_df, "flagged", "score")
    assert flagged.sum() >= 50 and 0 <= score.min() and score.max() <= 1
    assert (np.sign(score[flagged][:, None] - score[~flagged]).mean() + 1) / 2 >= 0.85
    training_flag = F.when(F.col("obs_date") < TEST_FROM, F.col("q_flag"))
    masked_df = load_table(spark, medium_tables, "observations").withColumn(
        "q_flag", training_flag
    )
    masked_scores_df = flags.score_readings(masked_df, TEST_FROM)
    assert_same_rows(
        collect_rows(masked_scores_df.drop("flagged")),
        collect_rows(result_df.drop("flagged")),
    )


def test_site_predictions_halve_rmse_of_monthly_mean_baseline(spark, medium_tables):
    result_df = models.site_temperature_model(spark, medium_tables).dropna()
    month, observed, predicted = collect_columns(
        result_df, "month", "observed", "predicted"
    )
    monthly_mean = (np.bincount(month - 1, observed) / np.bincount(month - 1))[
        month - 1
    ]
    assert rmse(predicted, observed) <= rmse(monthly_mean, observed) / 2


def test_site_prediction_excludes_target_station_readings(spark, awkward_tables):
    observations_df, stations_df = load_tables(
        spark, awkward_tables, "observations", "stations"
    )
    is_target = F.col("station_id") == "BB-east"
    with_target_df, without_target_df = (
        sites.predict_site_temperatures(df, stations_df)
        .filter(is_target)
        .select("month", "predicted")
        for df in (observations_df, observations_df.filter(~is_target))
    )
    assert_same_rows(collect_rows(with_target_df), collect_rows(without_target_df))


def test_holdout_imputation_beats_normals_with_calibrated_uncertainty(
    spark, medium_tables
):
    observations_df, stations_df = load_tables(
        spark, medium_tables, "observations", "stations"
    )
    is_holdout = (
        F.pmod(F.xxhash64("station_id", F.trunc("obs_date", "quarter")), F.lit(8)) == 0
    )
    train_df = observations_df.filter(~is_holdout)
    month_keys = ["station_id", "element", "year", "month"]
    mean = F.sum("total") / F.sum("n_days")
    holdout_months_df = compute_monthly_totals(
        observations_df.filter(is_holdout)
    ).filter(F.col("n_days") >= 25)
    calendar_month_keys = ["station_id", "element", "month"]
    normals_df = (
        compute_monthly_totals(train_df)
        .groupBy(calendar_month_keys)
        .agg(mean.alias("normal"))
    )
    comparison_df = (
        reconstruction.reconstruct_months(train_df, stations_df)
        .join(
            holdout_months_df.groupBy(month_keys).agg(mean.alias("truth")), month_keys
        )
        .join(normals_df, calendar_month_keys)
        .select("month_mean", "uncertainty", "normal", "truth")
    )
    imputed, sigma, normal, actual = collect_columns(comparison_df, "*")
    assert len(actual) >= 100 and rmse(imputed, actual) <= 0.85 * rmse(normal, actual)
    assert 0.55 <= np.mean(abs(imputed - actual) <= sigma) <= 0.85
    assert np.mean(abs(imputed - actual) <= 2 * sigma) >= 0.9


def test_reconstruction_preserves_observed_values_and_fills_all_gaps(
    spark, awkward_tables
):
    result_df = models.reconstructed_monthly_series(spark, awkward_tables)
    query = f"""
        WITH {sql.DAILY},
        months AS (
            SELECT station_id, element, date_trunc('month', obs_date) AS start, count(*) AS n_days,
                   avg(value) AS month_mean FROM daily GROUP BY ALL
        )
        SELECT station_id, element, year(start)::INT AS year, month(start)::INT AS month,
               coalesce(n_days, 0) AS n_days, month_mean, month_mean IS NULL AS filled
        FROM (SELECT station_id, element, min(start) AS lo, max(start) AS hi
              FROM months GROUP BY ALL)
        JOIN (SELECT DISTINCT element, start FROM months) USING (element)
        LEFT JOIN months USING (station_id, element, start) WHERE start BETWEEN lo AND hi"""
    observed_df = result_df.withColumn(
        "month_mean", F.when(~F.col("filled"), F.col("month_mean"))
    )
    assert_matches_sql(observed_df.drop("uncertainty"), query, awkward_tables)
    imputed, sigma = collect_columns(
        result_df.filter("filled"), "month_mean", "uncertainty"
    )
    assert np.isfinite(imputed).all() and np.isfinite(sigma).all() and (sigma > 0).all()
