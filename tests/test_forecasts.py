"""Tests for the default forecaster on synthetic signals, and for forecast invariants on any input."""

from datetime import date

import numpy as np
import pytest

from tallycast import schemas
from tallycast.forecasting import additive, evaluation, fitting, hierarchy, simulation
from tallycast.operators import series
from tallycast.plans import models, stages
from tallycast.queries import forecasts, gold_sql, inputs, runs_sql
from tallycast.queries.streams_sql import STREAMED_SILVER
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    group_by_series,
    collect_series_arrays,
    month_number,
    load_revenue_series,
    run_sql,
)
from tests.samples import create_df, month, seasonal_trend, create_series_df


def piecewise_linear_trend(month_offset: int) -> float:
    return 1000 + 10 * month_offset + 10 * max(month_offset - 36, 0)


@pytest.fixture(scope="module")
def signals(spark):
    return create_series_df(
        spark,
        two_years={n: seasonal_trend(n) for n in range(24)},
        gaps={n: seasonal_trend(n) for n in range(40) if n % 5 != 2},
        quarterly={n: seasonal_trend(n) for n in range(0, 75, 3)},
        spike={n: seasonal_trend(n) * (2 if n == 25 else 1) for n in range(48)},
        bent={n: piecewise_linear_trend(n) for n in range(72)},
        constant=dict.fromkeys(range(30), 100.005),
        single={7: -12.5},
        huge={n: seasonal_trend(n) * 1e200 for n in range(24)},
    )


@pytest.fixture(scope="module")
def known(signals):
    return group_by_series(additive.forecast(signals, horizon=12))


def get_month_offset(row) -> int:
    return month_number(row.date) - month_number(month(0))


@pytest.mark.parametrize(
    ("name", "scale"),
    [("two_years", 1), ("gaps", 1), ("quarterly", 1), ("spike", 1), ("huge", 1e200)],
)
def test_forecast_extrapolates_linear_trend_and_seasonality(known, name, scale):
    future = [row for row in known[name] if row.is_future]
    assert len(future) == 12
    expected = [scale * seasonal_trend(get_month_offset(row)) for row in future]
    assert [row.forecasted_revenue for row in future] == pytest.approx(
        expected, rel=1e-5
    )


def test_forecast_follows_slope_after_changepoint(known):
    assert [row.forecasted_revenue for row in known["bent"]] == pytest.approx(
        [piecewise_linear_trend(n) for n in range(84)]
    )


def test_constant_and_single_month_series_have_flat_forecasts(known):
    assert {row[-3:] for row in known["constant"]} == {(100.01, 100.01, 100.01)}
    assert [row[-3:] for row in known["single"]] == [(-12.5, None, None)] * 13


def test_short_series_trend_is_stable_across_history_lengths(spark):
    noisy_trend = (
        1000 + 100 * np.arange(30) + np.random.default_rng(0).normal(0, 40, 30)
    )
    histories = {
        f"first {count}": dict(enumerate(noisy_trend[:count])) for count in range(2, 31)
    }
    forecast_df = additive.forecast(
        create_series_df(spark, rising={0: 100, 1: 200, 2: 300}, **histories), horizon=2
    )
    future = {
        name: [row.forecasted_revenue for row in rows[-2:]]
        for name, rows in group_by_series(forecast_df).items()
    }
    assert future["rising"][0] > 300 and all(
        first < second for first, second in future.values()
    )
    for count in range(2, 31):
        assert future[f"first {count}"][0] == pytest.approx(
            1000 + 100 * count, rel=0.03 if count > 9 else 0.2
        )


def test_changepoint_count_and_recency_have_no_fixed_limit():
    months = np.arange(400)
    zigzag = 50.0 * np.abs(months % 20 - 10) * (months < 330)
    late_ramp = 10.0 * np.maximum(months - 394, 0)
    fitted = fitting.solve_additive(
        np.tile(months, (2, 1)), np.array([0.05 * months**2 + zigzag / 50, late_ramp])
    )
    assert fitted["knots"][0].count() > 25
    assert (fitted["knots"][1].compressed().tolist(), fitted["slope"][1]) == (
        [-5],
        pytest.approx(10),
    )


def test_decomposition_recovers_trend_and_seasonality(signals):
    for row in group_by_series(additive.decompose_forecast(signals))["gaps"]:
        trend = 10_000 + 50 * get_month_offset(row)
        assert row.trend_revenue == pytest.approx(trend)
        assert row.seasonal_revenue == pytest.approx(
            seasonal_trend(get_month_offset(row)) - trend
        )


def test_only_revenue_spike_is_flagged_as_anomaly(signals):
    anomalies = (
        evaluation.detect_anomalies(signals.where("product != 'huge'"))
        .where("is_anomaly")
        .collect()
    )
    assert [(row.product, row.date) for row in anomalies] == [("spike", month(25))]


def assert_forecast_invariants(forecast, histories):
    """Assert that each series covers its history plus six months, has valid bounds and fits no worse than a line."""
    assert forecast.keys() == histories.keys()
    for key, (months, values) in histories.items():
        rows = forecast[key]
        assert [month_number(row.date) for row in rows] == [
            *months,
            *range(months[-1] + 1, months[-1] + 7),
        ]
        estimates = np.array([row.forecasted_revenue for row in rows])
        assert np.isfinite(estimates).all() and np.allclose(
            estimates, estimates.round(2), rtol=0, atol=1e-6
        )
        if len(months) >= 4:
            assert all(
                -np.inf
                < row.lower_bound
                <= row.forecasted_revenue
                <= row.upper_bound
                < np.inf
                for row in rows
            )
        if len(months) >= 24:
            sse = (
                np.maximum(np.abs(estimates[: len(months)] - values) - 0.005, 0) ** 2
            ).sum()
            assert sse <= 1.05 * brute_force.linear_fit_sse(months, values) + 1e-9


@pytest.mark.parametrize(
    "query", [forecasts.many_series_forecast, forecasts.simulated_trend_intervals]
)
def test_portfolio_forecasts_satisfy_invariants(spark, data, query):
    assert_forecast_invariants(
        group_by_series(query(spark, data)), load_revenue_series(data)
    )


def test_single_product_forecast_requires_exact_name_and_matches_full_forecast(
    spark, sample_data
):
    single_df = forecasts.single_product_forecast(spark, sample_data)
    expected_df = forecasts.product_forecast(spark, sample_data).where(
        "product = 'QUOBRANETH'"
    )
    assert_same_rows(single_df.select(expected_df.columns), expected_df)
    assert (
        single_df.where("is_future").count()
        == single_df.where("actual_revenue IS NULL").count()
        == 6
    )
    lake = inputs.build_gold_lake(spark, sample_data)
    assert all(
        stages.forecast_product(lake, name).isEmpty()
        for name in ("quobraneth", " QUOBRANETH")
    )


def test_regional_forecast_satisfies_invariants(spark, data):
    regional_df = series.from_sales(
        inputs.get_year_end_sales(spark, data, "region"), ["product", "region"]
    )
    forecast = group_by_series(forecasts.product_region_forecast(spark, data), "region")
    assert_forecast_invariants(forecast, collect_series_arrays(regional_df, "region"))


def load_mart_series(spark, mart_sql, keys, data):
    sql = f"""SELECT {keys}, make_date(sale_year, sale_month, 1) AS ds, sum(round(total_revenue * 100)) / 100 AS y
              FROM ({mart_sql}) GROUP BY ALL"""
    return spark.createDataFrame(run_sql(sql, data))


def test_team_forecast_satisfies_invariants(spark, data):
    teams_df = load_mart_series(
        spark,
        gold_sql.TEAM_MART,
        "sales_team AS product, coalesce(category, '') AS category",
        data,
    )
    forecast_df = forecasts.team_forecast(spark, data).withColumnRenamed(
        "sales_team", "product"
    )
    assert_forecast_invariants(
        group_by_series(forecast_df, "category"),
        collect_series_arrays(teams_df, "category"),
    )


def test_revisions_compare_forecasts_between_runs(spark, data):
    def collect_future_forecasts(mart_sql):
        future_df = additive.forecast(
            load_mart_series(spark, mart_sql, "product", data)
        ).where("is_future")
        return {(row.product, row.date): row[-3:] for row in future_df.collect()}

    previous = collect_future_forecasts(gold_sql.PRODUCT_MART)
    current = collect_future_forecasts(runs_sql.PRODUCT_MEASURES_AFTER_JANUARY)
    rows = forecasts.forecast_revisions(spark, data).collect()
    assert sorted(row[:2] for row in rows) == sorted(previous.keys() & current.keys())
    for row in rows:
        (estimate, lower, upper), revised = previous[row[:2]], current[row[:2]][0]
        outside_bounds = None if lower is None else not lower <= revised <= upper
        assert row[2:] == (
            estimate,
            lower,
            upper,
            revised,
            round(revised - estimate, 2),
            outside_bounds,
        )


def test_both_models_are_scored_on_the_same_months(spark, data):
    comparison_df = forecasts.forecast_model_comparison(spark, data)
    additive_df = comparison_df.where("model = 'additive'").drop("model")
    assert_same_rows(
        additive_df, forecasts.forecast_holdout_accuracy(spark, data), tolerance=1e-6
    )

    expected = {}
    for product, (months, values) in load_revenue_series(data).items():
        if (n_train := (months <= months[-1] - 6).sum()) >= 24:
            predictions = brute_force.linear_forecast(
                months[:n_train], values[:n_train], months[-1] - months[n_train - 1]
            )
            errors = [
                abs(predictions[month][0] - value)
                for month, value in zip(months[n_train:], values[n_train:])
            ]
            naive_mae = np.abs(values[n_train:] - values[n_train - 1]).mean()
            expected[product] = pytest.approx(
                (len(errors), np.mean(errors), naive_mae), abs=0.0101
            )
    linear_rows = comparison_df.where("model = 'linear' AND NOT is_overall").collect()
    assert {
        row.product: (row.trials, row.model_mae, row.last_value_mae)
        for row in linear_rows
    } == expected


def test_tail_saved_models_and_components_match_export(spark, data):
    export = group_by_series(forecasts.many_series_forecast(spark, data))
    tails = group_by_series(forecasts.forecast_tail(spark, data))
    scored = group_by_series(forecasts.saved_model_scoring(spark, data))
    decompositions = group_by_series(forecasts.forecast_components(spark, data))
    fits = group_by_series(forecasts.forecast_fit(spark, data))
    assert (
        export.keys()
        == tails.keys()
        == scored.keys()
        == decompositions.keys()
        == fits.keys()
    )

    def get_forecast_values(rows):
        return [
            (row.date, row.forecasted_revenue, row.lower_bound, row.upper_bound)
            for row in rows
        ]

    for product, rows in export.items():
        assert get_forecast_values(tails[product]) == get_forecast_values(rows[-8:])
        assert get_forecast_values(scored[product][:6]) == get_forecast_values(
            rows[-6:]
        )
        assert [row.horizon for row in scored[product]] == list(range(1, 13))

        components, (fit,) = decompositions[product], fits[product]
        sums = [row.trend_revenue + row.seasonal_revenue for row in components]
        assert sums == pytest.approx(
            [row.forecasted_revenue for row in rows], abs=0.00501
        )
        assert [row.trend_revenue for row in components[-7:]] == pytest.approx(
            fit.level + fit.slope * np.arange(7)
        )
        seasonal_effects = {
            (row.date.month, row.seasonal_revenue) for row in components
        }
        assert len(seasonal_effects) == len(dict(seasonal_effects))
        assert len(seasonal_effects) < 12 or sum(
            dict(seasonal_effects).values()
        ) == pytest.approx(0, abs=1e-6)


def test_published_forecast_is_complete(spark, data):
    published = {
        row.product: row for row in forecasts.forecast_publish(spark, data).collect()
    }
    assert {
        name: (
            row.row_count,
            month_number(row.first_date),
            month_number(row.last_date),
            row.differing_rows,
        )
        for name, row in published.items()
    } == {
        name: (len(months) + 6, months[0], months[-1] + 6, 0)
        for name, (months, _) in load_revenue_series(data).items()
    }


def test_failed_publish_preserves_previous_forecast_and_retry_replaces_it(spark, data):
    rows = forecasts.failed_publish_recovery(spark, data).collect()
    assert all(
        row.differing_rows == 0 and row.succeeded == (row.attempt != 2) for row in rows
    )
    mart_queries = [
        gold_sql.PRODUCT_MART,
        gold_sql.PRODUCT_MART,
        runs_sql.PRODUCT_MEASURES_AFTER_JANUARY,
    ]
    for attempt, mart_sql in enumerate(mart_queries, 1):
        histories = collect_series_arrays(
            load_mart_series(spark, mart_sql, "product", data)
        )
        actual = {
            row.product: (row.row_count, month_number(row.last_date))
            for row in rows
            if row.attempt == attempt
        }
        assert actual == {
            name: (len(months) + 6, months[-1] + 6)
            for name, (months, _) in histories.items()
        }


@pytest.mark.parametrize("forecaster", [additive.forecast, simulation.forecast])
def test_forecasts_are_independent_of_row_order_partitioning_and_other_series(
    spark, messy_data, settings, forecaster
):
    bookings_df = inputs.read(spark, messy_data, "revenue_history")
    expected = (
        forecaster(series.from_bookings(bookings_df))
        .where("product LIKE 'noisy%'")
        .toArrow()
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    actual_df = forecaster(
        series.from_bookings(
            bookings_df.where("product LIKE 'noisy%'").orderBy("y").repartition(5)
        )
    )
    assert_same_rows(actual_df, expected)


def test_holdout_accuracy_and_coverage(spark, sample_data):
    trials = (
        forecasts.forecast_holdout_backtest(spark, sample_data).toArrow().to_pandas()
    )
    mae = (trials["actual_revenue"] - trials["forecasted_revenue"]).abs().mean()
    naive_mae = (trials["actual_revenue"] - trials["last_value"]).abs().mean()
    coverage = (
        trials["actual_revenue"]
        .between(trials["lower_bound"], trials["upper_bound"])
        .mean()
    )
    assert len(trials) > 500 and mae <= 0.5 * naive_mae and 0.9 <= coverage <= 0.98

    accuracy = forecasts.forecast_holdout_accuracy(spark, sample_data).collect()
    (overall,) = (row for row in accuracy if row.is_overall)
    assert len(accuracy) == trials["product"].nunique() + 1
    assert overall[2:] == pytest.approx(
        (len(trials), mae, naive_mae, mae / naive_mae, coverage)
    )


def test_holdout_uses_last_six_calendar_months(spark, data):
    expected = {}
    for product, (months, values) in load_revenue_series(data).items():
        if (n_train := (months <= months[-1] - 6).sum()) >= 24:
            expected[product] = [
                (m, y, values[n_train - 1])
                for m, y in zip(months[n_train:], values[n_train:])
            ]
    trials = group_by_series(forecasts.forecast_holdout_backtest(spark, data))
    assert trials.keys() == expected.keys()
    for product, rows in trials.items():
        actual = [
            (month_number(row.date), row.actual_revenue, row.last_value) for row in rows
        ]
        assert np.allclose(actual, expected[product], rtol=0, atol=0.00501)


def test_holdout_values_do_not_leak_into_training(spark, lake):
    noisy = {n: seasonal_trend(n) + 200 * np.sin(n * n) for n in range(36)}
    models.backtest(
        lake,
        create_series_df(
            spark, usual=noisy, shocked=noisy | dict.fromkeys(range(30, 36), 1.0)
        ),
    )
    trials = group_by_series(lake.holdout_trials.read().drop("actual_revenue"))
    assert [row[1:] for row in trials["usual"]] == [
        row[1:] for row in trials["shocked"]
    ]
    assert lake.holdout_accuracy.read().count() == 3


def test_anomalies_are_rare_and_match_out_of_bounds_months(spark, data):
    rows = forecasts.history_anomalies(spark, data).collect()
    assert len(rows) == sum(
        len(months) for months, _ in load_revenue_series(data, min_history=24).values()
    )
    assert all(
        row.is_anomaly != (row.lower_bound <= row.actual_revenue <= row.upper_bound)
        for row in rows
    )
    assert sum(row.is_anomaly for row in rows) <= 0.08 * len(rows)


@pytest.mark.parametrize("level", [0.5, 0.95])
@pytest.mark.parametrize("forecaster", [additive.forecast, simulation.forecast])
def test_prediction_intervals_achieve_nominal_coverage(spark, forecaster, level):
    noise = np.random.default_rng(1).normal(0, 300, (300, 42))
    actuals = {
        f"S{k}": {n: seasonal_trend(n) + noise[k, n] for n in range(42)}
        for k in range(300)
    }
    history_df = create_series_df(
        spark,
        **{name: {n: values[n] for n in range(36)} for name, values in actuals.items()},
    )
    future = forecaster(history_df, level=level).where("is_future").collect()
    in_bounds = [
        row.lower_bound
        <= actuals[row.product][get_month_offset(row)]
        <= row.upper_bound
        for row in future
    ]
    assert np.mean(in_bounds) == pytest.approx(level, abs=0.04)


def test_simulated_intervals_widen_only_for_series_with_changepoints(signals):
    rows = group_by_series(simulation.forecast(signals, horizon=24).where("is_future"))
    widths = {
        name: [row.trend_upper - row.trend_lower for row in rows[name]]
        for name in ("bent", "gaps")
    }
    assert (rows["bent"][0].trend_changes, rows["gaps"][0].trend_changes) == (1, 0)
    assert 0 < widths["bent"][11] < widths["bent"][17] < widths["bent"][23]
    assert set(widths["gaps"]) == {0.0}


def test_simulated_intervals_widen_within_six_months(spark, sample_data):
    last_rows = [
        rows[-1]
        for rows in group_by_series(
            forecasts.simulated_trend_intervals(spark, sample_data)
        ).values()
    ]
    assert any(row.trend_changes for row in last_rows)
    assert all(
        (row.trend_lower < row.trend_upper) == (row.trend_changes > 0)
        for row in last_rows
    )


def test_bottom_up_forecast_is_coherent_at_every_level(spark, data):
    forecast = forecasts.coherent_category_forecast(spark, data).toArrow().to_pandas()
    sales = inputs.get_year_end_sales(spark, data).toArrow().to_pandas()
    products, categories, total = (
        forecast[forecast["node_level"] == level]
        for level in ("product", "category", "total")
    )
    assert len(products) == 6 * len(sales.groupby(["category", "product"]))
    for children, parents, keys in (
        (products, categories, ["category", "date"]),
        (categories, total, ["date"]),
    ):
        child_totals, parent_totals = (
            nodes.groupby(keys)["forecasted_revenue"].sum().to_dict()
            for nodes in (children, parents)
        )
        assert parent_totals == pytest.approx(child_totals, abs=1e-4)
    for row in total.itertuples():
        prior_year = sales[
            (sales["sale_year"] == 2024) & (sales["sale_month"] == row.date.month)
        ]
        assert (row.date.year, row.last_year_revenue) == (
            2025,
            pytest.approx(prior_year["revenue"].sum(), abs=0.0051),
        )


def test_bottom_up_forecast_handles_missing_recent_month(spark):
    rows = [("C", "P", month(n), seasonal_trend(n)) for n in range(36, 72) if n != 68]
    series_df = create_df(spark, rows, {"category": "string", **schemas.BOOKINGS})
    forecast = hierarchy.forecast_bottom_up(series_df, date(2024, 12, 31)).collect()
    assert len(forecast) == 18
    assert all(
        row.forecasted_revenue
        == pytest.approx(seasonal_trend(get_month_offset(row)), abs=0.01)
        for row in forecast
    )


def test_bottom_up_forecast_can_downweight_discontinued_products(spark):
    end_months = {"living": 72, "ended": 60}
    rows = [
        ("C", name, month(n), seasonal_trend(n))
        for name, end in end_months.items()
        for n in range(36, end)
    ]
    series_df = create_df(spark, rows, {"category": "string", **schemas.BOOKINGS})
    forecast = group_by_series(
        hierarchy.forecast_bottom_up(
            series_df, date(2024, 12, 31), recent_months=6
        ).dropna()
    )
    expected = [seasonal_trend(n) for n in range(72, 78)]
    assert [row.forecasted_revenue for row in forecast["living"]] == pytest.approx(
        expected, abs=0.01
    )
    assert [row.forecasted_revenue for row in forecast["ended"]] == [0.0] * 6


def test_january_actuals_are_compared_with_stored_forecast(spark, data):
    january_df = forecasts.product_forecast(spark, data).where("date = '2025-01-01'")
    expected = {row.product: row[1:4] for row in january_df.collect()}
    sql = f"SELECT product, sum(revenue) FROM ({STREAMED_SILVER}) WHERE sale_date >= DATE '2025-01-01' GROUP BY product"
    actuals = dict(zip(*run_sql(sql, data).to_pydict().values()))
    rows = forecasts.forecast_versus_actual(spark, data).collect()
    assert sorted(row.product for row in rows) == sorted(expected | actuals)
    for row in rows:
        assert (row.has_forecast, row[3:6]) == (
            row.product in expected,
            expected.get(row.product, (None,) * 3),
        )
        assert row.actual_revenue == pytest.approx(
            actuals.get(row.product, 0), abs=0.0051
        )
        has_bounds = row.lower_bound is not None
        assert row.outside_bounds == (
            not row.lower_bound <= row.actual_revenue <= row.upper_bound
            if has_bounds
            else None
        )
