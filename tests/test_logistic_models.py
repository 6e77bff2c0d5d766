"""Tests that logistic regression fits converge to the same minimum as a dense Newton solver."""

import numpy as np
import pandas as pd
import pytest
from freshet.plans import features_sql, risk_training
from freshet.settings import CUTOFF, EVENT_FEATURES, RISK_FEATURES
from tests.building import make_labelled_day, make_sheet, collect_sorted
from tests.comparing import run_sql
from tests.solving import (
    balanced_sample_weights,
    design_matrix,
    log_probabilities,
    fit_reference_model,
    objective,
)


def flood_rows(data_dir) -> pd.DataFrame:
    return run_sql(features_sql.RAINY_DAY_FEATURES, data_dir).to_pandas()


def flood_features_and_labels(pdf):
    return design_matrix(pdf, EVENT_FEATURES), pdf["flag_evento"].to_numpy()


def risk_rows(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = run_sql(features_sql.RISK_CLASS_FEATURES, data_dir).to_pandas()
    return pdf[pdf["data_obs"] < CUTOFF], pdf[pdf["data_obs"] >= CUTOFF]


def assert_minimises_loss(model_pdf: pd.DataFrame, train_pdf: pd.DataFrame):
    x, y = flood_features_and_labels(train_pdf)
    coefficients = (
        model_pdf.set_index("term")
        .loc[[*EVENT_FEATURES, "intercept"], ["coefficient"]]
        .to_numpy()
        .T
    )
    assert set(model_pdf["n_rows"]) == {len(y)}
    assert list(model_pdf["objective"]) == pytest.approx(
        [objective(x, y, coefficients)] * 11, rel=1e-9
    )
    assert objective(x, y, coefficients) == pytest.approx(
        objective(x, y, fit_reference_model(x, y)), rel=1e-8
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_risk_model_minimises_loss(spark, data_dir):
    model_pdf = risk_training.risk_logistic_fit(spark, data_dir).toPandas()
    coefficients = model_pdf.pivot(
        index="classe_risco", columns="term", values="coefficient"
    )
    train_pdf, _ = risk_rows(data_dir)
    x = design_matrix(train_pdf, RISK_FEATURES)
    y = train_pdf["classe_risco"].to_numpy()
    loss = objective(
        x,
        y,
        coefficients[[*RISK_FEATURES, "intercept"]].to_numpy(),
        balanced_sample_weights(y),
    )
    assert list(model_pdf["objective"]) == pytest.approx([loss] * 21, rel=1e-9)
    assert loss == pytest.approx(
        objective(
            x,
            y,
            fit_reference_model(x, y, balanced_sample_weights(y), 3),
            balanced_sample_weights(y),
        )
    )


def test_risk_model_minimises_loss(spark, data_dir):
    assert_risk_model_minimises_loss(spark, data_dir)


def test_risk_model_converges_despite_outlier(spark, data_with):
    amounts = np.random.default_rng(0).exponential(17, (14, 31)).round(1)
    amounts[7, 7] = 9999.9
    sheets = [
        make_sheet(i, "A", 2000 + i, "Jan", dict(enumerate(daily_amounts, start=1)))
        for i, daily_amounts in enumerate(amounts)
    ]
    assert_risk_model_minimises_loss(spark, data_with(rain_sheets=sheets))


def assert_forecast_matches_reference(spark, data_dir):
    train_pdf, test_pdf = risk_rows(data_dir)
    classes, y = np.unique(train_pdf["classe_risco"], return_inverse=True)
    coefficients = fit_reference_model(
        design_matrix(train_pdf, RISK_FEATURES[1:]),
        y,
        balanced_sample_weights(y),
        len(classes),
    )
    expected = []
    for risk_class, class_pdf in test_pdf.groupby("classe_risco"):
        mean_probs = np.zeros(3)
        mean_probs[classes] = np.exp(
            log_probabilities(design_matrix(class_pdf, RISK_FEATURES[1:]), coefficients)
        ).mean(0)
        expected.append(pytest.approx((risk_class, len(class_pdf), *mean_probs)))
    assert (
        collect_sorted(risk_training.risk_forecast_from_past_rain(spark, data_dir))
        == expected
    )


def test_forecast_without_same_day_rain_matches_reference(spark, data_dir):
    assert_forecast_matches_reference(spark, data_dir)


def test_forecast_assigns_zero_probability_to_unseen_class(spark, data_with):
    train_sheet = make_sheet(
        1,
        "A",
        2023,
        "Dez",
        {n: 70.0 + n if n % 4 == 0 else n / 3 for n in range(1, 32)},
    )
    test_sheet = make_sheet(2, "A", 2024, "Jan", {1: 30.0, 2: 0.0, 3: 90.0})
    assert_forecast_matches_reference(
        spark, data_with(rain_sheets=[train_sheet, test_sheet])
    )


@pytest.mark.parametrize(
    "job",
    [
        risk_training.risk_logistic_fit,
        risk_training.risk_forecast_from_past_rain,
    ],
)
def test_single_class_input_produces_no_model(spark, data_with, job):
    light_rain = dict.fromkeys(range(1, 9), 1.0)
    input_dir = data_with(
        labelled_days=[make_labelled_day(n, "A", 50 * n, 9.0 + n) for n in range(20)],
        rain_sheets=[
            make_sheet(year, "A", year, "Jan", light_rain) for year in (2023, 2024)
        ],
    )
    assert job(spark, input_dir).collect() == []
