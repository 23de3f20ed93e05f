"""Tests for the league models against Monte Carlo simulations of the model definitions."""

import numpy as np
import pytest
from scoutline.queries import batters, batters_sql
from scoutline.settings import LEAGUE_PRIORS, SKILLS
from tests.support import assert_same_rows, data_dir, run_sql

DATA_DIR = data_dir("sf0.01")
BATTER_LINES_SCHEMA = "batter long, " + ", ".join(
    f"{skill}_score double" for skill in SKILLS
)


def sample_normal_league(scores, prior, n_samples=200_000):
    """Sample mu and sigma from a fine grid approximation of the posterior given all scores."""
    half_width = 10 * scores.std() / np.sqrt(len(scores))
    mu, sigma = np.meshgrid(
        np.linspace(scores.mean() - half_width, scores.mean() + half_width, 301),
        np.linspace(0.1, 3, 601) * scores.std(),
    )
    log_posterior = -((mu - prior.mean) ** 2 + sigma**2) / (2 * prior.sd**2)
    for score in scores:
        log_posterior -= np.log(sigma) + (score - mu) ** 2 / (4 * sigma**2)
    weights = np.exp(log_posterior - log_posterior.max()).ravel()
    indices = np.random.default_rng(0).choice(
        weights.size, n_samples, p=weights / weights.sum()
    )
    return mu.ravel()[indices], sigma.ravel()[indices]


def assert_intervals_match_sampling(scores, estimates, prior):
    """Assert that the posterior means and 95% credible intervals match sampled values.

    ``estimates`` has one (mean, lower, upper) row per score. Scores may be NaN.
    """
    mu, sigma = sample_normal_league(scores[~np.isnan(scores)], prior)
    noise = np.random.default_rng(1).normal(size=mu.size)
    for score, estimate in zip(scores, estimates):
        if np.isnan(score):
            talent = mu + sigma * noise
        else:
            talent = (score + mu) / 2 + sigma * noise / np.sqrt(2)
        lower, upper = np.percentile(talent, [2.5, 97.5])
        assert estimate == pytest.approx(
            [talent.mean(), lower, upper], abs=0.01 * (upper - lower)
        )


def test_credible_intervals_match_simulation(spark):
    actual = batters.credible_intervals(spark, DATA_DIR).toArrow()
    keys = ["batter", "metric", "observed"]
    assert_same_rows(
        actual.select(keys),
        run_sql(batters_sql.METRIC_SCALE_GRADES, DATA_DIR).select(keys),
    )
    for skill, pdf in actual.to_pandas().groupby("metric"):
        estimates = pdf[["bayes", "ci_lower", "ci_upper"]].to_numpy()
        assert_intervals_match_sampling(
            pdf.observed.to_numpy(), estimates, LEAGUE_PRIORS[skill]
        )
        observed_batter_means = pdf.bayes[pdf.observed.notna()]
        for bound in ("ci_lower", "ci_upper"):
            expected = (
                50
                + 10
                * (pdf[bound] - observed_batter_means.mean())
                / observed_batter_means.std()
            )
            np.testing.assert_allclose(pdf[f"{bound}_grade"], expected)


def test_league_posteriors_match_simulation(spark):
    batter_lines = run_sql(batters_sql.BATTER_ROLLUP, DATA_DIR)
    posteriors = batters.league_posteriors(spark, DATA_DIR).collect()
    assert [row.metric for row in posteriors] == list(SKILLS)
    for row in posteriors:
        scores = batter_lines[f"{row.metric}_score"].drop_null().to_numpy()
        assert row.n_batters == len(scores)
        samples = sample_normal_league(scores, LEAGUE_PRIORS[row.metric])
        for name, draws in zip(("mu", "sigma"), samples):
            assert row[f"{name}_mean"] == pytest.approx(
                draws.mean(), abs=0.02 * draws.std()
            )
            assert row[f"{name}_sd"] == pytest.approx(draws.std(), rel=0.02)
