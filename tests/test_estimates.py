"""Check sketches against exact results, and statistical models against brute-force references."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.analytics import jobs
from tallyhouse.definitions import render_definition
from tallyhouse.quality.jobs import approx_table_profile
from tests.support.results import assert_same_rows, query_duckdb, shown
from tests.support.rows import invoice, smb, write_tables


@pytest.fixture(params=["larger", "odd", "empty"])
def folder(request, data_root, odd_dir, empty_dir):
    return {"larger": str(data_root / "sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_capture_hour_quantiles_are_within_one_percent_rank_error(spark, folder):
    exact_rows = query_duckdb(
        folder,
        f"""SELECT issue_month, industry, list(capture_micros / 3.6e9 ORDER BY capture_micros)
        FROM ({render_definition("cards_with_dims")}) WHERE capture_micros NOTNULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in jobs.approx_capture_hours(spark, folder).collect()
    }
    assert len(estimates) == len(exact_rows)
    for month, industry, hours in exact_rows:
        card_count, *values = estimates[month, industry]
        assert (card_count, values) == (len(hours), sorted(values))
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((quantile - 0.01) * card_count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * card_count), card_count)
            assert hours[min_rank - 1] <= value <= hours[max_rank - 1]


def test_payer_reach_is_within_five_percent(spark, folder):
    exact_rows = query_duckdb(
        folder,
        """SELECT lower(industry), date_trunc('month', invoice_sent_at)::DATE, list(payer_id)
        FROM raw_invoices JOIN raw_smbs USING (smb_id)
        WHERE payer_id NOTNULL GROUP BY ALL ORDER BY 2""",
    )
    estimates = {
        row[:2]: row[2:] for row in jobs.approx_payer_reach(spark, folder).collect()
    }
    assert len(estimates) == len(exact_rows)
    cumulative_payers = defaultdict(set)
    for industry, month, payers in exact_rows:
        cumulative_payers[industry] |= set(payers)
        invoice_count, *reach = estimates[industry, month]
        assert invoice_count == len(payers)
        assert reach == pytest.approx(
            [len(set(payers)), len(cumulative_payers[industry])], rel=0.05
        )


def test_later_months_extend_stored_payer_sketches(spark, tmp_path, out):
    for month, payers in {"2025-01-01": ["a", ""], "2025-02-01": ["a", "b"]}.items():
        invoices = [invoice(payer, month, payer_id=payer) for payer in payers]
        input_dir = write_tables(
            tmp_path / month, {"raw_smbs": [smb()], "raw_invoices": invoices}
        )
        reach_df = jobs.approx_payer_reach(spark, input_dir, out)
    assert shown(reach_df) == ["retail 2025-01-01 2 2 2", "retail 2025-02-01 2 2 3"]


def test_payer_reach_merges_late_invoices_and_counts_duplicates_once(
    spark, tmp_path, out
):
    for payers in ("abc", "cd"):
        invoices = [invoice(payer, "2025-01-05", payer_id=payer) for payer in payers]
        input_dir = write_tables(
            tmp_path / payers, {"raw_smbs": [smb()], "raw_invoices": invoices}
        )
        reach_df = jobs.approx_payer_reach(spark, input_dir, out)
    assert shown(reach_df) == ["retail 2025-01-01 4 4 4"]


def test_table_profile_approximates_exact_counts(spark, folder):
    exact_rows = query_duckdb(
        folder,
        f"""SELECT table_name, column_name, is_text, ifnull(list(cell) FILTER (counted), [])
        FROM ({render_definition("raw_values")}) GROUP BY ALL""",
    )
    profile = {row[:2]: row for row in approx_table_profile(spark, folder).collect()}
    assert len(profile) == len(exact_rows) == 41
    for table, column, is_text, cells in exact_rows:
        row, counts = profile[table, column], Counter(
            cell for cell in cells if cell is not None
        )
        assert (row.row_count, row.null_count) == (len(cells), cells.count(None))
        assert row.distinct_values == pytest.approx(len(counts), rel=0.05)
        shares = {
            value: 100 * n / (row.row_count - row.null_count)
            for value, n in counts.items()
        }
        max_share = max(shares.values(), default=0) if is_text else 0
        if row.dominant_value is None:
            assert max_share < 5 and row.dominant_share_pct is None
        else:
            assert max_share >= 3 and shares[row.dominant_value] >= max_share - 1
            assert row.dominant_share_pct == pytest.approx(
                shares[row.dominant_value], abs=1
            )


def test_capture_odds_match_fixed_point_iteration(spark, folder):
    journeys = query_duckdb(
        folder,
        """SELECT lower(industry), list(lower(event_type) ORDER BY event_ts, event_id)
        FROM raw_invoices JOIN raw_smbs USING (smb_id) JOIN raw_payment_events USING (invoice_id)
        WHERE event_type NOTNULL AND invoice_sent_at < '2026-03-01' GROUP BY 1, invoice_id""",
    )
    transitions = defaultdict(Counter)
    for industry, event_types in journeys:
        for state, target in pairwise([*event_types, None]):
            if state == "captured":
                break
            transitions[industry, state][industry, target] += 1
    probs = Counter({(industry, "captured"): 1.0 for industry, _ in transitions})
    for _ in range(3_000):
        for state, targets in transitions.items():
            probs[state] = (
                sum(n * probs[target] for target, n in targets.items())
                / targets.total()
            )

    expected = [
        (*state, targets.total(), probs[state])
        for state, targets in transitions.items()
    ]
    result = jobs.capture_odds_by_state(spark, folder).collect()
    assert_same_rows(result, expected)
    assert all(
        (row.capture_probability == 0) == (probs[row[:2]] == 0) for row in result
    )


def test_hazard_ratios_maximize_penalized_partial_likelihood(spark, folder):
    subjects = query_duckdb(
        folder,
        f"""SELECT duration_days, went_idle, channel, size_tier, enrolled_at::DATE
        FROM ({render_definition("lifetimes")})""",
    )
    result = jobs.churn_hazard_ratios(spark, folder).collect()
    covariate_names = [row.covariate for row in result]
    covariates = np.array(
        [
            [channel == name for name in covariate_names[:4]]
            + [tier == name for name in covariate_names[4:6]]
            + [(enrolled_on - date(2024, 10, 1)).days / 365]
            for _, _, channel, tier, enrolled_on in subjects
        ]
    ).reshape(-1, 7)
    durations = np.array([subject[0] for subject in subjects])
    coefficients = np.log([row.hazard_ratio for row in result])

    gradient = -coefficients
    for x, (duration, churned, *_) in zip(covariates, subjects):
        if churned:
            risk_set = covariates[durations >= duration]
            gradient += x - np.average(
                risk_set, axis=0, weights=np.exp(risk_set @ coefficients)
            )

    assert gradient == pytest.approx(np.zeros(7), abs=1e-8)
    assert [row.subjects for row in result] == np.count_nonzero(
        covariates, axis=0
    ).tolist()
