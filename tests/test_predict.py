"""Tests for model accuracy on holdout data and for the absence of future data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.definitions import render_definition
from tallyhouse.predict import anomalies, card_risk, forecast, jobs, smb_risk
from tallyhouse.predict.scoring import score, load_model
from tallyhouse.sources.schemas import EVENTS
from tallyhouse.sources.tables import open_table
from tests.support.results import assert_same_rows, query_duckdb, shown
from tests.support.rows import (
    acquisition,
    event,
    invoice,
    smb,
    create_warehouse,
    write_tables,
)

CARDS_SQL = f"({render_definition('card_milestones')}) WHERE virtual_card_id NOTNULL"

# Scoring job name -> (task, minimum ROC AUC, SQL for the expected labels).
PREDICTION_CASES = {
    "predict_first_time_success": (
        card_risk.FIRST_TIME_SUCCESS_TASK,
        0.6,
        f"""SELECT virtual_card_id, issued_at, captured_at NOTNULL FROM {CARDS_SQL}
        AND reissued_at ISNULL AND issued_at::DATE BETWEEN '2026-01-01' AND '2026-03-14'""",
    ),
    "predict_chargeback": (
        card_risk.CHARGEBACK_TASK,
        0.7,
        f"""SELECT virtual_card_id, captured_at, chargeback_at NOTNULL FROM {CARDS_SQL}
        AND captured_at::DATE BETWEEN '2025-10-01' AND '2026-01-31'""",
    ),
    "predict_activation": (
        smb_risk.ACTIVATION_TASK,
        0.65,
        """SELECT smb_id, (activated_at <= enrolled_at + to_days(14)) IS TRUE
        FROM raw_smbs WHERE enrolled_at::DATE BETWEEN '2025-11-01' AND '2026-03-14'""",
    ),
    "predict_churn": (
        smb_risk.CHURN_TASK,
        0.75,
        """SELECT smb_id, max(event_ts) < '2026-01-30'
        FROM raw_smbs JOIN raw_payment_events USING (smb_id)
        WHERE activated_at < '2026-01-30' AND event_type = 'captured'
            AND event_ts >= '2025-12-01' AND event_ts < '2026-03-31'
        GROUP BY smb_id HAVING min(event_ts) < '2026-01-30'""",
    ),
}


@pytest.mark.parametrize("name", PREDICTION_CASES)
def test_holdout_scores_meet_auc_and_calibration_thresholds(
    spark, data_root, out, name
):
    task, min_auc, _ = PREDICTION_CASES[name]
    scores = getattr(jobs, name)(spark, str(data_root / "sf0.1"), out).toArrow()
    labels, probabilities = (
        scores[c].to_numpy() for c in (task.outcome, task.probability)
    )

    ranks = pd.Series(probabilities).rank()
    num_positives = labels.sum()
    auc = (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )
    assert auc >= min_auc
    assert abs(probabilities.mean() - labels.mean()) <= min(0.05, labels.mean() / 2)
    metrics = open_table(spark, out, f"{task.name}/quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("name", PREDICTION_CASES)
def test_scores_every_entity_in_edge_case_data(spark, odd_dir, name):
    scores = getattr(jobs, name)(spark, odd_dir).collect()
    assert_same_rows(
        [row[:-1] for row in scores], query_duckdb(odd_dir, PREDICTION_CASES[name][2])
    )
    assert scores and all(0 <= row[-1] <= 1 for row in scores)


def test_model_without_training_data_is_saved_and_predicts_one_half(
    spark, tmp_path, out
):
    jobs.predict_activation(spark, write_tables(tmp_path / "in", {}), out)
    warehouse = create_warehouse(
        spark, smbs=[smb()], acquisitions=[acquisition(channel="unseen")]
    )
    examples_df = smb_risk.build_activation_examples(warehouse.attributed_smbs)
    scored_df = score(
        load_model(spark, out, smb_risk.ACTIVATION_TASK),
        examples_df,
        smb_risk.ACTIVATION_TASK,
    )
    assert scored_df.first().activation_probability == pytest.approx(0.5)


def warehouse_as_of(spark, tables, cutoff):
    """Build a point-in-time warehouse, dropping rows and nulling timestamps from the cutoff on."""
    timestamp_columns = {
        "smbs": "enrolled_at",
        "acquisitions": "acquired_at",
        "invoices": "invoice_sent_at",
        "payment_events": "event_ts",
    }
    rows_by_table = {
        table_name: [
            {
                k: None if isinstance(v, datetime) and v >= cutoff else v
                for k, v in row.items()
            }
            for row in tables[f"raw_{table_name}"]
            if row[column] < cutoff
        ]
        for table_name, column in timestamp_columns.items()
    }
    return create_warehouse(spark, **rows_by_table)


@pytest.mark.parametrize(
    ("task", "examples", "cutoff"),
    [
        (
            card_risk.FIRST_TIME_SUCCESS_TASK,
            card_risk.success_examples,
            datetime(2026, 1, 1),
        ),
        (
            card_risk.CHARGEBACK_TASK,
            card_risk.chargeback_examples,
            datetime(2025, 10, 1),
        ),
    ],
    ids=["success", "chargeback"],
)
def test_card_examples_do_not_leak_future_data(
    spark, odd_tables, task, examples, cutoff
):
    def build_examples(as_of):
        warehouse = warehouse_as_of(spark, odd_tables, as_of)
        return examples(
            warehouse.stg_payment_events, warehouse.stg_invoices, warehouse.stg_smbs
        )

    def assert_unchanged(as_of, condition, *columns):
        expected_df, actual_df = (
            df.where(condition).select(*columns)
            for df in (full_df, build_examples(as_of))
        )
        assert not expected_df.isEmpty()
        assert_same_rows(actual_df.collect(), expected_df.collect())

    full_df = build_examples(datetime.max)
    features = ("virtual_card_id", *task.features)
    assert_unchanged(cutoff, "to_learn", *features, task.outcome)
    assert_unchanged(
        datetime(2026, 1, 30, 0, 2), "moment < '2026-01-30 00:02:00'", *features
    )


def test_smb_examples_do_not_leak_future_data(spark, odd_tables):
    # Cap enrolled_at at activated_at: an SMB that activates before enrolling would itself
    # leak future data.
    smbs = [
        row
        | {"enrolled_at": min(row["enrolled_at"], row["activated_at"] or datetime.max)}
        for row in odd_tables["raw_smbs"]
    ]
    tables = odd_tables | {"raw_smbs": smbs}

    def collect_activation_examples(as_of):
        examples_df = smb_risk.build_activation_examples(
            warehouse_as_of(spark, tables, as_of).attributed_smbs
        )
        columns = ("smb_id", "activated", *smb_risk.ACTIVATION_TASK.features)
        return examples_df.where("to_learn").select(*columns).collect()

    def collect_churn_examples(as_of):
        warehouse = warehouse_as_of(spark, tables, as_of)
        examples_df = smb_risk.build_churn_examples(
            warehouse.attributed_smbs,
            warehouse.stg_invoices,
            warehouse.raw[EVENTS],
            date(2026, 1, 30),
        )
        columns = (
            "smb_id",
            "snapshot",
            "to_learn AND went_idle",
            *smb_risk.CHURN_TASK.features,
        )
        return examples_df.selectExpr(*columns).collect()

    for collect_examples, cutoff in [
        (collect_activation_examples, datetime(2025, 11, 1)),
        (collect_churn_examples, datetime(2026, 1, 30)),
    ]:
        expected = collect_examples(datetime.max)
        assert expected
        assert_same_rows(collect_examples(cutoff), expected)


def test_forecast_beats_seasonal_naive_baseline(spark, data_root, out):
    input_dir = str(data_root / "sf0.1")
    daily_gmv_sql = f"""SELECT (industry, event_ts::DATE), ifnull(sum(amount), 0)
        FROM ({render_definition("industry_captures")}) WHERE has_smb GROUP BY ALL"""
    gmv = dict(query_duckdb(input_dir, daily_gmv_sql))

    errors = np.zeros(2)
    for industry, day, actual, predicted in jobs.forecast_daily_gmv(
        spark, input_dir, out
    ).collect():
        baseline_day = date(2026, 2, 22) + timedelta(days=int(f"{day:%w}"))
        assert actual == gmv.get((industry, day), 0)
        baseline = gmv.get((industry, baseline_day), 0)
        errors += abs(predicted - float(actual)), float(abs(baseline - actual))

    assert 0 < errors[0] < errors[1]
    assert open_table(
        spark, out, "gmv_forecast_errors"
    ).read().first() == pytest.approx(errors)


def test_forecast_is_complete_non_negative_and_ignores_future_data(spark):
    smbs = [smb(), smb("refunds", industry="cafés"), smb("quiet", industry=None)]
    history = [
        event("captured", "2026-02-28 23:59"),
        event("captured", "2026-02-20", smb_id="refunds", amount=-5),
    ]

    def collect_forecast(events):
        warehouse = create_warehouse(spark, smbs=smbs, payment_events=events)
        forecast_df = forecast.forecast_daily_gmv(
            warehouse.stg_payment_events, warehouse.stg_smbs, date(2026, 3, 1)
        )
        return forecast_df.select("industry", "date_key", "forecast_gmv").collect()

    forecast_rows = collect_forecast(history)
    assert len(forecast_rows) == 3 * 28 and all(
        row.forecast_gmv >= 0 for row in forecast_rows
    )
    assert_same_rows(
        collect_forecast([*history, event("captured", "2026-03-01 00:00")]),
        forecast_rows,
    )


def test_detects_only_injected_anomalies(spark):
    # Synthetic data: 40 invoices per day, with one defect of each type injected below.
    invoices, events = [], {}
    for day in set(range(56)) - {30}:
        for i in range(40):
            invoice_id = f"{day}-{i}"
            sent_at = datetime(2025, 6, 2, 8) + timedelta(days=day)
            fields = {
                "invoice_id": invoice_id,
                "virtual_card_id": invoice_id,
                "amount": 400 + 40 * i,
            }
            captured_at = sent_at + timedelta(hours=2, minutes=i)
            invoices.append(
                invoice(invoice_id, sent_at, invoice_amount=fields["amount"])
            )
            events[f"v{invoice_id}"] = event("vc_issued", sent_at, **fields)
            events[f"c{invoice_id}"] = event(
                "captured", captured_at, interchange_fee=10 + i, **fields
            )
    events["c1-0"]["interchange_fee"] = "0.1"
    events["c2-0"] |= {"amount": 4_000, "interchange_fee": 100}
    events["c3-0"]["event_ts"] = datetime(2023, 6, 5)
    events |= {f"retry{n}": events["v4-0"] for n in range(25)}
    rows = [row | {"event_id": event_id} for event_id, row in events.items()]
    warehouse = create_warehouse(
        spark, smbs=[smb()], invoices=invoices, payment_events=rows
    )

    anomalies_df = anomalies.detect_payment_anomalies(
        warehouse.stg_payment_events, warehouse.stg_invoices, warehouse.stg_smbs
    )

    assert shown(anomalies_df, "measure", "subject_id") == [
        "card_events 4-0",
        "fee_bps c1-0",
        "hours_after_invoice c3-0",
        "pct_of_invoice c2-0",
        "pct_of_usual_volume 2025-07-02",
    ]
    abs_scores = [
        abs(row.score) for row in anomalies_df.orderBy("anomaly_rank").collect()
    ]
    assert abs_scores == sorted(abs_scores, reverse=True)


def test_anomalies_include_fees_flagged_by_rule_based_check(
    spark, data_root, empty_dir
):
    input_dir = str(data_root / "sf0.01")
    bad_fees_sql = f"SELECT event_id FROM ({render_definition('repair_fee_scale')}) WHERE was_repaired"
    bad_fee_ids = {event_id for (event_id,) in query_duckdb(input_dir, bad_fees_sql)}
    anomalies_df = jobs.detect_payment_anomalies(spark, input_dir).where(
        "measure = 'fee_bps'"
    )
    assert bad_fee_ids and bad_fee_ids <= set(shown(anomalies_df, "subject_id"))
    assert jobs.detect_payment_anomalies(spark, empty_dir).isEmpty()


def test_detects_fee_outlier_and_outage_in_small_samples(spark):
    fees = {"a": 2.4, "b": 2.5, "c": 2.5, "d": 2.6, "bad": 250}
    events = [
        event(
            "captured",
            f"2025-02-1{n}",
            event_id=event_id,
            smb_id="few",
            interchange_fee=str(fee),
        )
        for n, (event_id, fee) in enumerate(fees.items())
    ]
    for day in set(range(56)) - {30}:
        event_ts = datetime(2025, 6, 2) + timedelta(days=day)
        events += [event("captured", event_ts, interchange_fee=2) for _ in range(20)]
    warehouse = create_warehouse(
        spark, smbs=[smb(), smb("few", industry="rare")], payment_events=events
    )

    anomalies_df = anomalies.detect_payment_anomalies(
        warehouse.stg_payment_events, warehouse.stg_invoices, warehouse.stg_smbs
    )

    expected = ["fee_bps bad", "pct_of_usual_volume 2025-07-02"]
    assert shown(anomalies_df, "measure", "subject_id") == expected


def test_forecast_follows_steep_trend_and_uses_older_history(spark):
    def sum_forecast(amounts):
        days = [
            datetime(2026, 2, 28) - timedelta(days=days_ago)
            for days_ago in range(len(amounts))
        ]
        events = [
            event("captured", day, amount=amount) for day, amount in zip(days, amounts)
        ]
        warehouse = create_warehouse(spark, smbs=[smb()], payment_events=events)
        tables = warehouse.stg_payment_events, warehouse.stg_smbs
        forecast_df = forecast.forecast_daily_gmv(*tables, date(2026, 3, 1))
        return sum(row.forecast_gmv for row in forecast_df.collect())

    rising_amounts = [3 * day for day in range(120, 0, -1)]
    assert sum_forecast(rising_amounts) > 28 * rising_amounts[0]
    assert sum_forecast([*rising_amounts, *[0] * 100, 1000]) != sum_forecast(
        rising_amounts
    )
