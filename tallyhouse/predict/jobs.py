"""Jobs that train on historical data and are evaluated on a later holdout period.

Each scoring job writes its model, scores and evaluation metrics to a directory named after its task.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.predict import anomalies, card_risk, forecast, smb_risk
from tallyhouse.predict.scoring import Backtest, train_and_score
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.schemas import EVENTS
from tallyhouse.sources.tables import publish
from tallyhouse.warehouse.models import Warehouse

log = logging.getLogger(__name__)


def predict_first_time_success(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    backtest: Backtest = card_risk.SUCCESS_BACKTEST,
) -> DataFrame:
    """Predict the probability that each new original card is captured without a reissue."""
    source = Warehouse.at(spark, input_dir)
    examples = card_risk.success_examples(
        source.stg_payment_events, source.stg_invoices, source.stg_smbs, backtest
    )
    return train_and_score(examples, card_risk.FIRST_TIME_SUCCESS_TASK, output_dir)


def predict_chargeback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    backtest: Backtest = card_risk.CHARGEBACK_BACKTEST,
) -> DataFrame:
    """Predict the probability of a chargeback for each captured card."""
    source = Warehouse.at(spark, input_dir)
    examples = card_risk.chargeback_examples(
        source.stg_payment_events, source.stg_invoices, source.stg_smbs, backtest
    )
    return train_and_score(examples, card_risk.CHARGEBACK_TASK, output_dir)


def predict_activation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    backtest: Backtest = smb_risk.ACTIVATION_BACKTEST,
) -> DataFrame:
    """Predict the probability that each newly enrolled SMB activates within 14 days."""
    smbs = Warehouse.at(spark, input_dir).attributed_smbs
    examples = smb_risk.build_activation_examples(smbs, backtest)
    return train_and_score(examples, smb_risk.ACTIVATION_TASK, output_dir)


def predict_churn(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    scoring_day: date | None = None,
) -> DataFrame:
    """Predict the probability that each transacting SMB goes 60 days without a capture.

    ``scoring_day`` defaults to the last day whose outcome is known on the reporting date.
    """
    source = Warehouse.at(spark, input_dir, params)
    scoring_day = scoring_day or params.as_of - timedelta(days=params.idle_days)
    examples = smb_risk.build_churn_examples(
        source.attributed_smbs,
        source.stg_invoices,
        source.raw[EVENTS],
        scoring_day,
        params,
    )
    return train_and_score(examples, smb_risk.CHURN_TASK, output_dir)


def forecast_daily_gmv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    first_day: date | None = None,
) -> DataFrame:
    """Forecast four weeks of daily captured GMV per industry and report the forecast error.

    ``first_day`` defaults to the start of the reporting month, which is held out as the test set.
    """
    source = Warehouse.at(spark, input_dir, params)
    output_dir = resolve_output_dir(spark, output_dir)
    first_day = first_day or params.as_of.replace(day=1)
    events = source.stg_payment_events
    forecast_df = forecast.forecast_daily_gmv(
        events, source.stg_smbs, first_day, params
    )
    published_df = publish(forecast_df, output_dir, "gmv_forecast")
    errors = publish(
        forecast.compute_forecast_errors(published_df),
        output_dir,
        "gmv_forecast_errors",
    )
    log.info(
        "absolute error of the forecast: %s, of the repeated week: %s", *errors.first()
    )
    return published_df.drop("repeated_week_gmv")


def detect_payment_anomalies(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate baselines for fees, amounts, timings and volumes, and rank the outliers."""
    source = Warehouse.at(spark, input_dir, params)
    return anomalies.detect_payment_anomalies(
        source.stg_payment_events, source.stg_invoices, source.stg_smbs, params
    )
