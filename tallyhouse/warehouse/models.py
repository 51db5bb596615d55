"""Dependency graph of the staging views, dimensions, facts and marts built from the raw tables."""

from __future__ import annotations

from collections import ChainMap
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.cards import is_type
from tallyhouse.operators.sieve import flag_few
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import run_concurrently
from tallyhouse.sources import schemas
from tallyhouse.sources.files import RawTableCatalog, RawTables
from tallyhouse.warehouse import (
    card_fact,
    card_mart,
    channel_mart,
    dimensions,
    exception_mart,
    invoice_fact,
    retention_mart,
    staging,
)

STAGING_VIEWS = tuple(f"stg_{table.subject}" for table in schemas.RAW_TABLES)

# Key columns by model. Dimensions and facts read only staging views; marts are downstream of them.
DIMENSIONS_AND_FACTS = {
    "dim_date": ("date_key",),
    "dim_smb": ("smb_id",),
    "fct_invoices": invoice_fact.INVOICE_GRAIN,
    "fct_payment_lifecycle": card_fact.CARD_GRAIN,
}
MARTS = {
    "mart_smb_cohort_retention": ("cohort_month", retention_mart.MONTH_OFFSET),
    "mart_virtual_card_lifecycle": card_mart.SEGMENT_KEYS,
    "mart_channel_unit_economics": ("channel", "cohort_month"),
    "mart_reconciliation_exceptions": invoice_fact.INVOICE_GRAIN,
}
MODELS = DIMENSIONS_AND_FACTS | MARTS


class Warehouse:
    """Provides every view and model as a lazy DataFrame over the raw tables.

    A view or model that is already materialized can be passed as a keyword argument. Downstream
    models then read the stored data instead of recomputing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        params: Params = DEFAULT_PARAMS,
        **stored: DataFrame,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.params = params
        self.stored = stored
        for name, df in stored.items():
            if not isinstance(getattr(Warehouse, name, None), cached_property):
                raise KeyError(name)
            setattr(self, name, df)

    @classmethod
    def at(
        cls, spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
    ) -> Warehouse:
        return cls(spark, RawTableCatalog(spark, input_dir), params)

    def with_raw(self, overrides: RawTables) -> Warehouse:
        """Return a new warehouse with the given raw tables overridden."""
        return Warehouse(self.spark, ChainMap(overrides, self.raw), self.params)

    def with_cards_computed(self) -> Warehouse:
        """Eagerly checkpoint the cards unless already stored, as the card mart reads them three times."""
        if self.stored.keys() & {"fct_payment_lifecycle", "cards_with_dims"}:
            return self
        cards = card_mart.checkpoint_cards(self.cards_with_dims)
        return Warehouse(
            self.spark, self.raw, self.params, cards_with_dims=cards, **self.stored
        )

    def expose(self, *names: str) -> None:
        """Register the named staging views or models as SQL temp views."""

        def register_view(name: str) -> None:
            self.relation(name).createOrReplaceTempView(name)

        run_concurrently(self.spark, *[partial(register_view, name) for name in names])

    def relation(self, name: str) -> DataFrame:
        """Return a staging view or model by name."""
        if name not in (*STAGING_VIEWS, *MODELS):
            raise KeyError(name)
        return getattr(self, name)

    def to_store(self, name: str) -> DataFrame:
        """Return the same rows as ``relation``, optimized for an immediate write of all columns."""
        if name == "fct_payment_lifecycle" and name not in self.stored:
            return card_fact.fct_payment_lifecycle(self.stg_payment_events, flag_few)
        return self.relation(name)

    @cached_property
    def stg_smbs(self) -> DataFrame:
        return staging.stg_smbs(self.raw[schemas.SMBS])

    @cached_property
    def stg_acquisitions(self) -> DataFrame:
        return staging.stg_acquisitions(self.raw[schemas.ACQUISITIONS])

    @cached_property
    def stg_interchange_rates(self) -> DataFrame:
        return staging.stg_interchange_rates(self.raw[schemas.RATES])

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.raw[schemas.INVOICES])

    @cached_property
    def stg_payment_events(self) -> DataFrame:
        return staging.stg_payment_events(self.raw[schemas.EVENTS])

    @cached_property
    def stg_reconciliations(self) -> DataFrame:
        return staging.stg_reconciliations(self.raw[schemas.RECONCILIATIONS])

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.params)

    @cached_property
    def dim_smb(self) -> DataFrame:
        return dimensions.dim_smb(self.stg_smbs, self.stg_acquisitions, self.params)

    @cached_property
    def attributed_smbs(self) -> DataFrame:
        return dimensions.attributed_smbs(self.stg_smbs, self.stg_acquisitions)

    @cached_property
    def fct_invoices(self) -> DataFrame:
        return invoice_fact.fct_invoices(
            self.stg_invoices,
            self.stg_payment_events,
            self.stg_reconciliations,
            self.params,
        )

    @cached_property
    def paid_invoices(self) -> DataFrame:
        """Invoices with at least one capture event."""
        if "fct_invoices" in self.stored:
            return self.fct_invoices.filter("was_captured")
        return invoice_fact.paid_invoices(self.stg_invoices, self.stg_payment_events)

    @cached_property
    def booked_invoices(self) -> DataFrame:
        """Captured invoices with their reconciliation details, if any."""
        if "fct_invoices" in self.stored:
            return self.paid_invoices
        reconciliation_summary = invoice_fact.invoice_reconciliation(
            self.stg_reconciliations
        )
        return self.paid_invoices.join(reconciliation_summary, "invoice_id", "left")

    @cached_property
    def settled_invoices(self) -> DataFrame:
        """Captured rows of the invoice fact table.

        Columns that depend on events other than captures and chargebacks may be inaccurate.
        """
        if "fct_invoices" in self.stored:
            return self.paid_invoices
        events = self.stg_payment_events.filter(is_type("captured", "chargeback"))
        inputs = self.stg_invoices, events, self.stg_reconciliations
        return invoice_fact.fct_invoices(*inputs, self.params).filter("was_captured")

    @cached_property
    def fct_payment_lifecycle(self) -> DataFrame:
        return card_fact.fct_payment_lifecycle(self.stg_payment_events)

    @cached_property
    def cards_with_dims(self) -> DataFrame:
        return card_mart.cards_with_dims(self.fct_payment_lifecycle, self.stg_smbs)

    @cached_property
    def card_totals(self) -> DataFrame:
        return card_mart.card_totals(self.cards_with_dims)

    @cached_property
    def mart_smb_cohort_retention(self) -> DataFrame:
        return retention_mart.mart_smb_cohort_retention(
            self.stg_smbs, self.paid_invoices, self.params
        )

    @cached_property
    def mart_virtual_card_lifecycle(self) -> DataFrame:
        return card_mart.mart_virtual_card_lifecycle(self.cards_with_dims)

    @cached_property
    def mart_channel_unit_economics(self) -> DataFrame:
        revenue = channel_mart.smb_revenue(self.paid_invoices)
        return channel_mart.mart_channel_unit_economics(
            self.dim_smb, revenue, self.params
        )

    @cached_property
    def mart_reconciliation_exceptions(self) -> DataFrame:
        return exception_mart.mart_reconciliation_exceptions(
            self.booked_invoices, self.stg_smbs, self.params
        )
