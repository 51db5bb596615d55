"""Fraud ring detection: connected components of SMBs and payers linked by chargebacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import total_amount
from tallyhouse.operators.components import connected_components, map_to_components
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.session import checkpoint


def chargeback_rings(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Return every SMB and payer on a charged-back invoice, with its ring ID and ring totals.

    Each payer is represented by its minimum SMB ID, and its other SMBs get an edge to that SMB.
    This reduces the graph to SMB vertices only, with at most one edge per SMB-payer pair.
    """
    disputed_ids = events.filter(is_type("chargeback")).select("invoice_id").distinct()
    smb_payer_pairs = checkpoint(
        invoices.dropna(subset=["smb_id", "payer_id"])
        .join(disputed_ids, "invoice_id")
        .groupBy("smb_id", "payer_id")
        .agg(F.count("*").alias("invoices"), F.sum("invoice_amount").alias("amount"))
    )
    min_smb_by_payer = smb_payer_pairs.groupBy("payer_id").agg(
        F.min("smb_id").alias("ring")
    )
    edges = lookup(smb_payer_pairs, min_smb_by_payer, "payer_id").selectExpr(
        "smb_id AS a", "ring AS b"
    )

    smb_totals = smb_payer_pairs.groupBy("smb_id").agg(
        *[F.sum(c).alias(c) for c in ("invoices", "amount")]
    )
    members = union_by_name(
        [
            smb_totals.selectExpr(
                "'smb' AS member_type", "smb_id AS member_id", "smb_id AS ring", "*"
            ),
            min_smb_by_payer.selectExpr(
                "'payer' AS member_type", "payer_id AS member_id", "*"
            ),
        ]
    )
    members = checkpoint(
        map_to_components(members, "ring", connected_components(edges))
    )
    ring_totals = members.groupBy("ring").agg(
        F.min("smb_id").alias("ring_id"),
        F.count("smb_id").alias("ring_smbs"),
        F.count("payer_id").alias("ring_payers"),
        F.sum("invoices").alias("ring_invoices"),
        total_amount("amount").alias("ring_amount"),
    )
    return lookup(
        members.select("member_type", "member_id", "ring"), ring_totals, "ring"
    ).drop("ring")
