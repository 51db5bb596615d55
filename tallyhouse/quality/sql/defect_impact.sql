-- uses: repair_audit
SELECT
    captures,
    bad_fees,
    round(bad_fees * 100000 // nullif(captures, 0) * 0.001, 2)::DECIMAL(5, 2) AS bad_fee_pct,
    cards,
    orphan_cards,
    round(orphan_cards * 100000 // nullif(cards, 0) * 0.001, 2)::DECIMAL(5, 2) AS orphan_pct,
    fees_before,
    fees_after,
    fees_before::DOUBLE / nullif(fees_after, 0) AS overstatement
FROM repair_audit
