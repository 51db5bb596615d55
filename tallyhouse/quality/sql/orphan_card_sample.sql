-- uses: orphan_cards
FROM orphan_cards
ORDER BY virtual_card_id NULLS LAST
LIMIT 5
