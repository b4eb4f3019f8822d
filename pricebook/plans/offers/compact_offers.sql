SELECT *, count(*) OVER same_offer AS copies
FROM offers
WINDOW same_offer AS (
    PARTITION BY province, cspcid, date_from, date_to,
        CASE WHEN province IS NULL OR cspcid IS NULL OR date_from IS NULL OR date_to IS NULL
             THEN (new_price, price_diff) END
)
QUALIFY row_number() OVER (same_offer ORDER BY price_diff DESC NULLS LAST, offer_id) = 1
