WITH lines AS (
    SELECT * FROM {valued_lines} WHERE customer_id IS NOT NULL AND stockcode IS NOT NULL AND order_date IS NOT NULL
),
returned AS (
    SELECT customer_id, stockcode, order_date AS return_date, -sum(quantity)::BIGINT AS returned_qty
    FROM lines
    WHERE quantity < 0
    GROUP BY ALL
),
bought AS (
    SELECT customer_id, stockcode, order_date AS purchase_date, sum(quantity)::BIGINT AS purchased_qty
    FROM lines
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT returned.*, purchase_date, purchased_qty, return_date - purchase_date AS days_to_return
FROM returned ASOF LEFT JOIN bought
    ON returned.customer_id = bought.customer_id
    AND returned.stockcode = bought.stockcode
    AND return_date >= purchase_date
