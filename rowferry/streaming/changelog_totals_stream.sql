WITH orders AS (
    SELECT doc ->> 'status' AS status,
           CASE WHEN regexp_full_match(doc ->> 'amount', '-?[0-9]{1,12}(\.[0-9]{1,2})?')
                THEN CAST(doc ->> 'amount' AS DECIMAL(38, 2)) END AS amount
    FROM last_keyed WHERE topic = 'order_state' AND doc IS NOT NULL
)
SELECT status, count(*) AS n_orders, coalesce(sum(amount), 0) AS total_amount, count(*) - count(amount) AS bad_amounts
FROM orders GROUP BY status
