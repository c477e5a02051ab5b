SELECT o.msg_key, o.doc ->> 'status' AS status, o.doc ->> 'amount' AS amount, p.msg_value IS NOT NULL AS has_payment,
       p.doc ->> 'method' AS pay_method, p.doc ->> 'amount' AS pay_amount
FROM last_keyed o LEFT JOIN last_keyed p ON p.topic = 'order_payment' AND p.msg_key = o.msg_key
WHERE o.topic = 'order_state' AND o.msg_value IS NOT NULL
