WITH invoice_lines AS (SELECT *, make_timestamp(epoch_us(sent_at)) AS sent_utc FROM invoice_feed)
SELECT
    date_trunc('hour', sent_utc) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (order_date IS NULL) AS undated,
    count(DISTINCT message_id) FILTER (order_date < sent_utc::DATE) AS late,
    count(DISTINCT message_id) FILTER (customer_id IS NOT NULL AND order_date <= DATE '2011-08-08')
        AS late_for_features,
    greatest(max(sent_utc::DATE - order_date), 0) AS max_days_late
FROM {valued_lines}
GROUP BY ALL
