-- The invoice line of each message, once.
SELECT * EXCLUDE (message_id, sent_at) FROM (SELECT DISTINCT * FROM invoice_feed)
