SELECT DISTINCT ON (marketCode, sourceOrderId) * FROM {{mapped_deliveries}} ORDER BY sent_at DESC, delivery_id DESC
