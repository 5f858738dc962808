-- uses: deliveries
SELECT payment_method_id, payment_method, is_card, requires_auth
FROM (SELECT DISTINCT payment_method_id FROM deliveries WHERE payment_method_id IS NOT NULL)
LEFT JOIN (
    SELECT DISTINCT ON (payment_method_id) * FROM map_payment_methods ORDER BY landed_at, source_file, file_row
) USING (payment_method_id)
