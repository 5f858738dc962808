-- uses: deliveries
WITH RECURSIVE contacts AS (
    SELECT DISTINCT passenger_id, unnest([
        'account ' || passenger_id,
        'email ' || nullif(
            translate(trim(passenger_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
        ),
        'phone ' || nullif(regexp_replace(passenger_phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM deliveries
    WHERE passenger_id IS NOT NULL
), reach (passenger_id, reached) AS (
    SELECT passenger_id, passenger_id FROM contacts
    UNION
    SELECT reach.passenger_id, b.passenger_id
    FROM reach JOIN contacts a ON a.passenger_id = reached JOIN contacts b ON b.contact = a.contact
)
SELECT passenger_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY passenger_id
