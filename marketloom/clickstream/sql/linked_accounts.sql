-- Every account keeps taking the smallest name among the accounts it shares an address with.
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, ip_address FROM click_events WHERE customer_id IS NOT NULL AND ip_address IS NOT NULL
), labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses
    UNION ALL
    SELECT theirs.customer_id, min(changed.group_id)
    FROM labels changed
    JOIN uses mine ON mine.customer_id = changed.customer_id
    JOIN uses theirs ON theirs.ip_address = mine.ip_address
    JOIN recurring.labels known ON known.customer_id = theirs.customer_id AND changed.group_id < known.group_id
    GROUP BY theirs.customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_accounts, count(DISTINCT ip_address) AS group_addresses
    FROM labels JOIN uses USING (customer_id) GROUP BY group_id
)
SELECT customer_id, group_id, group_accounts, group_addresses FROM labels JOIN sizes USING (group_id)
