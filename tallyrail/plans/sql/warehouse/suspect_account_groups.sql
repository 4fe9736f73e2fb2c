WITH RECURSIVE links AS (
    SELECT * FROM payments WHERE status IN ('FRAUD_SUSPECT', 'FLAGGED_FOR_REVIEW')
),
edges (account_id, neighbour) AS (
    SELECT sender_account, receiver_account FROM links
    UNION
    SELECT receiver_account, sender_account FROM links
),
reached (account_id, origin) AS (
    SELECT account_id, account_id FROM edges
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (account_id) WHERE origin < neighbour
),
members AS (SELECT account_id, min(origin) AS group_id FROM reached GROUP BY account_id),
transactions AS (
    SELECT group_id, count(DISTINCT transaction_id) AS group_transactions
    FROM links
    JOIN members ON account_id = sender_account
    GROUP BY group_id
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_transactions
FROM members
JOIN transactions USING (group_id)
