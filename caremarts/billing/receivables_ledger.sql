WITH versions AS (
    SELECT *, coalesce(if(claim_status = 'Pending', billed_amount, 0), 0) AS receivable,
        coalesce(paid_amount, 0) AS paid,
        lead(changed_at) OVER (
            PARTITION BY claim_id ORDER BY changed_at NULLS FIRST, update_id
        ) AS replaced_at
    FROM (SELECT * FROM claims UNION ALL BY NAME SELECT DISTINCT * FROM claim_updates)
), days AS (
    SELECT insurance_provider, ledger_date, sum(added) AS added, sum(released) AS released,
        sum(paid) AS paid_change
    FROM (
        SELECT insurance_provider, changed_at::DATE AS ledger_date, receivable AS added,
            0 AS released, paid
        FROM versions
        UNION ALL SELECT insurance_provider, replaced_at::DATE, 0, receivable, -paid
        FROM versions WHERE replaced_at IS NOT NULL
    )
    GROUP BY insurance_provider, ledger_date
), closed AS (
    SELECT *, sum(added - released) OVER (
        PARTITION BY insurance_provider ORDER BY ledger_date NULLS FIRST
    ) AS closing
    FROM days
)
SELECT insurance_provider, ledger_date, (closing - added + released)::DECIMAL(22, 2) AS opening,
    added::DECIMAL(22, 2) AS added, released::DECIMAL(22, 2) AS released,
    closing::DECIMAL(22, 2) AS closing, paid_change::DECIMAL(22, 2) AS paid_change
FROM closed
WHERE ledger_date IS NOT NULL
