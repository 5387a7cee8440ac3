-- Latest member snapshot per group at or before 2025-02-09 12:00 UTC; ties take the largest amount.
SELECT group_id, amount, updated_date FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) AS rn
  FROM members
  WHERE group_id IS NOT NULL AND amount IS NOT NULL AND updated_date IS NOT NULL
    AND updated_date <= TIMESTAMPTZ '2025-02-09 12:00:00+00'
) WHERE rn = 1
