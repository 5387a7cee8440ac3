-- Member snapshots kept by the one-month retention at 2025-02-10 00:00 UTC.
SELECT * FROM members WHERE updated_date IS NULL OR updated_date >= TIMESTAMPTZ '2025-01-10 00:00:00+00'
