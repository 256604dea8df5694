WITH complaints AS (
    SELECT * FROM counted_complaints
)
SELECT * FROM totals_by_institution
