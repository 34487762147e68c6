-- builds on: leave_label
-- Lines of former employees that fall due five years after their last month; training lines with a certificate stay.
, people AS (
    SELECT employee_id AS person, CAST(max(period) + INTERVAL 60 MONTH AS DATE) AS erase_month
    FROM leave_label GROUP BY employee_id HAVING arg_max(coalesce(left_next_6m, 0), period) = 1
),
lines AS (
    SELECT 'staff_months' AS source_table, employee_id AS person FROM staff_months
    UNION ALL SELECT 'absence_lines', employee_code FROM absence_lines
    UNION ALL SELECT 'training_records', employee_code FROM training_records
    WHERE NOT starts_with(trim(regexp_replace(lower(coalesce(certifications, '')), '[^a-z0-9]+', ' ', 'g')), 'yes')
    UNION ALL SELECT 'quick_surveys', employee_ref FROM quick_surveys
    UNION ALL SELECT 'cold_surveys', employee_ref FROM cold_surveys
    UNION ALL SELECT 'appraisals', employee_ref FROM appraisals
)
SELECT p.erase_month, l.source_table, count(DISTINCT p.person) AS employees, count(*) AS lines
FROM lines l JOIN people p ON p.person = regexp_replace(l.person, '^\s+|\s+$', '', 'g')
GROUP BY ALL
