-- builds on: employee_month, leave_label, training_monthly
-- Yearly figures for every combination of four attributes; those of groups under five people are withheld.
, people AS (
    SELECT CAST(year(period) AS INTEGER) AS year, employee_id, period, coalesce(country, 'Unknown') AS country,
           coalesce(age_range, 'Unknown') AS age_range, coalesce(gender, 'Unknown') AS gender,
           coalesce(contract_type, 'Unknown') AS contract_type, left_next_6m, coalesce(training_hours, 0.0) AS hours
    FROM employee_month JOIN leave_label USING (employee_id, period) LEFT JOIN training_monthly USING (employee_id, period)
),
years AS (
    SELECT year, count(DISTINCT period) AS months, bool_or(left_next_6m IS NULL) AS unknown FROM people GROUP BY year
),
groups AS (
    SELECT year, country, age_range, gender, contract_type, count(DISTINCT employee_id) AS employees,
           count(*) AS lines, count(*) FILTER (left_next_6m = 1) AS leavers, sum(hours) AS hours
    FROM people GROUP BY year, CUBE (country, age_range, gender, contract_type)
)
SELECT year, country, age_range, gender, contract_type, employees < 5 AS withheld,
       CASE WHEN employees >= 5 THEN employees END AS employees,
       CASE WHEN employees >= 5 THEN lines / months END AS avg_headcount,
       CASE WHEN employees >= 5 AND NOT unknown THEN leavers / (lines / months) END AS turnover,
       CASE WHEN employees >= 5 THEN hours / (lines / months) END AS training_hours_per_head
FROM groups JOIN years USING (year)
