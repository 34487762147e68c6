-- builds on: employee_month, leave_label
-- Survival by entity and tenure: the product of the shares that stay at this and every shorter tenure.
, steps AS (
    SELECT coalesce(m.entity, 'Unknown') AS entity, m.tenure_months, count(*) AS at_risk, count(*) FILTER (l.left_next_6m = 1) AS leavers
    FROM employee_month m JOIN leave_label l USING (employee_id, period)
    WHERE m.hire_date IS NOT NULL AND l.left_next_6m IS NOT NULL
    GROUP BY ALL
)
SELECT s.entity, s.tenure_months, s.at_risk, s.leavers, product(1 - b.leavers / b.at_risk) AS survival
FROM steps s JOIN steps b ON b.entity = s.entity AND b.tenure_months <= s.tenure_months
GROUP BY ALL
