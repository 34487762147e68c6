-- builds on: employee_year_roles, compensation_long
-- What each role is worth: its pay and, discounted, that of the roles its employees are in later, year after year.
, final_year AS (SELECT max(year) AS y FROM employee_year_roles),
pairs AS MATERIALIZED (
    SELECT a.country, a.job_norm, b.country AS next_country, b.job_norm AS next_job, count(*) AS n
    FROM employee_year_roles a LEFT JOIN employee_year_roles b ON b.employee_id = a.employee_id AND b.year = a.year + 1
    WHERE a.year < (SELECT y FROM final_year)
    GROUP BY ALL
),
leaving AS (
    SELECT country, job_norm, sum(n) AS seen, coalesce(sum(n) FILTER (next_job IS NULL), 0) / sum(n) AS share
    FROM pairs GROUP BY ALL
),
everywhere AS (SELECT coalesce(sum(n) FILTER (next_job IS NULL), 0) / sum(n) AS share FROM pairs),
latest_pay AS (
    SELECT country, job_norm, arg_max(average_total_compensation, year) AS pay
    FROM compensation_long WHERE average_total_compensation IS NOT NULL GROUP BY ALL
),
catalogue AS MATERIALIZED (
    SELECT r.country, r.job_norm, r.employees, l.seen,
           coalesce(l.share, (SELECT share FROM everywhere), 1.0) AS leave_share,
           coalesce(p.pay, (SELECT median(m.pay) FROM latest_pay m WHERE m.country = r.country), 0.0) AS pay
    FROM (SELECT country, job_norm, count(*) FILTER (year = (SELECT y FROM final_year)) AS employees
          FROM employee_year_roles GROUP BY ALL) r
    LEFT JOIN leaving l USING (country, job_norm) LEFT JOIN latest_pay p USING (country, job_norm)
),
shares AS MATERIALIZED (
    SELECT p.country, p.job_norm, next_country, next_job, n / seen AS share
    FROM pairs p JOIN leaving USING (country, job_norm) WHERE next_job IS NOT NULL
    UNION ALL
    SELECT country, job_norm, country, job_norm, 1 - leave_share FROM catalogue WHERE seen IS NULL
),
worth AS (
    WITH RECURSIVE years AS (
        SELECT 0 AS step, country, job_norm, pay AS amount FROM catalogue
        UNION ALL
        SELECT any_value(y.step) + 1, s.country, s.job_norm, sum(s.share * y.amount) / 1.05
        FROM years y JOIN shares s ON s.next_country = y.country AND s.next_job = y.job_norm
        WHERE y.step < 600
        GROUP BY s.country, s.job_norm
    )
    SELECT country, job_norm, sum(amount) AS value FROM years GROUP BY ALL
)
SELECT c.country, c.job_norm, c.employees, c.pay, coalesce(s.share, 0.0) AS stay_share, c.leave_share,
       w.value AS value_per_employee, c.employees * w.value AS total_value
FROM catalogue c JOIN worth w USING (country, job_norm)
LEFT JOIN shares s ON s.country = c.country AND s.job_norm = c.job_norm AND s.next_country = c.country AND s.next_job = c.job_norm
