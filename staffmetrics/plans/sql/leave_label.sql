-- Did the employee vanish from the next six observed panel months?  Months absent for everyone are
-- skipped; the last six observed months are censored once there are at least six.
WITH typed AS (
    SELECT row_id,
           regexp_replace(employee_id, '^\s+|\s+$', '', 'g') AS employee_id,
           CAST(date_trunc('month', period) AS DATE) AS period,
           country, country_code, entity, job, age_range, gender, contract_type,
           coalesce(
               CAST(try_strptime(regexp_extract(trim(hire_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(hire_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%m/%d/%Y') AS DATE)
           ) AS hire_date,
           coalesce(
               CAST(try_strptime(regexp_extract(trim(post_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(post_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%m/%d/%Y') AS DATE)
           ) AS post_date
    FROM staff_months
),
canonical AS (
    SELECT * FROM typed
    WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND period IS NOT NULL
)
, panel AS (
    SELECT DISTINCT employee_id, period FROM canonical
),
months AS (
    SELECT period, row_number() OVER (ORDER BY period) AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT period FROM panel)
),
ranked AS (
    SELECT p.employee_id, p.period, m.r, m.n,
           lead(m.r) OVER (PARTITION BY p.employee_id ORDER BY m.r) AS next_r
    FROM panel p JOIN months m USING (period)
)
SELECT employee_id, period,
       CAST(CASE WHEN n >= 6 AND r > n - 6 THEN NULL
                 WHEN next_r IS NULL OR next_r - r > 6 THEN 1 ELSE 0 END AS INTEGER) AS left_next_6m
FROM ranked
