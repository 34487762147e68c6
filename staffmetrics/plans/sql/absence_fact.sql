-- Absence days per employee, month, panel country, entity, job and reason; the last delivered panel
-- line of the employee-month gives the attributes, the absence line's company stands in for a missing entity.
WITH lines AS (
    SELECT regexp_replace(employee_code, '^\s+|\s+$', '', 'g') AS employee_id,
           coalesce(
               CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE)
           ) AS absence_date,
           CASE WHEN regexp_matches(absence_days, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN greatest(CAST(trim(absence_days) AS DOUBLE), 0) ELSE 0 END AS days,
           nullif(nullif(nullif(regexp_replace(reason_group, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS rg,
           nullif(nullif(nullif(regexp_replace(reason_detail, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS rd,
           nullif(nullif(nullif(regexp_replace(company, '^\s+|\s+$', '', 'g'), ''), 'nan'), 'NaN') AS company
    FROM absence_lines
),
usable AS (
    SELECT employee_id, CAST(date_trunc('month', absence_date) AS DATE) AS period, year(absence_date) AS year,
           coalesce(rg, rd, 'Unknown') AS reason_group, coalesce(rd, 'Unknown') AS reason_detail, company, days
    FROM lines
    WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND absence_date IS NOT NULL AND company IS NOT NULL
),
panel AS (
    SELECT row_id, regexp_replace(employee_id, '^\s+|\s+$', '', 'g') AS employee_id,
           CAST(date_trunc('month', period) AS DATE) AS period, country, entity, job
    FROM staff_months
    WHERE period IS NOT NULL
),
last_line AS (
    SELECT p.* FROM panel p
    WHERE p.employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT')
      AND NOT EXISTS (SELECT 1 FROM panel q
                      WHERE q.employee_id = p.employee_id AND q.period = p.period AND q.row_id > p.row_id)
)
SELECT u.employee_id, u.period, u.year,
       coalesce(d.country, 'Unknown') AS country,
       coalesce(d.entity, u.company, 'Unknown') AS entity,
       coalesce(d.job, 'Unknown') AS job,
       u.reason_group, u.reason_detail, sum(u.days) AS total_absence_days
FROM usable u
LEFT JOIN last_line d ON d.employee_id = u.employee_id AND d.period = u.period
GROUP BY ALL
