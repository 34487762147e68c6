-- Absence days per employee and month; unreadable day counts count 0, negative corrections are kept.
WITH lines AS (
    SELECT regexp_replace(employee_code, '^\s+|\s+$', '', 'g') AS employee_id,
           coalesce(
               CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(regexp_extract(trim(absence_date), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%d/%m/%Y') AS DATE)
           ) AS absence_date,
           CASE WHEN regexp_matches(absence_days, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN CAST(trim(absence_days) AS DOUBLE) ELSE 0 END AS days
    FROM absence_lines
)
SELECT employee_id, CAST(date_trunc('month', absence_date) AS DATE) AS period, sum(days) AS absence_days
FROM lines
WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT') AND absence_date IS NOT NULL
GROUP BY employee_id, period
