-- Country, entity and job of each employee's latest line of the year (later delivery on ties).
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
SELECT employee_id, CAST(year(period) AS INTEGER) AS year, country, entity, job
FROM canonical
QUALIFY row_number() OVER (PARTITION BY employee_id, year(period) ORDER BY period DESC, row_id DESC) = 1
