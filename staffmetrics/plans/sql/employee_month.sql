-- First delivered line of each employee-month with whole months since hire and since the post began.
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
, first_line AS (
    SELECT * FROM canonical
    QUALIFY row_number() OVER (PARTITION BY employee_id, period ORDER BY row_id) = 1
)
SELECT employee_id, period, country_code, country, age_range, gender, contract_type, hire_date, post_date, job, entity,
       CASE WHEN 12 * (year(period) - year(hire_date)) + month(period) - month(hire_date) < 0 THEN 0
            ELSE 12 * (year(period) - year(hire_date)) + month(period) - month(hire_date) END AS tenure_months,
       CASE WHEN 12 * (year(period) - year(post_date)) + month(period) - month(post_date) < 0 THEN 0
            ELSE 12 * (year(period) - year(post_date)) + month(period) - month(post_date) END AS months_in_current_post
FROM first_line
