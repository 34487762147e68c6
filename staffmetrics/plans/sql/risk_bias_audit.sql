-- builds on: attrition_risk
-- How often the score flags each group of four attributes, and how often rightly, over months with a known outcome.
, known AS (
    SELECT unnest([{'attribute': 'gender', 'value': gender}, {'attribute': 'age_range', 'value': age_range},
                   {'attribute': 'contract_type', 'value': contract_type}, {'attribute': 'country', 'value': country}], recursive := true),
           CASE WHEN risk_band = 'High' THEN 1.0 ELSE 0.0 END AS flagged, left_next_6m AS leaver
    FROM attrition_risk WHERE left_next_6m IS NOT NULL
)
SELECT attribute, coalesce(value, 'Unknown') AS "group", count(*) AS employee_months, CAST(sum(leaver) AS BIGINT) AS leavers,
       avg(leaver) AS leave_rate, avg(flagged) AS flagged_share, avg(flagged) FILTER (leaver = 1) AS caught_share,
       avg(flagged) FILTER (leaver = 0) AS false_alarm_share, avg(flagged) / nullif((SELECT avg(flagged) FROM known), 0) AS flagged_ratio
FROM known GROUP BY attribute, coalesce(value, 'Unknown')
