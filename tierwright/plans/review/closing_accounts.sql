-- The accounts of the `closing` mail plan, with their stored values and the notes of the campaign before.
WITH known AS {{valid_campaigns}}, notes AS (
    SELECT dataset, accountnumber, map_from_entries(list((kpi_cd, kpi_log))) AS prior_notes
    FROM kpi_history JOIN known USING (campaign)
    WHERE n + 1 = (SELECT n FROM closing JOIN known USING (campaign)) GROUP BY ALL
)
SELECT *, coalesce(loatoassign = 3 OR (loatoassign > 3 AND place = 3), false) AS is_due,
       if(cycle >= 5, 'newcomer', if(is_due, 'reviewed', 'carried')) AS treatment
FROM {{placed_accounts}} JOIN closing USING (mailplan) JOIN known USING (campaign)
LEFT JOIN {{stored_values}} USING (dataset, accountnumber)
LEFT JOIN notes USING (dataset, accountnumber)
WHERE status = 0
