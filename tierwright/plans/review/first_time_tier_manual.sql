WITH looked_back AS (
    SELECT entry, q.dataset, q.accountnumber, currcamp, cycle, official, mark, count(h.tier) > 0 AS reached_before
    FROM {{queued_accounts}} q
    LEFT JOIN {{recorded_tiers}} h
        ON h.dataset = q.dataset AND h.accountnumber = q.accountnumber AND h.tier >= official
       AND '2021-03' <= h.campaign AND reappcamp <= h.campaign AND h.campaign < lastcampend
    GROUP BY ALL
)
SELECT dataset, accountnumber, currcamp AS campaign,
       if(cycle >= 5, NULL, if(reached_before, mark, official)) AS kpi_value, NULL::VARCHAR AS kpi_log
FROM looked_back WHERE kpi_value IS DISTINCT FROM mark
