WITH looked_back AS (
    SELECT a.dataset, a.accountnumber, a.campaign, cycle, last_cycle, place, mark,
           if(cycle < 5, official, NULL) AS held, count(h.tier) > 0 AS reached_before
    FROM {{closing_accounts}} a
    LEFT JOIN {{recorded_tiers}} h
        ON h.dataset = a.dataset AND h.accountnumber = a.accountnumber AND h.tier >= official
       AND '2021-03' <= h.campaign AND reappcamp <= h.campaign AND h.campaign < a.campaign
    WHERE list_has_all(codes, ['CURR_CYCL_ID_NR', 'PRV_CYCL_ID_NR'])
    GROUP BY ALL
)
SELECT dataset, accountnumber, campaign,
       if(cycle >= 5, NULL,
          if(last_cycle >= 5 AND cycle < 5, held, if(place = 3, if(reached_before, NULL, held), mark))) AS kpi_value,
       NULL::VARCHAR AS kpi_log
FROM looked_back WHERE kpi_value IS DISTINCT FROM mark
