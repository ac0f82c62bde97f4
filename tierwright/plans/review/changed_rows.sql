SELECT dataset, accountnumber, official AS official_tier, stored['ACHVD_SGMT_LVL_CD'] AS achieved_tier,
       official_tier IS NOT NULL AND achieved_tier IS NOT NULL AS both_known
FROM {{stored_values}} WHERE official_tier IS DISTINCT FROM achieved_tier
