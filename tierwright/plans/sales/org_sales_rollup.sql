WITH RECURSIVE subtrees AS (
    SELECT dataset, unitlevel AS top_level, levelcode AS top_code, unitlevel, levelcode FROM org_units
    UNION
    SELECT s.dataset, top_level, top_code, u.unitlevel, u.levelcode
    FROM subtrees s JOIN org_units u
        ON u.dataset = s.dataset AND parentlevel = s.unitlevel AND parentcode = s.levelcode
)
SELECT dataset, top_level AS unitlevel, top_code AS levelcode,
       count(DISTINCT (subtrees.unitlevel, subtrees.levelcode))::INT AS unit_count,
       count(*) FILTER (removalreason = 0) AS active_accounts,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS award_sales
FROM subtrees
LEFT JOIN {{placed_accounts}} USING (dataset, unitlevel, levelcode)
LEFT JOIN (FROM {{quarterly_sales}} WHERE period = '2022-Q3') USING (dataset, accountnumber)
GROUP BY dataset, top_level, top_code
