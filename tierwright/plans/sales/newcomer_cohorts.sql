WITH selling AS (FROM {{monthly_sales}} WHERE amount > 0), members AS (
    SELECT dataset, accountnumber, min(campaign) AS cohort, min(n) AS began,
           count(*) OVER (PARTITION BY dataset, min(n)) AS cohort_size
    FROM selling GROUP BY dataset, accountnumber
)
SELECT dataset, cohort, n - began AS age, count(*) AS sellers, sum(amount)::DECIMAL(18, 2) AS award_sales,
       cohort_size, count(*) / cohort_size AS retention
FROM selling JOIN members USING (dataset, accountnumber)
WHERE cohort >= '2021-03' GROUP BY dataset, cohort, age, cohort_size
