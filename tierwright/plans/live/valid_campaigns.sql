-- Every valid campaign, with its running number and its place in the year.
SELECT printf('%04d-%02d', y, m) AS campaign, (y * 12 + m)::INT AS n, m::INT AS month,
       ((m + 2) // 3)::INT AS quarter, ((m + 2) % 3 + 1)::INT AS place,
       printf('%04d-Q%d', y, (m + 2) // 3) AS period
FROM (SELECT i // 12 AS y, i % 12 + 1 AS m FROM range(120000) t(i))
