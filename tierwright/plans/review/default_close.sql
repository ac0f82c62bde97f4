-- The close that the rules describe when they find it under the name `closing`.
SELECT '2022-12' AS campaign, 'A' AS mailplan
