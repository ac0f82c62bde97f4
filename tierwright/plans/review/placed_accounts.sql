-- Accounts with a known org unit, under their trimmed number.
SELECT a.* REPLACE (ltrim(accountnumber, ' ') AS accountnumber), unitlevel, levelcode, status, mailplan
FROM accounts a JOIN org_units u ON u.dataset = a.dataset AND unitlevel = grouplevel AND levelcode = groupcode
