-- Worklist rows, each with a number of its own, the trimmed account number and the stored values.
SELECT row_number() OVER () AS entry, w.*, s.* EXCLUDE (dataset, accountnumber)
FROM (SELECT * REPLACE (ltrim(accountnumber, ' ') AS accountnumber), accountnumber AS padded FROM worklist) w
LEFT JOIN {{stored_values}} s USING (dataset, accountnumber)
