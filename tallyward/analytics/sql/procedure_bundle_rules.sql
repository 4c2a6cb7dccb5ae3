WITH contents AS (
    SELECT DISTINCT datasource || encounterid AS basket, procedurecode AS code FROM ${accepted_transactions}
),
subsets AS (
    SELECT [code] AS codes FROM contents
    UNION ALL
    SELECT [a.code, b.code] FROM contents AS a JOIN contents AS b USING (basket) WHERE a.code < b.code
    UNION ALL
    SELECT [a.code, b.code, c.code]
    FROM contents AS a JOIN contents AS b USING (basket) JOIN contents AS c USING (basket)
    WHERE a.code < b.code AND b.code < c.code
),
counted AS (
    SELECT codes, count(*) AS baskets, (SELECT count(DISTINCT basket) FROM contents) AS total
    FROM subsets GROUP BY codes HAVING count(*) >= 5
),
candidates AS (SELECT *, unnest(codes) AS consequent FROM counted WHERE baskets * 1000 >= total)
SELECT premise.codes AS antecedent, consequent, candidates.baskets AS basket_count,
    candidates.baskets / premise.baskets AS confidence, confidence / (outcome.baskets / outcome.total) AS lift
FROM candidates
JOIN counted AS premise ON premise.codes = [code FOR code IN candidates.codes IF code <> consequent]
JOIN counted AS outcome ON outcome.codes = [consequent]
WHERE confidence >= 0.25
