-- Balls carrying each extra type, and the runs it gave, per year.
WITH d AS (SELECT DISTINCT * FROM db_deliveries), x AS (SELECT DISTINCT * FROM db_extras)
SELECT CAST(year(m.match_date) AS INTEGER) AS year, x.extra_type,
       CAST(count(DISTINCT d.id) AS BIGINT) AS balls, CAST(sum(x.count) AS BIGINT) AS runs
FROM x JOIN d ON d.id = x.delivery_id JOIN db_overs v ON v.id = d.over_id
JOIN db_innings i ON i.id = v.inning_id JOIN db_matches m ON m.id = i.matches_id
GROUP BY 1, 2
