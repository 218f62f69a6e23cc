-- Wickets per year and kind of dismissal.
WITH d AS (SELECT DISTINCT * FROM db_deliveries)
SELECT CAST(year(m.match_date) AS INTEGER) AS year, w.kind, CAST(count(*) AS BIGINT) AS wickets
FROM db_wickets w JOIN d ON d.id = w.delivery_id JOIN db_overs v ON v.id = d.over_id
JOIN db_innings i ON i.id = v.inning_id JOIN db_matches m ON m.id = i.matches_id
GROUP BY 1, 2
