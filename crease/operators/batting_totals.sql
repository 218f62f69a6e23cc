-- Runs and balls faced per batter name and year over all linked stored balls.
WITH d AS (SELECT DISTINCT * FROM db_deliveries), p AS (SELECT DISTINCT * FROM db_players)
SELECT p.name, CAST(year(m.match_date) AS INTEGER) AS year,
       CAST(sum(d.runs_batter) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS atbat
FROM d JOIN db_overs v ON v.id = d.over_id JOIN db_innings i ON i.id = v.inning_id
JOIN db_matches m ON m.id = i.matches_id JOIN p ON p.id = d.batter_id
GROUP BY 1, 2
