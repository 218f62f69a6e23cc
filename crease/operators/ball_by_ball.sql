-- Every stored ball linked through over, innings and match, with its batter's name.
WITH d AS (SELECT DISTINCT * FROM db_deliveries), p AS (SELECT DISTINCT * FROM db_players)
SELECT d.id AS delivery_id, d.batter_id, p.name AS batter_name, d.runs_batter, d.runs_extras,
       m.id AS match_id, CAST(year(m.match_date) AS INTEGER) AS match_year
FROM d JOIN db_overs v ON v.id = d.over_id JOIN db_innings i ON i.id = v.inning_id
JOIN db_matches m ON m.id = i.matches_id JOIN p ON p.id = d.batter_id
