-- Games per team name, gender and year in matches with an outcome, D/L matches left out.
SELECT t.name, m.gender, CAST(year(m.match_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS games
FROM db_teams t JOIN db_outcomes o ON t.matches_id = o.matches_id JOIN db_matches m ON m.id = o.matches_id
WHERE NOT EXISTS (SELECT 1 FROM db_outcomes x WHERE x.matches_id = m.id AND x.method = 'D/L')
GROUP BY 1, 2, 3
