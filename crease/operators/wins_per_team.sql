-- Wins per team name, gender and year in matches with an outcome, D/L matches left out.
SELECT w.name, m.gender, CAST(year(m.match_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS wins
FROM db_matches m JOIN db_outcomes o ON o.matches_id = m.id JOIN db_teams w ON w.id = m.winner_id
WHERE NOT EXISTS (SELECT 1 FROM db_outcomes x WHERE x.matches_id = m.id AND x.method = 'D/L')
GROUP BY 1, 2, 3
