-- Balls, legal balls, runs conceded and bowler's wickets per bowler name and year.
WITH d AS (SELECT DISTINCT * FROM db_deliveries), p AS (SELECT DISTINCT * FROM db_players),
x AS (SELECT DISTINCT * FROM db_extras),
ball_extras AS (
  SELECT delivery_id,
         bool_or(extra_type IN ('wides', 'noballs')) AS illegal,
         sum(CASE WHEN extra_type IN ('byes', 'legbyes') THEN coalesce(count, 0) ELSE 0 END) AS byes
  FROM x GROUP BY 1
),
ball_wickets AS (
  SELECT delivery_id, count(*) AS wickets FROM db_wickets
  WHERE kind IS NULL OR kind NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
  GROUP BY 1
)
SELECT p.name, CAST(year(m.match_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS balls,
       CAST(count(*) FILTER (WHERE NOT coalesce(e.illegal, false)) AS BIGINT) AS legal_balls,
       CAST(sum(coalesce(d.runs_batter, 0) + coalesce(d.runs_extras, 0) - coalesce(e.byes, 0)) AS BIGINT)
         AS runs_conceded,
       CAST(coalesce(sum(bw.wickets), 0) AS BIGINT) AS wickets
FROM d JOIN db_overs v ON v.id = d.over_id JOIN db_innings i ON i.id = v.inning_id
JOIN db_matches m ON m.id = i.matches_id JOIN p ON p.id = d.bowler_id
LEFT JOIN ball_extras e ON e.delivery_id = d.id LEFT JOIN ball_wickets bw ON bw.delivery_id = d.id
GROUP BY 1, 2
