WITH labelled AS (
    SELECT id, coalesce(legislation, 'Not recorded') AS legislation, coalesce(outcome, 'Not recorded') AS outcome
    FROM raw_stop_and_search
), matrix AS (
    SELECT * FROM (SELECT DISTINCT legislation FROM labelled), (SELECT DISTINCT outcome FROM labelled)
)
SELECT legislation, outcome, count(id) AS searches, count(id) / sum(count(id)) OVER (PARTITION BY legislation) AS share
FROM matrix LEFT JOIN labelled USING (legislation, outcome)
GROUP BY legislation, outcome
