-- Each model's rows by label and verdict.
SELECT model_name,
       count(*) FILTER (NOT is_human AND score <= 0.5) AS bot_as_bot,
       count(*) FILTER (NOT is_human AND score > 0.5) AS bot_as_human,
       count(*) FILTER (is_human AND score <= 0.5) AS human_as_bot,
       count(*) FILTER (is_human AND score > 0.5) AS human_as_human,
       (bot_as_bot + human_as_human) / count(*) AS accuracy
FROM ${usable_scores}
GROUP BY model_name
