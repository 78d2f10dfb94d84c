-- Every word of the posts, rewritten one rule at a time.
WITH RECURSIVE forms AS (
    SELECT word, count(*) AS n_uses, word AS form, 0 AS n_rules,
           NOT regexp_matches(word, '[0-9_]') AS is_open
    FROM ${post_words}
    GROUP BY word
    UNION ALL
    SELECT word, n_uses, arg_min(rest || new_ending, rule_no), n_rules + 1, arg_min(go_on, rule_no)
    FROM (
        SELECT *, left(form, greatest(length(form) - cut_length, 0)) AS rest
        FROM forms JOIN stem_rules ON ends_with(form, ending)
        WHERE is_open AND (n_rules = 0 OR NOT intact_only)
    )
    WHERE regexp_matches(rest, '^([aeiouy].|[^aeiouy]([aeiouy].|.[aeiouy]))')
    GROUP BY word, n_uses, n_rules
)
SELECT word, arg_max(form, n_rules) AS stem, max(n_rules) AS n_rules, n_uses
FROM forms
GROUP BY word, n_uses
