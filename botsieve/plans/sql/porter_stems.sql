-- The Porter stem of each distinct word in "words", one step of the 1980 paper at a time.
-- A y that is a consonant is written Y, so the vowels are aeiouy and the measure is the number
-- of places where a consonant follows one.
WITH step_1a AS (
    SELECT word, regexp_replace(regexp_replace(
        word, '(^|[aeiouy])y', '\1Y', 'g'), '(?:(ss|i)es|([^s])s)$', '\1\2') AS form
    FROM (SELECT DISTINCT word FROM words)
), step_1b AS (
    SELECT word, regexp_replace(form, '(ed|ing)$', '') AS root, CASE
        WHEN regexp_matches(form, '[aeiouy][^aeiouy].*eed$') THEN form[:-2]
        WHEN form LIKE '%eed' OR root = form OR NOT regexp_matches(root, '[aeiouy]') THEN form
        WHEN regexp_matches(root, '(at|bl|iz)$') THEN root || 'e'
        WHEN lower(root[-1]) = lower(root[-2]) AND regexp_matches(root, '[^aeiouylsz]$')
            THEN root[:-2]
        WHEN regexp_full_match(root, '[^aeiouy]+[aeiouy][^aeiouywxY]') THEN root || 'e'
        ELSE root END AS result
    FROM step_1a
), step_1c AS (
    SELECT word, regexp_replace(result, '([aeiouy].*)[yY]$', '\1i') AS form FROM step_1b
), step_2 AS (
    SELECT word, MAP {
        'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
        'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
        'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
        'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'
    } AS endings,
    regexp_replace(form, '(' || array_to_string(map_keys(endings), '|') || ')$', '') AS root,
    if(regexp_matches(root, '[aeiouy][^aeiouy]'),
       concat(root, endings[form[length(root) + 1:]]), form) AS result
    FROM step_1c
), step_3 AS (
    SELECT word, regexp_replace(result, '(icate|ative|alize|iciti|ical|ful|ness)$', '') AS base,
           if(regexp_matches(base, '[aeiouy][^aeiouy]'),
              regexp_replace(result, '(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2'),
              result) AS form
    FROM step_2
), step_4 AS (
    SELECT word, regexp_replace(form, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent'
                                      || '|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1') AS root,
           if(regexp_matches(root, '([aeiouy][^aeiouy].*){2}'), root, form) AS result
    FROM step_3
), step_5a AS (
    SELECT word, if(regexp_matches(result, '[aeiouy][^aeiouy].*e$')
                    AND NOT regexp_full_match(result, '[^aeiouy]+[aeiouy][^aeiouywxY]e'),
                    result[:-2], result) AS form
    FROM step_4
)
SELECT word, CASE
    WHEN length(word) <= 2 THEN word
    WHEN form LIKE '%ll' AND regexp_matches(form, '([aeiouy][^aeiouy].*){2}')
        THEN replace(form[:-2], 'Y', 'y')
    ELSE replace(form, 'Y', 'y') END AS stem
FROM step_5a
