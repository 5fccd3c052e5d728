WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS rows
    FROM documents
),
windows AS (
    SELECT doc_id, place, list(word) OVER eight AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) r(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(t.words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(rows) - len(list_distinct(rows)) AS n_dup_lines,
           coalesce(r.words, 0) AS n_repeat_words,
           length(regexp_replace(body, '[\x00-@\[-`{-\x7F]+', '', 'g')) AS letters,
           [
               n_words < 20,
               100 * n_repeat_words > 30 * n_words,
               4 * n_symbols > n_words,
               2 * n_dup_lines > len(rows),
               2 * length(regexp_replace(body, '[^A-Z]+', '', 'g')) > letters,
               2 * letters < word_chars,
               word_chars > 20 * n_words,
               2 * coalesce(list_max(map_values(list_histogram(t.words))), 0) > n_words,
               2 * len([l FOR l IN rows IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')])
                   > greatest(len(rows), 4)
           ] AS fails,
           [n FOR n IN range(1, 10) IF fails[n]] AS failed
    FROM texts t LEFT JOIN repeats r USING (doc_id)
)
SELECT * EXCLUDE (letters, fails, failed), fails[1] OR fails[2] AS base_failed,
       len(failed) = 0 AS kept,
       coalesce(list_sum([1 << (n - 1) FOR n IN failed]), 0)::BIGINT AS failure_bits,
       2 AS policy_version,
       coalesce(array_to_string(list_select([
           'too_short', 'repeated_passages', 'many_symbols', 'repeated_lines', 'shouting',
           'few_letters', 'overlong_words', 'one_word_dominates', 'cut_off_lines'
       ], failed), ','), '') AS reasons
FROM measured
