"""DuckDB statements of what the corpus queries return, where SQL can state it. The tests compare them."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = rf"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars, coalesce(array_to_string({_WORDS_SQL}, ''), '') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised"""

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS chars, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(chars, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed QUALIFY len(five) = 5),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(chars, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 100 * n_symbols <= 30 * n_words
        AND 2 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) <= n_words
        AND 100 * len([word FOR word IN words IF regexp_full_match(word, '\PL*\p{{Lu}}{{2}}\P{{Ll}}*')]) <= 60 * n_words
        AND 100 * len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) <= 30 * n_words
        AND 1 - length(array_to_string(list_distinct(lines), '')) / length(array_to_string(lines, '')) <= 0.3 AS kept
FROM split LEFT JOIN covered USING (doc_id)"""

URL_VERDICTS = """
WITH rules(action, rule_host, rule_path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY 1 = row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC)"""
