-- uses: document_words, placed_words
WITH windows AS (
    SELECT
        row_no,
        place AS start,
        string_agg(word, ' ') OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
        ) AS passage
    FROM placed_words
    QUALIFY place + 7 <= n_words
),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT row_no, unnest(range(start, start + 8)) AS place
        FROM windows
        QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
    )
    GROUP BY row_no
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(text, '!')) AS n_exclamations,
        len([word FOR word IN words IF NOT regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')])
            AS n_letterless_words,
        len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_stutters
    FROM document_words
    LEFT JOIN repeats USING (row_no)
),
judged AS (
    SELECT
        *,
        (n_words < 20)::BIGINT
            + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
            + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
            + 8 * (100 * n_dup_lines > 50 * len(lines))::BIGINT
            + 16 * (word_chars < 2 * n_words OR word_chars > 12 * n_words)::BIGINT
            + 32 * (100 * n_letterless_words > 20 * n_words)::BIGINT
            + 64 * (100 * n_capitals > 40 * word_chars)::BIGINT
            + 128 * (100 * n_exclamations > 30 * n_words)::BIGINT
            + 256 * (100 * n_stutters > 25 * n_words)::BIGINT AS failure_bits
    FROM measured
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    failure_bits = 0 AS kept,
    failure_bits
FROM judged
