-- uses: document_words, placed_words
WITH windows AS (
    SELECT
        row_no,
        place AS start,
        string_agg(word, ' ') OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        ) AS passage
    FROM placed_words
    QUALIFY place + 34 <= n_words
),
removed AS (
    SELECT DISTINCT row_no, unnest(range(start, start + 35)) AS place
    FROM windows
    WHERE passage IN (SELECT passage FROM windows GROUP BY passage HAVING count(*) > 1)
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM placed_words
    ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM document_words
LEFT JOIN kept USING (row_no)
