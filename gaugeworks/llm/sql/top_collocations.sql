WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS ahead FROM pieces
), frequent AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM starts, range(1, 6) AS sizes(size)
    WHERE size <= len(ahead)
    GROUP BY ALL
    HAVING f >= 100
), inside AS (
    SELECT lang, words[i:j] AS words, max(f) AS longer
    FROM frequent, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent LEFT JOIN inside USING (lang, words)
    WHERE coalesce(longer, 0) < f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
