"""DuckDB queries for the corpus results that can be expressed in SQL, run on views named after the tables."""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) run
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""

WORD_OCCURRENCES_SQL = """
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""

# Reads a relation named ``occurrences``.
SPELLING_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, place, word[1:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), shortened AS (
    SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)
), pairs AS (
    SELECT a.word, b.word AS near FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened
), leaders AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS leader, max(n) AS leader_n
    FROM pairs JOIN words ON words.word = near GROUP BY pairs.word
), judged AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN leader_n >= 10 * n THEN leader END AS form,
           CASE WHEN leader_n >= 10 * n THEN leader_n END AS form_n
    FROM words LEFT JOIN leaders USING (word)
), rooted AS (
    SELECT word, word AS root FROM judged WHERE form IS NULL
    UNION ALL SELECT judged.word, root FROM judged JOIN rooted ON rooted.word = form
)
SELECT word, form, root, n, n_near, form_n FROM judged JOIN rooted USING (word)
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) FROM ({SPELLING_GROUPS_SQL})"
)

# Reads a relation named ``labelled``.
MINED_NEGATIVES_SQL = """
WITH rounded AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM labelled
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
           list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM rounded a JOIN rounded b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
QUALIFY rank <= 5
"""

HARD_NEGATIVES_SQL = f"WITH labelled AS (FROM embeddings) FROM ({MINED_NEGATIVES_SQL})"
