"""DuckDB SQL equivalents of the dialogue plans."""


def tokenise_sql(text_expr: str) -> str:
    """Return a SQL expression that lowercases text, strips ASCII punctuation and splits on whitespace."""
    return f"regexp_extract_all(regexp_replace(lower({text_expr}), '[[:punct:]]', '', 'g'), '[^[:space:]]+')"


_PAIRS_CTE = (
    "pairs AS (FROM qa_pairs WHERE question IS NOT NULL AND answer IS NOT NULL)"
)
_WRAPPED_ANSWER = "'sos ' || answer || ' eos'"
_CORPUS_CTE = f"{_PAIRS_CTE}, corpus AS (SELECT DISTINCT unnest([question, {_WRAPPED_ANSWER}]) AS sentence FROM pairs)"

VOCABULARY_CTE = f"""
{_CORPUS_CTE},
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, token) + 1)::INT AS token_id, token,
           count(*) AS token_count
    FROM (SELECT unnest({tokenise_sql("sentence")}) AS token FROM corpus)
    GROUP BY token
    QUALIFY token_id < (SELECT count(*) FROM corpus)
)"""

_BATCHES_CTE = """
positions AS (
    SELECT epoch_no, batch_id, logits::DOUBLE[] AS z, list_max(z) AS peak, target_token::BIGINT + 1 AS seat,
           target_token > 0 AND seat <= len(z) AND len([v FOR v IN z IF isfinite(v)]) = len(z) AS counts
    FROM (SELECT DISTINCT * FROM token_outputs)
),
batches AS (
    SELECT epoch_no, batch_id, count(*) FILTER (counts) AS position_count,
           avg(CASE WHEN counts THEN peak - z[seat] + ln(list_sum([exp(v - peak) FOR v IN z])) END) AS loss,
           avg((list_position(z, peak) = seat)::INT) FILTER (counts) AS accuracy
    FROM positions
    GROUP BY epoch_no, batch_id
)"""

QA_DISTINCT_CORPUS_SQL = f"WITH {_CORPUS_CTE} SELECT * FROM corpus"

QA_VOCABULARY_SQL = f"WITH {VOCABULARY_CTE} SELECT * FROM vocabulary UNION ALL VALUES (0, '', 0), (1, '[UNK]', 0)"

QA_TRAINING_EXAMPLES_SQL = f"""
WITH {VOCABULARY_CTE},
texts AS (
    SELECT pair_id, part, {tokenise_sql("text")} AS words
    FROM (
        SELECT pair_id, unnest([question, 'sos ' || answer, answer || ' eos']) AS text,
               unnest([1, 2, 3]) AS part
        FROM pairs
    )
),
encoded AS (
    SELECT pair_id, part, list(coalesce(token_id, 1) ORDER BY seat) AS ids
    FROM (SELECT pair_id, part, unnest(words) AS token, generate_subscripts(words, 1) AS seat FROM texts)
    LEFT JOIN vocabulary USING (token)
    GROUP BY pair_id, part
)
SELECT pair_id, (row_number() OVER (ORDER BY pair_id) - 1) // 32 AS batch_no,
       list_resize(coalesce(first(ids) FILTER (part = 1), []), 100, 0) AS question_ids,
       list_resize(first(ids) FILTER (part = 2), 100, 0) AS decoder_ids,
       list_resize(first(ids) FILTER (part = 3), 100, 0) AS target_ids
FROM encoded
GROUP BY pair_id
"""

QA_SEQUENCE_MASKS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT pair_id, [(j >= asked)::INT FOR j IN range(100)] AS question_mask,
       [len([j FOR j IN range(100) IF j > i OR j >= fed])::INT FOR i IN range(100)] AS decoder_hidden
FROM (
    SELECT pair_id, len({tokenise_sql("question")}) AS asked, len({tokenise_sql("'sos ' || answer")}) AS fed
    FROM pairs
)
"""

QA_GREEDY_DECODE_SQL = f"""
WITH RECURSIVE
cued AS (SELECT *, coalesce({tokenise_sql("question")}[1], '') AS cue FROM qa_pairs WHERE question IS NOT NULL),
best AS MATERIALIZED (
    SELECT cue, token, successor
    FROM (
        SELECT cue, unnest(words[:-2]) AS token, unnest(words[2:]) AS successor
        FROM (SELECT cue, {tokenise_sql(_WRAPPED_ANSWER)} AS words FROM cued)
    )
    GROUP BY cue, token, successor
    QUALIFY row_number() OVER (PARTITION BY cue, token ORDER BY count(*) DESC, successor) = 1
),
walk AS (
    SELECT DISTINCT cue, 0 AS step, 'sos' AS token FROM cued
    UNION ALL
    SELECT cue, step + 1, successor FROM walk JOIN best USING (cue, token) WHERE token <> 'eos' AND step < 100
)
SELECT pair_id, "generated", token_count, ended
FROM cued
JOIN (
    SELECT cue, bool_or(token = 'eos') AS ended, (max(step) - ended::INT)::INT AS token_count,
           coalesce(string_agg(token, ' ' ORDER BY step) FILTER (step > 0 AND token <> 'eos'), '')
               AS "generated"
    FROM walk
    GROUP BY cue
) USING (cue)
"""

TOKEN_BATCH_METRICS_SQL = f"WITH {_BATCHES_CTE} SELECT * FROM batches"

TOKEN_EPOCH_METRICS_SQL = f"""
WITH {_BATCHES_CTE}
SELECT epoch_no, count(loss) AS batch_count, avg(loss) AS loss, avg(accuracy) AS accuracy
FROM batches
GROUP BY epoch_no
"""
