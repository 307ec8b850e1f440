"""DuckDB SQL equivalents of the event vocabulary and training array plans."""

# Tokens are delimited by spaces, tabs, line feeds and all ASCII punctuation except the apostrophe.
_TOKEN_PATTERN = r"[^ \t\n!-&(-/:-@\[-`{-~]+"

_VOCABULARY_CTE = f"""
tokens AS (
    SELECT sequence_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS seat
    FROM (SELECT sequence_id, regexp_extract_all(lower(event_text), '{_TOKEN_PATTERN}') AS parts FROM used)
),
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, min((sequence_id, seat)))::INT AS token_id,
           count(*) AS token_count
    FROM tokens
    GROUP BY token
)"""

EVENT_VOCABULARY_SQL = (
    f"WITH used AS (FROM event_sequences), {_VOCABULARY_CTE} SELECT * FROM vocabulary"
)

EVENT_TRAINING_ARRAYS_SQL = f"""
WITH used AS (FROM event_sequences WHERE tag IN (0, 1)), {_VOCABULARY_CTE}
SELECT sequence_id, count(token_id)::INT AS token_count,
       list_resize(list(coalesce(token_id, 0) ORDER BY seat), 50, 0) AS token_ids,
       [1 - tag, tag] AS tag_one_hot
FROM used LEFT JOIN tokens USING (sequence_id) LEFT JOIN vocabulary USING (token)
GROUP BY sequence_id, tag
"""
