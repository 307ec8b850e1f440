"""DuckDB reference queries for the results computed from network outputs."""

_OUTPUTS_CTE = """
outputs AS (
    SELECT DISTINCT ON (layer, subject_id) * EXCLUDE activations, activations::DOUBLE[] AS v
    FROM encoder_outputs
    WHERE len([x FOR x IN activations IF isfinite(x)]) = len(activations)
)"""

_MATCHES_CTE = f"""
{_OUTPUTS_CTE},
vectors AS MATERIALIZED (FROM outputs WHERE len(v) = 32 AND (list_max(v) <> 0 OR list_min(v) <> 0)),
matches AS (
    SELECT i.subject_id AS image_id, p.subject_id AS prompt_id, p.prompt,
           list_cosine_similarity(i.v, p.v) AS cosine,
           exp(100 * cosine) / sum(exp(100 * cosine)) OVER (PARTITION BY i.subject_id) AS prob
    FROM vectors i JOIN vectors p ON i.layer = 'embedding' AND p.layer = 'prompt_embedding'
)"""

_GRAMS_CTE = f"""
{_OUTPUTS_CTE},
maps AS (
    FROM outputs WHERE least(height, width, channels) > 0 AND len(v) = height::HUGEINT * width * channels
),
entries AS (
    SELECT subject_id, layer, channels, len(v) AS size, unnest(v) AS x,
           (generate_subscripts(v, 1) - 1) // channels AS place,
           (generate_subscripts(v, 1) - 1) % channels AS channel
    FROM maps
    WHERE layer IN ('style_1', 'style_2', 'style_3', 'style_4', 'style_5')
),
grams AS (
    SELECT subject_id, layer, channels, size, list(total ORDER BY c, d) AS gram
    FROM (
        SELECT subject_id, layer, a.channels, a.size, a.channel AS c, b.channel AS d, sum(a.x * b.x) AS total
        FROM entries a JOIN entries b USING (subject_id, layer, place)
        GROUP BY ALL
    )
    GROUP BY subject_id, layer, channels, size
)"""

TEXT_IMAGE_MATCH_SQL = f"WITH {_MATCHES_CTE} SELECT * FROM matches"

BEST_IMAGE_PER_TEXT_SQL = f"""
WITH {_MATCHES_CTE}
SELECT prompt_id, prompt, image_id, prob
FROM matches
QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY round(prob, 9) DESC, image_id) = 1
"""

GRAM_MATRICES_SQL = (
    f"WITH {_GRAMS_CTE} SELECT subject_id, layer, channels, gram FROM grams"
)

STYLE_CONTENT_SCORE_SQL = f"""
WITH {_GRAMS_CTE},
renders AS (SELECT image_id, style_id, content_id FROM images WHERE folder = 'render'),
styled AS (
    SELECT image_id,
           list(
               list_sum([(p[1] - p[2]) ^ 2 FOR p IN list_zip(a.gram, b.gram)]) / (2 * a.size) ^ 2
               ORDER BY a.layer
           ) AS layer_losses
    FROM renders
    JOIN grams a ON a.subject_id = image_id
    JOIN grams b ON b.subject_id = style_id AND a.layer = b.layer AND a.channels = b.channels
    GROUP BY image_id
    HAVING count(*) = 5
)
SELECT image_id, layer_losses, list_sum(layer_losses) AS style_loss,
       list_sum([(p[1] - p[2]) ^ 2 FOR p IN list_zip(a.v, b.v)]) / 2 AS content_loss,
       0.3 * style_loss + content_loss AS total_loss
FROM styled
JOIN renders USING (image_id)
JOIN maps a ON a.subject_id = image_id AND a.layer = 'content'
JOIN maps b ON b.subject_id = content_id AND b.layer = 'content'
WHERE (a.height, a.width, a.channels) = (b.height, b.width, b.channels)
"""

ADVERSARIAL_LOSSES_SQL = f"""
WITH {_OUTPUTS_CTE},
samples AS (
    SELECT folder, v[1] AS z, greatest(z, 0) + ln(1 + exp(-abs(z))) AS softplus
    FROM outputs JOIN images ON image_id = subject_id
    WHERE layer = 'critic' AND len(v) = 1
)
SELECT count(*) FILTER (folder = 'photo') AS real_count, count(*) FILTER (folder = 'render') AS fake_count,
       avg(softplus - 0.95 * z) FILTER (folder = 'photo') AS real_loss,
       avg(softplus - 0.05 * z) FILTER (folder = 'render') AS fake_loss,
       avg(softplus - 0.95 * z) FILTER (folder = 'render') AS generator_loss
FROM samples
"""
