"""DuckDB SQL equivalents of the campaign plans."""

from modelyard.plans.sql_parts import each, finite_or_null, divide_half_even
from modelyard.sources.tables import CATEGORIES, PURCHASE_PRODUCTS

SENDS_CTE = r"""
sends AS (
    SELECT *, regexp_replace(file_name, '(_NOT)?_OPEN\.csv$', '') AS campaign,
           (NOT ends_with(file_name, '_NOT_OPEN.csv'))::INT AS opened
    FROM campaign_sends
    WHERE ends_with(file_name, '_OPEN.csv')
)"""

_PROFILES_CTE = f"""
profiles AS (
    SELECT row_id, member_id, s.email, full_name, coalesce(epaper = 1, false) AS opted_in,
           {each(finite_or_null("{0}") + " AS {0}", [*PURCHASE_PRODUCTS, "recency"])}
    FROM purchase_scores s LEFT JOIN members m ON s.email = m.email
    WHERE s.email IS NOT NULL
)"""


def _category_scores_sql(category: str) -> str:
    products = [product for product in PURCHASE_PRODUCTS if category in product]
    when_clauses = " ".join(
        f"WHEN {product} THEN '{product.split('_')[1]}'" for product in products
    )
    return f"""
    SELECT *, '{category}' AS category, coalesce(list_sum([{each("{0}", products)}]), 0) AS summed,
           least(greatest(5 * summed, 0), 100) AS open_prob,
           nullif(CASE greatest({each("{0}", products)}) {when_clauses} END, 'other') AS interested_product
    FROM profiles"""


_SCORED_CTE = f"{_PROFILES_CTE}, scored AS ({' UNION ALL '.join(map(_category_scores_sql, CATEGORIES))})"

_EXAMPLES_CTE = f"""
{SENDS_CTE}, {_SCORED_CTE},
all_examples AS (
    SELECT scored.*, send_id, campaign, opened, starts_with(campaign, '2024') AS trains
    FROM sends JOIN scored USING (email)
    WHERE recency IS NOT NULL
),
examples AS (SELECT * FROM all_examples WHERE category = 'news')"""

# Requires a ``ranked`` CTE with the example columns and a ``list`` column to partition by.
_LIFT_CTE = f"""
curve AS (
    SELECT *, {divide_half_even("10000 * cum_opens", "member_number")} AS points,
           points * total > 10000 * opens AS beats_base
    FROM (
        SELECT *, row_number() OVER best AS member_number, sum(opened) OVER best::BIGINT AS cum_opens,
               count(*) OVER (PARTITION BY list) AS total, sum(opened) OVER (PARTITION BY list) AS opens
        FROM ranked
        WINDOW best AS (PARTITION BY list ORDER BY open_prob DESC, row_id, send_id, member_id)
    )
),
summary AS (
    SELECT list, count(*) AS sample_size,
           {divide_half_even("10000 * sum(opened)", "count(*)")} / 100 AS base_rate,
           {divide_half_even("10000 * sum(beats_base::INT)", "count(*)")} / 100 AS performance,
           {divide_half_even("sum(points) - 10000 * sum(opened)", "count(*)")} / 100 AS increase_ratio,
           avg(((open_prob > 50)::INT = opened)::INT) AS accuracy
    FROM curve
    GROUP BY list
)"""

_LIST_COLUMNS = (
    "row_id, member_id, list_rank, full_name, email, interested_product, open_prob"
)
_ORDER_BY_OPEN_PROB = "ORDER BY open_prob DESC, row_id, member_id"

USER_PROFILES_SQL = f"WITH {_PROFILES_CTE} SELECT * FROM profiles"

CAMPAIGN_TRAINING_SET_SQL = f"""
WITH {_EXAMPLES_CTE}
SELECT send_id, row_id, member_id, campaign, if(trains, 'train', 'validate') AS side, opened,
       news_daily, news_weekly, news_audio, news_other, recency
FROM examples
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_EXAMPLES_CTE}
SELECT opened, count(*) AS example_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight,
       if(opened = 0, 1, (sum(count(*)) OVER () - count(*)) / count(*)) AS scale_weight
FROM examples
WHERE trains
GROUP BY opened
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_EXAMPLES_CTE},
outcomes AS (
    SELECT opened, (open_prob > 50)::INT AS predicted, (opened = predicted)::INT AS hit
    FROM examples
    WHERE NOT trains
),
rates AS (
    SELECT class_label,
           (SELECT coalesce(avg(hit), 0) FROM outcomes WHERE predicted = class_label) AS p,
           (SELECT coalesce(avg(hit), 0) FROM outcomes WHERE opened = class_label) AS r,
           (SELECT count(*) FROM outcomes WHERE opened = class_label) AS support
    FROM (SELECT opened AS class_label FROM outcomes UNION SELECT predicted FROM outcomes)
)
SELECT class_label, p AS class_precision, r AS class_recall, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
       support, (SELECT avg(hit) FROM outcomes) AS accuracy
FROM rates
"""

LIFT_CURVE_SQL = f"""
WITH {_EXAMPLES_CTE}, ranked AS (SELECT *, 0 AS list FROM examples WHERE NOT trains), {_LIFT_CTE}
SELECT send_id, row_id, member_id, member_number, open_prob, opened, cum_opens, points / 100 AS ratio,
       points / 100 - 100 * opens / total AS ratio_diff, beats_base
FROM curve
"""

LIFT_SUMMARY_SQL = f"""
WITH {_EXAMPLES_CTE},
ranked AS (SELECT *, unnest([campaign, '(all)']) AS list FROM examples WHERE NOT trains), {_LIFT_CTE}
SELECT list AS campaign, * EXCLUDE list FROM summary
"""

CANDIDATE_RANK_BLEND_SQL = f"""
WITH {_EXAMPLES_CTE},
rules AS (
    SELECT range::INT AS list, {list(CATEGORIES)}[range // 3 + 1] AS category, (4 + range % 3)::INT AS factor
    FROM range(9)
),
ranked AS (
    SELECT * REPLACE (least(greatest(factor * summed, 0), 100) AS open_prob)
    FROM all_examples JOIN rules USING (category)
    WHERE NOT trains
), {_LIFT_CTE},
blended AS (
    SELECT *,
           (7 * (rank() OVER (ORDER BY increase_ratio) + count(*) OVER (ORDER BY increase_ratio))
               + 3 * (rank() OVER (ORDER BY accuracy) + count(*) OVER (ORDER BY accuracy))) / 20 AS blend
    FROM rules LEFT JOIN summary USING (list)
)
SELECT list AS candidate_id, category, factor, increase_ratio, accuracy, blend,
       row_number() OVER (ORDER BY blend DESC, list) = 1 AS is_best
FROM blended
"""

AUDIENCE_THRESHOLD_SQL = f"""
WITH {_SCORED_CTE}
SELECT {_LIST_COLUMNS}
FROM (
    SELECT *, row_number() OVER ({_ORDER_BY_OPEN_PROB}) AS list_rank
    FROM scored
    WHERE category = 'news' AND opted_in AND recency < 1000 AND open_prob > 50
)
"""

AUDIENCE_HEADCOUNT_SQL = f"""
WITH {_SCORED_CTE}
SELECT {_LIST_COLUMNS}
FROM (
    SELECT *, row_number() OVER ({_ORDER_BY_OPEN_PROB}) AS list_rank
    FROM scored
    WHERE category = 'book' AND opted_in AND recency < 1000
)
WHERE list_rank <= 500
"""

REQUESTED_LISTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT request_id, {_LIST_COLUMNS}
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id {_ORDER_BY_OPEN_PROB}) AS list_rank
    FROM (SELECT DISTINCT * FROM audience_requests WHERE max_recency >= 0)
    JOIN scored ON category = product_category AND opted_in AND recency < max_recency
)
WHERE (list_method = 'threshold' AND min_open_prob >= 0 AND open_prob > min_open_prob)
   OR (list_method = 'headcount' AND list_rank <= num_people)
"""
