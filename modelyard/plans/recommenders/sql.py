"""Brute-force DuckDB reference queries for the recommender results."""

from modelyard.plans.sql_parts import each, finite_or_null
from modelyard.sources.tables import ALL_PRODUCTS, PURCHASE_PRODUCTS

RATINGS_CTE = """
cells AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE isfinite(rating) GROUP BY ALL)"""

_FINITE_TEMPLATE = finite_or_null("{0}")
_ZERO_FILL_TEMPLATE = f"coalesce({_FINITE_TEMPLATE}, 0)"

_MERGED_CTE = f"""
merged AS (
    SELECT email, {each(f"max({_FINITE_TEMPLATE}) AS {{0}}", ALL_PRODUCTS)}, min({finite_or_null("recency")}) AS recency
    FROM (FROM purchase_scores UNION ALL BY NAME FROM register_scores)
    WHERE email <> ''
    GROUP BY email
)"""


def _neighbours_cte(entity: str, feature: str) -> str:
    return f"""
{RATINGS_CTE},
normed AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY {entity})) AS norm FROM cells),
neighbours AS (
    SELECT *,
           row_number() OVER (PARTITION BY {entity} ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
               AS neighbour_rank
    FROM (
        SELECT a.{entity}, b.{entity} AS neighbour_id,
               coalesce(sum(a.rating * b.rating) / nullif(max(a.norm * b.norm), 0), 0) AS similarity
        FROM normed a JOIN normed b ON a.{feature} = b.{feature} AND a.{entity} <> b.{entity}
        GROUP BY ALL
    )
    QUALIFY neighbour_rank <= 5
)"""


_MEANS_CTE = f"""
{_neighbours_cte("user_id", "item_id")},
means AS (
    SELECT n.user_id, theirs.item_id, count(*)::INT AS rater_count, avg(theirs.rating) AS mean_rating,
           CASE WHEN count(*) = max(n.total) THEN avg(theirs.rating) END AS strict_mean,
           count(own.rating) > 0 AS already_rated
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM neighbours) n
    JOIN cells theirs ON theirs.user_id = n.neighbour_id
    LEFT JOIN cells own ON own.user_id = n.user_id AND own.item_id = theirs.item_id
    GROUP BY n.user_id, theirs.item_id
)"""

USER_NEIGHBOURS_SQL = (
    f"WITH {_neighbours_cte('user_id', 'item_id')} SELECT * FROM neighbours"
)

ITEM_NEIGHBOURS_SQL = (
    f"WITH {_neighbours_cte('item_id', 'user_id')} SELECT * FROM neighbours"
)

NEIGHBOUR_RATINGS_SQL = f"""
WITH {_neighbours_cte("user_id", "item_id")}
SELECT n.user_id, neighbour_id, neighbour_rank, similarity, item_id, rating
FROM neighbours n JOIN cells ON cells.user_id = neighbour_id
"""

NEIGHBOUR_RATING_MEANS_SQL = f"WITH {_MEANS_CTE} SELECT * FROM means"

KNN_RECOMMEND_SQL = f"""
WITH {_MEANS_CTE}
SELECT user_id, item_id, mean_rating AS score,
       row_number() OVER (PARTITION BY user_id ORDER BY round(mean_rating, 9) DESC, item_id)::INT AS item_rank
FROM means
WHERE NOT already_rated
QUALIFY item_rank <= 5
"""

PRODUCT_SIMILARITY_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT row_id, {each(_ZERO_FILL_TEMPLATE + " AS {0}", PURCHASE_PRODUCTS)} FROM purchase_scores)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME product VALUE score
)
SELECT a.product AS product_a, b.product AS product_b,
       coalesce(sum(a.score * b.score) / nullif(sqrt(sum(a.score ^ 2) * sum(b.score ^ 2)), 0), 0)
           AS similarity
FROM cells a JOIN cells b USING (row_id)
GROUP BY ALL
"""

PROFILE_NEIGHBOURS_SQL = f"""
WITH vectors AS (
    SELECT row_id, [{each(_ZERO_FILL_TEMPLATE, PURCHASE_PRODUCTS)}] AS vector
    FROM purchase_scores
    WHERE list_dot_product(vector, vector) > 0
)
SELECT a.row_id, b.row_id AS neighbour_id, list_cosine_similarity(a.vector, b.vector) AS similarity,
       row_number() OVER (PARTITION BY a.row_id ORDER BY round(similarity, 9) DESC, b.row_id)::INT
           AS neighbour_rank
FROM vectors a JOIN vectors b ON a.row_id <> b.row_id
QUALIFY neighbour_rank <= 5
"""

MERGED_SCORES_SQL = f"WITH {_MERGED_CTE} SELECT * FROM merged"

OBSERVED_SCORES_SQL = f"""
WITH {_MERGED_CTE}
SELECT email, product, score, recency
FROM (UNPIVOT merged ON COLUMNS(* EXCLUDE (email, recency)) INTO NAME product VALUE score)
"""

_MINMAX_TEMPLATE = "({0} - min({0}) OVER ()) / coalesce(nullif(max({0}) OVER () - min({0}) OVER (), 0), 1) AS {0}"

SCORE_MINMAX_SQL = f"""
SELECT row_id, {each(_MINMAX_TEMPLATE, [*PURCHASE_PRODUCTS, "recency"])}
FROM (SELECT row_id, {each(_FINITE_TEMPLATE + " AS {0}", [*PURCHASE_PRODUCTS, "recency"])} FROM purchase_scores)
"""
