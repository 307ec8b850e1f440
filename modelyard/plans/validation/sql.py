"""DuckDB SQL for cross-validation fold assignments."""

from modelyard.plans.sql_parts import divide_half_even

_ALL_ROWS_CTE = "used AS (SELECT sequence_id, device_id, tag FROM event_sequences)"
_TAGGED_ROWS_CTE = "used AS (SELECT sequence_id, device_id, tag FROM event_sequences WHERE tag IS NOT NULL)"

_KFOLD_CTE = "plain AS (SELECT *, (ntile(5) OVER (ORDER BY sequence_id) - 1)::INT AS fold FROM used)"

_GROUP_KFOLD_CTE = """
devices AS MATERIALIZED (
    SELECT device_id, count(*) AS size,
           row_number() OVER (ORDER BY count(*) DESC, device_id NULLS FIRST) AS turn
    FROM used
    GROUP BY device_id
),
dealt(turn, fold, loads) AS (
    SELECT 0::BIGINT, 0, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT turn, lightest - 1, [loads[f] + if(f = lightest, size, 0) FOR f IN range(1, 6)]
    FROM (
        SELECT devices.turn, size, loads, list_position(loads, list_min(loads)) AS lightest
        FROM dealt JOIN devices ON devices.turn = dealt.turn + 1
    )
),
grouped AS (
    SELECT used.*, fold
    FROM used JOIN devices ON used.device_id IS NOT DISTINCT FROM devices.device_id JOIN dealt USING (turn)
)"""

_STRATIFIED_KFOLD_CTE = """
listed AS (
    SELECT *, (row_number() OVER (ORDER BY opening, sequence_id) - 1) % 5 AS card,
           row_number() OVER (PARTITION BY tag ORDER BY sequence_id) AS seat
    FROM (SELECT *, min(sequence_id) OVER (PARTITION BY tag) AS opening FROM used)
),
stratified AS (
    SELECT sequence_id, device_id, tag, fold
    FROM listed
    JOIN (
        SELECT tag, card::INT AS fold, row_number() OVER (PARTITION BY tag ORDER BY card) AS seat FROM listed
    ) USING (tag, seat)
)"""


def _shares(assignments_cte: str, column: str, by: str = "") -> str:
    return f"""
SELECT * EXCLUDE side_rows, {divide_half_even("10000 * row_count", "side_rows")} / 100 AS share_percent
FROM (
    SELECT {by} viewed::INT AS fold, side, {column}, count(*) AS row_count,
           sum(count(*)) OVER (PARTITION BY {by} viewed, side) AS side_rows
    FROM (
        SELECT *, if(fold = viewed, 'test', 'train') AS side
        FROM (SELECT *, unnest(range(5)) AS viewed FROM {assignments_cte})
    )
    GROUP BY {by} viewed, side, {column}
)"""


KFOLD_SQL = f"WITH {_ALL_ROWS_CTE}, {_KFOLD_CTE} SELECT sequence_id, fold FROM plain"

GROUP_KFOLD_SQL = f"WITH RECURSIVE {_ALL_ROWS_CTE}, {_GROUP_KFOLD_CTE} SELECT sequence_id, device_id, fold FROM grouped"

STRATIFIED_KFOLD_SQL = f"WITH {_TAGGED_ROWS_CTE}, {_STRATIFIED_KFOLD_CTE} SELECT sequence_id, tag, fold FROM stratified"

FOLD_BALANCE_REPORT_SQL = f"""
WITH RECURSIVE {_TAGGED_ROWS_CTE}, {_KFOLD_CTE}, {_GROUP_KFOLD_CTE}, {_STRATIFIED_KFOLD_CTE},
schemes AS (
    FROM (
        SELECT 'plain' AS scheme, * FROM plain
        UNION ALL SELECT 'group', * FROM grouped
        UNION ALL SELECT 'stratified', * FROM stratified
    )
)
{_shares("schemes", "tag", by="scheme,")}
"""

FOLD_DEVICE_SHARES_SQL = f"WITH RECURSIVE {_ALL_ROWS_CTE}, {_GROUP_KFOLD_CTE} {_shares('grouped', 'device_id')}"

TAG_COUNTS_SQL = (
    f"WITH {_TAGGED_ROWS_CTE} SELECT tag, count(*) AS row_count FROM used GROUP BY tag"
)
