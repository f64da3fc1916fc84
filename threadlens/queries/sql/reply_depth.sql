-- Walking down from the roots never reaches a cycle.
WITH RECURSIVE placed AS (
    SELECT id, id AS root_id, 0 AS depth, coalesce(starts_with(parent_id, 't3_'), false) AS complete
    FROM latest_comments AS child
    ANTI JOIN latest_comments AS parent ON child.parent_id = 't1_' || parent.id
    UNION ALL
    SELECT child.id, root_id, depth + 1, complete
    FROM placed JOIN latest_comments AS child ON child.parent_id = 't1_' || placed.id
)
SELECT id, root_id, depth, coalesce(complete, false) AS complete
FROM latest_comments LEFT JOIN placed USING (id)
