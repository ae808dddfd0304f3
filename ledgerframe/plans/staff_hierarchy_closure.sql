-- Every ancestor of every user with the fewest steps; walks stop after as many steps as there
-- are users, which any shortest path fits in.
WITH RECURSIVE edge AS (
    SELECT u.user_name AS child, p.user_name AS parent
    FROM staff u JOIN staff p ON lower(rtrim(p.user_name)) = lower(rtrim(u.supervisor))
),
walk(user_name, ancestor, depth) AS (
    SELECT child, parent, 1 FROM edge
    UNION
    SELECT w.user_name, e.parent, w.depth + 1
    FROM walk w JOIN edge e ON e.child = w.ancestor
    WHERE w.depth < (SELECT count(*) FROM staff)
)
SELECT user_name, ancestor, CAST(min(depth) AS INTEGER) AS depth
FROM walk
GROUP BY user_name, ancestor
