, chain AS (
  WITH RECURSIVE walk(staff_id, ancestor_id, depth, seen) AS (
    SELECT staff_id, manager_id, 1, [staff_id] FROM stg_staffs WHERE manager_id IS NOT NULL
    UNION ALL
    SELECT w.staff_id, s.manager_id, w.depth + 1, list_append(w.seen, w.ancestor_id)
    FROM walk w JOIN stg_staffs s ON s.staff_id = w.ancestor_id
    WHERE s.manager_id IS NOT NULL
      AND NOT list_contains(list_append(w.seen, w.ancestor_id), s.manager_id)
      AND NOT list_contains(w.seen, w.ancestor_id))
  SELECT * FROM walk)
SELECT staff_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth
FROM chain WHERE staff_id <> ancestor_id GROUP BY staff_id, ancestor_id
