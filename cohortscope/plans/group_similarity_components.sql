-- Connected components of the day's groups linked by at least 20 shared users.
WITH RECURSIVE p AS (
    SELECT DISTINCT user_id, group_id FROM membership WHERE dt = '20260317' AND group_id IS NOT NULL
), nodes AS (SELECT DISTINCT group_id AS node FROM p),
links AS (
    SELECT a.group_id AS src, b.group_id AS dst FROM p a JOIN p b ON a.user_id = b.user_id AND a.group_id <> b.group_id
    GROUP BY a.group_id, b.group_id HAVING count(*) >= 20
), reach(node, label) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT l.dst, r.label FROM reach r JOIN links l ON r.node = l.src
), comp AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node AS group_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
