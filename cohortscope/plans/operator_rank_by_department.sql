-- Top three operators by groups created within each department, ties kept.
WITH c AS (
    SELECT operate_user_id, count(*) AS cnt FROM group_log
    WHERE created >= TIMESTAMP '2026-01-01 00:00:00' AND group_type IN (1, 2)
    GROUP BY operate_user_id
), k AS (
    SELECT s.dep_id, d.dep_name, c.operate_user_id, c.cnt
    FROM c JOIN staff s ON c.operate_user_id = s.id AND s.user_status = 1
           JOIN department d ON s.dep_id = d.id
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY dep_id ORDER BY cnt DESC) AS INTEGER) AS rank FROM k
)
SELECT dep_id, dep_name, operate_user_id, cnt, rank FROM r WHERE rank <= 3
