WITH groups AS (SELECT group_id, min(created) AS created FROM interest_groups GROUP BY ALL)
SELECT delivery_no, count(*) AS row_count,
    count(members.group_id) - count(groups.group_id) AS unknown_group,
    count(*) FILTER (joined < created) AS joined_before_group,
    count(*) FILTER (visited < joined) AS visited_before_joined,
    count(*) FILTER (joined = TIMESTAMP '1970-01-01') AS joined_at_epoch
FROM members LEFT JOIN groups ON members.group_id = groups.group_id GROUP BY ALL
