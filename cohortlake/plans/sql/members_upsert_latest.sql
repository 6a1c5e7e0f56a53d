SELECT member_id, group_id, city, member_status, joined, visited, delivery_no,
    min(delivery_no) OVER (PARTITION BY member_id, group_id) AS first_delivery
FROM members
WHERE member_id IS NOT NULL AND group_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY member_id, group_id
    ORDER BY delivery_no DESC, visited DESC NULLS LAST, joined DESC NULLS LAST,
        member_status DESC NULLS LAST, city DESC NULLS LAST
) = 1
