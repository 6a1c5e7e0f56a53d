SELECT country, state, city, member_id, group_id, joined
FROM members WHERE state <> 'ca' AND city <> 'Chicago Park'
