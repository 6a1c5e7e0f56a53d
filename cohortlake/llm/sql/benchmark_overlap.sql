WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL SELECT true, item_id, text FROM benchmark),
worded AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, is_item, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0),
places AS (
  SELECT row_no, is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM worded),
ahead AS (
  SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following_words
  FROM places),
windows AS MATERIALIZED (
  SELECT row_no, is_item, id, place, width, array_to_string(following_words[1:width], ' ') AS phrase
  FROM ahead JOIN widths ON place + width <= n AND (NOT is_item OR width = least(n, 10))),
hits AS (
  SELECT d.row_no, i.id AS item_id, unnest(range(d.place, d.place + d.width)) AS place
  FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item),
totals AS (
  SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
  FROM hits GROUP BY row_no)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (row_no) WHERE NOT is_item
