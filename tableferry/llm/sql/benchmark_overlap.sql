WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), item_runs AS (
  SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
    range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' '))) AS run
  FROM texts WHERE is_item AND len(words) > 0
), document_runs AS (
  SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
    unnest(list_transform(
      range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS run
  FROM texts JOIN (SELECT DISTINCT size FROM item_runs) ON size <= len(words) WHERE NOT is_item
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
  FROM document_runs JOIN item_runs USING (size, run)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
  count(DISTINCT item) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
  count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id WHERE NOT is_item GROUP BY id
