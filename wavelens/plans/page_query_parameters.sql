WITH q AS (
  SELECT page_id, string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&') AS pairs
  FROM index_pages
),
p AS (SELECT page_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS pos FROM q),
kv AS (
  SELECT page_id, pos,
    url_decode(replace(split_part(pair, '=', 1), '+', ' ')) AS name,
    url_decode(replace(substr(pair, strpos(pair, '=') + 1), '+', ' ')) AS value
  FROM p WHERE strpos(pair, '=') > 0
)
SELECT page_id, name, arg_max(value, pos) AS value
FROM kv
WHERE value IS NOT NULL AND trim(value) <> ''
GROUP BY page_id, name
