-- One summary row of the typed catalog.
WITH entries AS (
  -- every "name": {...} member of every catalog file, with its 1-based position in the file
  SELECT file_id, e.position, e.pair
  FROM catalog_files,
       LATERAL (SELECT unnest(m) AS pair, generate_subscripts(m, 1) AS position
                FROM (SELECT regexp_extract_all(content, '"((?:[^"\\]|\\.)*)"\s*:\s*(\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})', 0) AS m)) e
), defs AS (
  SELECT file_id, position,
         json_extract_string(CAST('[' || regexp_extract(pair, '^("(?:[^"\\]|\\.)*")', 1) || ']' AS JSON), '$[0]') AS food_name,
         CAST(regexp_extract(pair, ':\s*(\{.*\})\s*$', 1) AS JSON) AS value
  FROM entries
), typed AS (
  SELECT file_id, position, food_name,
         CASE WHEN json_type(value, '$.calories') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(value, '$.calories') AS DOUBLE)
              WHEN json_type(value, '$.calories') = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(value, '$.calories'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(json_extract_string(value, '$.calories'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS calories,
         CASE WHEN json_type(value, '$.protein') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(value, '$.protein') AS DOUBLE)
              WHEN json_type(value, '$.protein') = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(value, '$.protein'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(json_extract_string(value, '$.protein'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS protein,
         CASE WHEN json_type(value, '$.carbs') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(value, '$.carbs') AS DOUBLE)
              WHEN json_type(value, '$.carbs') = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(value, '$.carbs'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(json_extract_string(value, '$.carbs'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS carbs,
         CASE WHEN json_type(value, '$.fat') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(value, '$.fat') AS DOUBLE)
              WHEN json_type(value, '$.fat') = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(value, '$.fat'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(json_extract_string(value, '$.fat'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS fat,
         CASE WHEN json_type(value, '$.cuisine') = 'VARCHAR' THEN json_extract_string(value, '$.cuisine') ELSE '' END AS cuisine
  FROM defs
), catalog AS (
  SELECT food_name, calories, protein, carbs, fat, cuisine, lower(food_name) AS match_key
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY food_name ORDER BY file_id DESC, position DESC) = 1
)
SELECT count(*) AS total_foods, CAST(round(avg(CAST(calories AS DECIMAL(38, 9))), 1) AS DOUBLE) AS avg_calories,
       round(max(calories), 1) AS max_calories, round(min(calories), 1) AS min_calories
FROM catalog
