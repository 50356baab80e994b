-- Food names defined more than once, and whether the definitions differ as JSON values.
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
), canon AS (
  SELECT file_id, food_name,
         CAST(list_sort(json_keys(value)) AS VARCHAR) || '|' ||
         coalesce(json_type(value, '$.calories') || ':' || CASE WHEN json_type(value, '$.calories') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(value, '$.calories') AS DOUBLE) AS VARCHAR) ELSE CAST(json_extract(value, '$.calories') AS VARCHAR) END, '-') || '|' ||
         coalesce(json_type(value, '$.protein') || ':' || CASE WHEN json_type(value, '$.protein') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(value, '$.protein') AS DOUBLE) AS VARCHAR) ELSE CAST(json_extract(value, '$.protein') AS VARCHAR) END, '-') || '|' ||
         coalesce(json_type(value, '$.carbs') || ':' || CASE WHEN json_type(value, '$.carbs') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(value, '$.carbs') AS DOUBLE) AS VARCHAR) ELSE CAST(json_extract(value, '$.carbs') AS VARCHAR) END, '-') || '|' ||
         coalesce(json_type(value, '$.fat') || ':' || CASE WHEN json_type(value, '$.fat') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(value, '$.fat') AS DOUBLE) AS VARCHAR) ELSE CAST(json_extract(value, '$.fat') AS VARCHAR) END, '-') || '|' ||
         coalesce(json_type(value, '$.allergens') || ':' || CASE WHEN json_type(value, '$.allergens') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(value, '$.allergens') AS DOUBLE) AS VARCHAR) ELSE CAST(json_extract(value, '$.allergens') AS VARCHAR) END, '-') || '|' ||
         coalesce(json_type(value, '$.cuisine') || ':' || CASE WHEN json_type(value, '$.cuisine') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(json_extract(value, '$.cuisine') AS DOUBLE) AS VARCHAR) ELSE CAST(json_extract(value, '$.cuisine') AS VARCHAR) END, '-') AS canonical
  FROM defs
)
SELECT food_name, count(*) AS definitions, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
       count(DISTINCT canonical) > 1 AS differs
FROM canon GROUP BY food_name HAVING count(*) > 1
