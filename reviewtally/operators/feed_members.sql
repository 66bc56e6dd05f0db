-- One row per feed document and top-level name, with the JSON kind and the content of its last value.
-- An empty document has one row with no name. Lines are first rewritten, token by token, as strict JSON.
WITH requoted AS MATERIALIZED (
    SELECT line_id, list_transform(
        regexp_extract_all(raw_line, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[\w$]+\s*:|,\s*[}\]]|[-+.\w]+|\S$$),
        lambda token: CASE
            WHEN token LIKE $$'%'$$
                THEN '"' || replace(replace(replace(token[2:-2], '\"', '"'), '"', '\"'), $$\'$$, $$'$$) || '"'
            WHEN token LIKE '_%:' THEN '"' || rtrim(token, E': \t') || '":'
            -- DuckDB would let trailing commas, NaN and Infinity pass.
            WHEN regexp_matches(token, '^(?is:,.|-?nan|-?inf)') THEN '?'
            ELSE token END
    ) AS tokens
    FROM feed_lines
),
valid AS MATERIALIZED (
    SELECT line_id,
           list_aggregate(tokens, 'string_agg', ' ') AS strict,
           list_aggregate(list_transform(tokens, lambda t: regexp_replace(t, '^-?\d.*', '"\0"')), 'string_agg', ' ')
               AS numbers_quoted
    FROM requoted
    WHERE tokens[1] = '{' AND json_valid(strict)
),
members AS (
    SELECT line_id, unnest(range(greatest(len(json_keys(strict)), 1))) AS place,
           unnest(json_keys(strict)) AS field_name,
           unnest(json_type(strict, '$.*')) AS type,
           unnest(json_extract(strict, '$.*')) AS value,
           unnest(json_extract_string(numbers_quoted, '$.*')) AS text
    FROM valid
)
SELECT line_id, field_name,
       CASE WHEN list_distinct(json_keys(value)) IN (['$oid'], ['$numberLong'], ['$date'], ['$numberDecimal'])
                THEN json_keys(value)[1]
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
            ELSE 'float' END AS kind,
       CASE WHEN kind LIKE '$%' THEN json_extract_string(value, '$.*')[-1]
            WHEN kind IN ('array', 'object') THEN CAST(value AS VARCHAR)
            ELSE text END AS content,
       json_type(value, '$.*')[-1] AS wrapped_type
FROM members
QUALIFY row_number() OVER (PARTITION BY line_id, field_name ORDER BY place DESC) = 1
