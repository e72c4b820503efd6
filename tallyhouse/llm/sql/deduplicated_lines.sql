WITH
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS lines FROM documents)),
windows AS (
    SELECT doc_id, place, line, lead(line, 1) OVER own AS second, lead(line, 2) OVER own AS third
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
later AS (
    SELECT doc_id, place,
           third IS NOT NULL
           AND row_number() OVER (PARTITION BY line, second, third ORDER BY doc_id, place) > 1 AS is_later
    FROM windows),
covered AS (
    SELECT doc_id, place,
           bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_covered
    FROM later),
-- A line without a word goes if the nearest lines with one go on both sides.
marked AS (
    SELECT doc_id, place, line,
           coalesce(last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY place)
                AND last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY place DESC),
                false) AS goes
    FROM lines LEFT JOIN covered USING (doc_id, place)),
cuts AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
           count(*) FILTER (goes AND NOT previous_goes) AS n_removed_spans,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM (SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS previous_goes FROM marked)
    GROUP BY doc_id)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
       coalesce(n_removed_spans, 0) AS n_removed_spans, cuts.text
FROM documents LEFT JOIN cuts USING (doc_id)
