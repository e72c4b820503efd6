SELECT row_id, field_number, target_table AS table_name, column_name,
       if(data_type = 'VARCHAR', 'too_long', 'out_of_range') AS problem
FROM (SELECT *, split_part(given, '.', 1) AS whole FROM staged_values)
WHERE data_type = 'VARCHAR' AND length(given) > max_length
    OR regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?') AND CASE data_type
        WHEN 'BIGINT' THEN try_cast(whole AS BIGINT) IS NULL
        WHEN 'INTEGER' THEN try_cast(whole AS INTEGER) IS NULL
        WHEN 'SMALLINT' THEN try_cast(whole AS SMALLINT) IS NULL
        WHEN 'DECIMAL(10,2)' THEN NOT regexp_full_match(whole, '-?0*[0-9]{1,8}') END
