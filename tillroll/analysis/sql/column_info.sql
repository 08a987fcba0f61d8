SELECT column_name, replace(replace(lower(info.type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    info.n_rows, info.non_null, info.n_rows - info.non_null AS n_nulls
FROM (
    SELECT {type: typeof(min(COLUMNS(*))), n_rows: count(*), non_null: count(COLUMNS(*))}
    FROM (SELECT * EXCLUDE (src_seq, loaded_at) FROM raw_sales)
) UNPIVOT (info FOR column_name IN (COLUMNS(*)))
