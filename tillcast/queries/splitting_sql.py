"""DuckDB SQL equivalents of the queries in :mod:`tillcast.queries.splitting` that need no random split assignment."""

_FILE_LINES_CTE = r"""
    lines AS (
        SELECT folder, file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS texts FROM fragment_files)
        WHERE lower(file_name) LIKE '%.csv'
    ),
    records AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
        FROM lines
    ),
    texts AS (
        SELECT r.folder, r.file_name, r.line_no,
            r.fields[list_position(h.fields, 'Familia')] AS family,
            r.fields[list_position(h.fields, 'Sucursal')] AS branch,
            r.fields[list_position(h.fields, 'ds')] AS day,
            TRY_CAST(r.fields[list_position(h.fields, 'y')] AS DOUBLE) AS number
        FROM records r JOIN records h ON h.folder = r.folder AND h.file_name = r.file_name AND h.line_no = 1
        WHERE r.line_no > 1 AND r.line <> ''
    ),
    typed AS (
        SELECT *, if(TRY_CAST(day AS DATE)::VARCHAR = day AND len(day) = 10, TRY_CAST(day AS DATE), NULL) AS ds,
            if(isfinite(number), number, NULL) AS y
        FROM texts
    )
"""

READ_SPLIT_FOLDERS = f"""
    WITH {_FILE_LINES_CTE}
    SELECT folder AS split, file_name, family, branch, ds, y FROM typed WHERE folder IN ('train', 'val', 'test')
"""

VALIDATE_FRAGMENT_FILES = f"""
    WITH {_FILE_LINES_CTE},
    sizes AS (SELECT folder, file_name, count(*) AS n FROM typed GROUP BY ALL),
    good AS (
        SELECT folder, file_name, count(*) AS n_good, count(DISTINCT (family, branch)) AS series,
            count(DISTINCT ds) AS days, max(ds) - min(ds) + 1 AS span, bool_and(ds >= previous) AS rising
        FROM (
            SELECT *, lag(ds) OVER (PARTITION BY folder, file_name ORDER BY line_no) AS previous FROM typed
            WHERE family IS NOT NULL AND branch IS NOT NULL AND ds IS NOT NULL AND y IS NOT NULL
        )
        GROUP BY ALL
    )
    SELECT folder, file_name, coalesce(n, 0) AS n_rows, n_rows - coalesce(n_good, 0) AS n_bad,
        coalesce(series, 0) AS n_series, coalesce(n_good - days, 0) AS n_repeated,
        coalesce(span - days, 0) AS n_missing, coalesce(rising, true) AS in_order,
        n_rows >= 100 AND n_series = 1 AND in_order AND n_bad = 0 AND n_repeated = 0 AND n_missing = 0 AS is_valid
    FROM fragment_files LEFT JOIN sizes USING (folder, file_name) LEFT JOIN good USING (folder, file_name)
    WHERE lower(file_name) LIKE '%.csv'
"""

SPLIT_COUNTS = """
    SELECT split, count(DISTINCT file_name) AS n_files, count(DISTINCT (family, branch)) AS n_series,
        count(*) AS n_rows, min(ds) AS first_ds, max(ds) AS last_ds, greatest(count(*) - 50, 0) AS pooled_windows,
        count(*) FILTER (place > 50) AS one_step_windows, count(*) FILTER (place > 34) AS multi_horizon_windows
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY ds) AS place FROM split_rows)
    GROUP BY split
"""

SPLIT_OVERLAP_AUDIT = """
    WITH train AS (SELECT * FROM split_rows WHERE split = 'train'),
    held_out AS (SELECT * FROM split_rows WHERE split <> 'train'),
    same_series AS (
        SELECT h.file_name, count(DISTINCT t.file_name) AS n_files, min(abs(h.ds - t.ds))::INT AS nearest
        FROM held_out h JOIN train t USING (family, branch) GROUP BY ALL
    ),
    marked AS (
        SELECT *, EXISTS (SELECT 1 FROM train t WHERE t.branch = h.branch AND t.ds = h.ds) AS shared,
            coalesce(ds > (SELECT max(ds) FROM train), true) AS later
        FROM held_out h
    )
    SELECT file_name, split, count(*) AS n_rows, coalesce(min(n_files), 0) AS same_series_files,
        min(nearest) AS nearest_train_days, count(*) FILTER (shared) AS same_branch_days,
        count(*) FILTER (later) AS days_after_train
    FROM marked LEFT JOIN same_series USING (file_name)
    GROUP BY file_name, split
"""
