"""DuckDB SQL equivalents of the queries in :mod:`tillcast.queries.preparation`."""

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""


def _parse_field(field: str) -> str:
    unquoted = f"""if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field})"""
    return f"if({unquoted} IN ('', 'NA', 'N/A', 'NaN', 'NULL'), NULL, {unquoted})"


PARSED_LINES_CTE = f"""
    fields AS (
        SELECT *, regexp_full_match(line, '{",".join([_CSV_FIELD_PATTERN] * 7)}') AS shaped,
            regexp_extract(line, '^{",".join([_CSV_FIELD_PATTERN] * 7)}$', ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7']) AS f
        FROM export_lines WHERE line_no > 1 AND line <> ''
    ),
    texts AS (
        SELECT file_name, line_no, shaped, {_parse_field("f.f2")} AS sold, {_parse_field("f.f3")} AS branch,
            {_parse_field("f.f4")} AS family, {_parse_field("f.f7")} AS amount
        FROM fields
    ),
    parsed AS (
        SELECT *, TRY_CAST(sold[1:10] AS DATE) AS ds, CASE
            WHEN NOT shaped THEN 'bad_shape'
            WHEN sold IS NOT NULL AND NOT coalesce(
                strftime(TRY_CAST(sold AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IN (sold, sold || ' 00:00:00'), false
            ) THEN 'bad_date'
            WHEN NOT regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?') THEN 'bad_amount'
            WHEN family IS NULL OR branch IS NULL OR sold IS NULL THEN 'null_key'
            ELSE 'ok' END AS status
        FROM texts
    )
"""


def daily_totals(condition: str = "true") -> str:
    """Build a subquery that aggregates raw sales matching ``condition`` into daily totals."""
    return f"""(
        SELECT family, branch, sold_at::DATE AS ds, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS y,
            count(*) AS n_lines
        FROM till_lines
        WHERE family IS NOT NULL AND branch IS NOT NULL AND sold_at IS NOT NULL AND {condition}
        GROUP BY ALL
    )"""


def days_with_runs(relation: str) -> str:
    """Build a gaps-and-islands subquery that labels daily rows by run. Date minus row number is constant per run."""
    return f"""(
        SELECT *, dense_rank() OVER (PARTITION BY family, branch ORDER BY island) - 1 AS fragment_id,
            count(*) OVER (PARTITION BY family, branch, island) AS run_days,
            count(*) OVER (PARTITION BY family, branch) AS series_days
        FROM (SELECT *, ds - row_number() OVER (PARTITION BY family, branch ORDER BY ds)::INT AS island FROM {relation})
    )"""


def catalog(relation: str) -> str:
    """Build a subquery that aggregates the daily rows in ``relation`` to one row per fragment."""
    return f"""(
        SELECT family, branch, fragment_id,
            row_number() OVER (PARTITION BY family, branch ORDER BY fragment_id) - 1 AS fragment_no,
            min(ds) AS start_ds, max(ds) AS end_ds, count(*) AS n_days, sum(y)::DECIMAL(22, 2) AS total_sales
        FROM {days_with_runs(relation)}
        WHERE series_days > 100 AND run_days >= 100
        GROUP BY family, branch, fragment_id
    )"""


EXPORT_SHAPE_PREVIEW = """
    SELECT file_name, len(data)::BIGINT AS n_rows, len(column_names)::INT AS n_columns, column_names,
        data[1:5] AS first_rows
    FROM (
        SELECT file_name, string_split(ltrim(min(line) FILTER (line_no = 1), chr(65279)), ',') AS column_names,
            coalesce(list(line ORDER BY line_no) FILTER (line_no > 1 AND line <> ''), []) AS data
        FROM export_lines GROUP BY file_name
    )
"""

LOAD_SALES_EXPORT = f"""
    WITH {PARSED_LINES_CTE}
    SELECT file_name, line_no, status, if(good, family, NULL) AS family, if(good, branch, NULL) AS branch,
        if(good, ds, NULL) AS ds, if(good, TRY_CAST(amount AS DOUBLE), NULL) AS amount
    FROM (SELECT *, status IN ('ok', 'null_key') AS good FROM parsed)
"""

PREPARE_DAILY_SERIES = f"""
    WITH {PARSED_LINES_CTE}
    SELECT family, branch, ds, round(coalesce(sum(TRY_CAST(amount AS DECIMAL(38, 12))), 0), 2)::DECIMAL(22, 2) AS y
    FROM parsed WHERE status = 'ok'
    GROUP BY family, branch, ds
    QUALIFY count(*) OVER (PARTITION BY family, branch) > 100
"""

PREPARE_FRAGMENTS = f"""
    SELECT family, branch, fragment_id, ds, y FROM {days_with_runs(daily_totals())}
    WHERE series_days > 100 AND run_days >= 100
"""

EXPORT_FRAGMENT_FILES = f"""
    SELECT family, branch, fragment_no, file_name, start_ds, end_ds, n_days, total_sales,
        count(*) OVER (PARTITION BY file_name) > 1 AS name_shared
    FROM (
        SELECT *, replace(family || '_' || branch || '_frag' || fragment_no || '.csv', ' ', '_') AS file_name
        FROM {catalog(daily_totals())}
    )
"""

DAILY_SALES = f"SELECT * FROM {daily_totals()}"

SERIES_COVERAGE = f"""
    SELECT family, branch, count(*) AS data_points, min(ds) AS first_ds, max(ds) AS last_ds,
        max(ds) - min(ds) + 1 - count(*) AS missing_days, count(*) > 100 AS eligible
    FROM {daily_totals()} GROUP BY family, branch
"""

DAY_GAPS_AND_RUNS = f"""
    SELECT family, branch, ds, row_number() OVER days - 1 AS pos, coalesce(ds - lag(ds) OVER days, 1)::INT AS gap,
        fragment_id, run_days
    FROM {days_with_runs("daily_history")}
    WINDOW days AS (PARTITION BY family, branch ORDER BY ds)
"""

FRAGMENT_CATALOG = f"SELECT * FROM {catalog('daily_history')}"

FRAGMENTS_ACROSS_SOURCES = f"""
    WITH combined AS (
        SELECT family, branch, ds, sum(y) AS y
        FROM (SELECT * FROM daily_history UNION ALL BY NAME SELECT * FROM {daily_totals()}) GROUP BY ALL
    )
    SELECT * FROM {catalog("combined")}
"""

STAGE_COUNTS = f"""
    WITH days AS {days_with_runs(daily_totals())},
    stages (stage, least_series_days, least_run_days) AS (
        VALUES ('daily', 0, 0), ('eligible', 101, 0), ('fragments', 101, 100)
    )
    SELECT 'raw' AS stage, count(*) AS n_rows, NULL::BIGINT AS n_series, NULL::BIGINT AS n_runs,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_sales
    FROM till_lines
    UNION ALL
    SELECT 'keyed', coalesce(sum(n_lines), 0)::BIGINT, count(DISTINCT (family, branch)), NULL,
        coalesce(sum(y), 0)::DECIMAL(22, 2)
    FROM days
    UNION ALL
    SELECT stage, count(ds), count(DISTINCT (family, branch)) FILTER (ds IS NOT NULL),
        count(DISTINCT (family, branch, fragment_id)) FILTER (ds IS NOT NULL), coalesce(sum(y), 0)::DECIMAL(22, 2)
    FROM stages LEFT JOIN days ON series_days >= least_series_days AND run_days >= least_run_days
    GROUP BY stage
"""

FRAGMENT_THRESHOLD_SWEEP = f"""
    WITH grid AS (SELECT *, unnest([35, 51, 100, 200, 456]) AS min_len FROM (SELECT unnest([1, 2, 3, 7]) AS max_gap)),
    days AS (
        SELECT *, ds - lag(ds) OVER (PARTITION BY family, branch ORDER BY ds) AS gap FROM {daily_totals()}
        QUALIFY count(*) OVER (PARTITION BY family, branch) > 100
    ),
    labelled AS (
        SELECT *, count(*) FILTER (gap > max_gap) OVER (PARTITION BY family, branch, max_gap ORDER BY ds) AS run
        FROM (SELECT *, unnest([1, 2, 3, 7]) AS max_gap FROM days)
    ),
    runs AS (SELECT family, branch, max_gap, run, count(*) AS n FROM labelled GROUP BY ALL)
    SELECT grid.max_gap, min_len, count(n) AS n_fragments,
        count(DISTINCT (family, branch)) FILTER (n IS NOT NULL) AS n_series, coalesce(sum(n), 0)::BIGINT AS n_days
    FROM grid LEFT JOIN runs ON runs.max_gap = grid.max_gap AND n >= min_len
    GROUP BY ALL
"""

SERIES_GAP_REPORT = f"""
    WITH gaps AS (
        SELECT family, branch, ds + 1 AS gap_start, lead(ds) OVER days - 1 AS gap_end, run_days AS run_before,
            lead(run_days) OVER days AS run_after
        FROM {days_with_runs("daily_history")}
        WINDOW days AS (PARTITION BY family, branch ORDER BY ds)
    )
    SELECT family, branch, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS missing_days, run_before, run_after,
        NOT EXISTS (
            SELECT 1 FROM daily_history d WHERE d.branch = gaps.branch AND d.ds BETWEEN gap_start AND gap_end
        ) AS branch_closed
    FROM gaps WHERE gap_end >= gap_start
"""

APPROX_HEAVY_SERIES = f"""
    SELECT family, branch, sum(n_lines)::BIGINT AS n_lines, sum(sum(n_lines)) OVER ()::BIGINT AS total_lines
    FROM {daily_totals()} days GROUP BY family, branch
    QUALIFY 500 * sum(days.n_lines) >= total_lines
"""

_NAMED_FIELDS = ", ".join(
    f"""{_parse_field(f"fields[list_position(names, '{header}')]")} AS {alias}"""
    for alias, header in {
        "family": "Familia",
        "branch": "Sucursal",
        "sold": "ds",
        "amount": "y",
    }.items()
)

PREPARE_DAILY_BY_HEADER = f"""
    WITH files AS (
        SELECT list_filter(regexp_split_to_array(body, '\\r?\\n'), lambda line: line <> '') AS lines
        FROM fragment_files WHERE lower(file_name) LIKE '%.csv'
    ),
    lines AS (SELECT string_split(replace(lines[1], '"', ''), ',') AS names, unnest(lines[2:]) AS line FROM files),
    shaped AS (
        SELECT names, regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1) AS fields
        FROM lines WHERE regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
    ),
    texts AS (
        SELECT {_NAMED_FIELDS} FROM shaped
        WHERE len(fields) = len(names) AND list_has_all(names, ['Familia', 'Sucursal', 'ds', 'y'])
    ),
    days AS (
        SELECT family, branch, TRY_CAST(sold[1:10] AS DATE) AS ds,
            coalesce(sum(TRY_CAST(amount AS DECIMAL(38, 18))), 0)::DECIMAL(22, 2) AS y
        FROM texts
        WHERE family IS NOT NULL AND branch IS NOT NULL
            AND strftime(TRY_CAST(sold AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IN (sold, sold || ' 00:00:00')
            AND coalesce(regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?'), true)
        GROUP BY ALL
    )
    SELECT * FROM days QUALIFY count(*) OVER (PARTITION BY family, branch) > 100
"""
