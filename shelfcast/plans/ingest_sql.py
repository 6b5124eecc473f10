"""DuckDB SQL for the ingestion, cleaning and data quality queries."""

from shelfcast.defaults import DEMAND_DRIVERS
from shelfcast.plans.common_sql import DAILY_DEMAND, FULL_ROWS, MART_ROWS

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parse_date(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"


def parse_finite_number(text: str, pattern: str = NUMBER_PATTERN) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


SCAN_SALES = "SELECT series_id, sale_date, units_sold FROM raw_sales"

RENAME_SERIES = "SELECT series_id, sale_date AS ds, units_sold AS demand FROM raw_sales"

STAGE_SALES = """
    SELECT series_id, sale_date AS ds, units_sold::DOUBLE AS demand
    FROM raw_sales WHERE units_sold IS NOT NULL
"""

DAILY_SERIES = """
    SELECT series_id, sale_date AS ds, sum(units_sold)::DOUBLE AS demand, count(*) AS n_rows
    FROM raw_sales WHERE sale_date IS NOT NULL GROUP BY ALL
"""

VALIDATED_LINES = rf"""
    WITH texts AS (
        SELECT file_id,
               regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM sales_files),
    lines AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_number
        FROM texts),
    records AS (
        SELECT *, list_transform(string_split(line, ','),
                                 lambda f: regexp_replace(trim(f, ' '), '^"(.*)"$', '\1')) AS fields
        FROM lines WHERE trim(line, ' ') != ''),
    headers AS (
        SELECT file_id, min(line_number) AS header_line,
               lower(array_to_string(arg_min(fields, line_number), ',')) AS header
        FROM records GROUP BY file_id),
    files AS (
        SELECT file_id, series_id, header_line, if(header LIKE 'sale%', 1, 2) AS date_field,
               coalesce(header IN ('sale_date,units_sold', 'units_sold,sale_date'), false)
                   AS header_ok
        FROM sales_files LEFT JOIN headers USING (file_id)),
    fields AS (
        SELECT files.file_id, series_id, header_ok, line_number, line, len(fields) AS n_fields,
               fields[date_field] AS date_text, fields[3 - date_field] AS units_text
        FROM files LEFT JOIN records
          ON files.file_id = records.file_id AND line_number > if(header_ok, header_line, 0))
    SELECT *, {parse_date("date_text")} AS sale_date,
           try_cast(units_text AS DECIMAL(12, 2)) AS units_sold,
           CASE WHEN line IS NULL THEN if(header_ok, NULL, 'empty_file')
                WHEN NOT header_ok THEN 'bad_header'
                WHEN n_fields != 2 THEN 'field_count'
                WHEN date_text != '' AND sale_date IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(units_text, '(-?\d{{1,10}}(\.\d\d?)?)?') THEN 'bad_units'
           END AS reason,
           line IS NOT NULL AND reason IS NULL AS accepted
    FROM fields
"""

LATEST_FILE_LINES = f"""
    SELECT * FROM ({VALIDATED_LINES})
    WHERE file_id IN (
        SELECT arg_max(file_id, (landed_at, file_id)) FROM sales_files GROUP BY series_id)
"""

SALES_CSV_LOAD = f"""
    SELECT file_id, series_id, sale_date, units_sold FROM ({LATEST_FILE_LINES}) WHERE accepted
"""

SALES_QUARANTINE = f"""
    SELECT file_id, series_id, line_number, line, reason
    FROM ({LATEST_FILE_LINES}) WHERE reason IS NOT NULL
"""


def _parse_pasted_lines(lines_expr: str, line_filter: str) -> str:
    return rf"""
        WITH texts AS (SELECT *, {lines_expr} AS lines FROM pasted_histories),
        lines AS (
            SELECT paste_id, series_id, unnest(lines) AS line,
                   generate_subscripts(lines, 1)::INT AS line_number
            FROM texts),
        fields AS (
            SELECT *, regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g') AS date_text,
                   regexp_extract(split_part(line, ',', 2), '^\s*({NUMBER_PATTERN})', 1) AS demand_text
            FROM lines WHERE {line_filter})
        SELECT paste_id, series_id, line_number, {parse_date("date_text")} AS ds,
               {parse_finite_number("demand_text")} AS demand
        FROM fields
    """


CSV_INGEST = _parse_pasted_lines(
    "string_split(pasted_text, chr(10))", r"regexp_matches(line, '\S')"
)

PASTED_POINTS = _parse_pasted_lines(
    r"regexp_split_to_array(regexp_replace(ifnull(pasted_text, ''), '^\s+|\s+$', '', 'g'), '\n+')",
    "true",
)

CSV_EXPORT = """
    SELECT dataset, series_id, count(*) AS n_rows, count(*) - count(sale_date) AS n_null_dates,
           count(*) - count(units_sold) AS n_null_units,
           sum(units_sold)::DECIMAL(22, 2) AS total_units,
           min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM (SELECT 'sales' AS dataset, * FROM raw_sales
          UNION ALL SELECT 'sales_base', * FROM raw_sales WHERE sale_date < '2024-01-01'
          UNION ALL SELECT 'sales_drift', * FROM raw_sales WHERE sale_date >= '2024-01-01')
    GROUP BY ALL
"""

NORMALIZE_DATES = r"""
    SELECT reading_id, series_id, day AS ds, strftime(day, '%Y-%m-%d') AS ds_iso
    FROM (SELECT *, if(regexp_full_match(
                           ds, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?Z?)? *'),
                       try_cast(left(trim(ds), 10) AS DATE), NULL) AS day
          FROM daily_drivers)
"""

_TYPED_DRIVER_COLUMNS = ", ".join(
    f"{parse_finite_number(f'trim({name})')} AS {name}" for name in DEMAND_DRIVERS
)
_NON_NULL_DRIVER_COUNT = f"list_count([{', '.join(DEMAND_DRIVERS)}])"

COERCE_NUMERIC = f"""
    SELECT * EXCLUDE (n_given), (n_given - {_NON_NULL_DRIVER_COUNT})::INT AS n_unreadable
    FROM (SELECT reading_id, series_id, {_NON_NULL_DRIVER_COUNT} AS n_given, {_TYPED_DRIVER_COLUMNS} FROM daily_drivers)
"""

DAILY_READINGS = f"""
    SELECT series_id, ds, reading_id, {", ".join(DEMAND_DRIVERS)}
    FROM ({NORMALIZE_DATES}) JOIN ({COERCE_NUMERIC}) USING (reading_id, series_id)
    WHERE ds IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY series_id, ds)
"""

DROP_INCOMPLETE = f"SELECT * FROM ({DAILY_READINGS}) WHERE {_NON_NULL_DRIVER_COUNT} = 4"

NOT_NULL_CHECKS = f"""
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'raw_sales' AS table_name, unnest(['sale_date', 'units_sold']) AS column_name,
               count(*) AS n_rows,
               count(*) - unnest([count(sale_date), count(units_sold)]) AS failures
        FROM raw_sales
        UNION ALL
        SELECT 'features_mart', unnest(['ds', 'demand', 'lag_14']), count(*),
               count(*) - unnest([count(ds), count(demand), count(lag_14)])
        FROM ({MART_ROWS}))
"""

SERIES_READINESS = f"""
    WITH sold AS (
        SELECT series_id, count(*) AS n_all, count(sale_date) AS n_dated,
               count(units_sold) AS n_with_units, count(DISTINCT sale_date) AS days,
               min(sale_date) AS first_ds, max(sale_date) AS last_ds,
               bool_or(sale_date IS NOT NULL AND units_sold IS NOT NULL) AS has_demand
        FROM raw_sales GROUP BY ALL),
    repeated AS (SELECT series_id, count(*) AS n FROM ({DAILY_SERIES}) WHERE n_rows > 1 GROUP BY 1),
    featured AS (SELECT series_id, count(*) AS n FROM ({FULL_ROWS}) GROUP BY 1)
    SELECT series_id, series_catalog.series_id IS NOT NULL AS in_catalog,
           coalesce(n_all, 0) AS n_rows, coalesce(n_all - n_dated, 0) AS n_null_dates,
           coalesce(n_all - n_with_units, 0) AS n_null_units, coalesce(days, 0) AS n_days,
           first_ds, last_ds, coalesce(repeated.n, 0) AS n_multi_row_days,
           coalesce(last_ds - first_ds + 1 - days, 0) AS n_missing_days,
           coalesce(featured.n, 0) AS n_feature_rows,
           n_null_dates + n_null_units = 0 AS checks_passed, n_feature_rows >= 2 AS can_train,
           n_days >= 28 AND has_demand AS can_forecast
    FROM sold FULL JOIN series_catalog USING (series_id)
    LEFT JOIN repeated USING (series_id) LEFT JOIN featured USING (series_id)
"""

DAILY_SALES_UPSERT = f"""
    WITH winners AS (
        SELECT * RENAME (sale_date AS ds) FROM sales_corrections WHERE sale_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY series_id, sale_date ORDER BY issued_at DESC, correction_id DESC) = 1)
    SELECT series_id, ds, if(correction_id IS NULL, demand, units_sold::DOUBLE) AS demand,
           CASE WHEN correction_id IS NULL THEN 'raw' WHEN sold.ds IS NULL THEN 'inserted'
                ELSE 'updated' END AS origin,
           correction_id
    FROM ({DAILY_DEMAND}) sold FULL JOIN winners USING (series_id, ds)
    WHERE is_void IS NOT TRUE
"""
