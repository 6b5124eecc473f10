"""DuckDB SQL for request validation.

DuckDB's JSON parser is more lenient than the service: it accepts NaN and trailing commas, and
keeps the first value of a duplicate key. The unit tests cover those cases.
"""

from shelfcast.plans.ingest_sql import parse_finite_number, parse_date

PLAIN_DECIMAL_PATTERN = r"-?\d+(\.\d+)?"


def _json_number(document: str, path: str) -> str:
    text = f"json_extract_string({document}, '{path}')"
    return f"""
        if(json_type({document}, '{path}') = 'VARCHAR',
           {parse_finite_number(text, PLAIN_DECIMAL_PATTERN)}, {parse_finite_number(text)})
    """


PARSED_REQUESTS = f"""
    WITH documents AS (
        SELECT DISTINCT request_id, series_id, received_at, if(json_valid(body), body, NULL) AS doc
        FROM forecast_requests),
    fields AS (
        SELECT *, if(json_exists(doc, '$.horizon'), {_json_number("doc", "$.horizon")}, 1) AS asked,
               list_sort(list_transform(json_extract(doc, '$.history[*]'), lambda p, place: {{
                   'ds': {parse_date("json_extract_string(p, '$.ds')")},
                   'place': place,
                   'demand': {_json_number("p", "$.demand")}}})) AS points
        FROM documents)
    SELECT request_id, series_id, received_at, points,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(doc, '$.history') IS DISTINCT FROM 'ARRAY' THEN 'no_history'
                WHEN len(list_filter(points, lambda p: p.ds IS NULL OR p.demand IS NULL)) > 0
                THEN 'bad_point'
                WHEN (asked BETWEEN 1 AND 90 AND asked = floor(asked)) IS NOT TRUE
                THEN 'bad_horizon'
                WHEN len(points) = 0 THEN 'empty_history'
                WHEN len(points) < 28 THEN 'short_history' END AS error,
           try_cast(asked AS INT) AS horizon
    FROM fields
"""

VALID_REQUESTS = f"SELECT * FROM ({PARSED_REQUESTS}) WHERE error IS NULL"
