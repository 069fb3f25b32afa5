"""DuckDB reference queries for the ingestion jobs."""

from tastegrid.plans.shared_sql import ranked_averages_sql, leaderboard_tiers_sql
from tastegrid.sources.schemas import MOVIE_COLUMNS, RATING_COLUMNS, ColumnTypes


def _accepted_rows_sql(fields_sql: str, columns: ColumnTypes) -> str:
    """Build a subquery that keeps rows whose field list ``f`` matches the schema and adds the typed columns."""
    cast_exprs = []
    conditions = [f"len(f) = {len(columns)}"]
    for position, (name, data_type) in enumerate(columns.items(), start=1):
        field = f"f[{position}]"
        cast_exprs.append(f"TRY_CAST(nullif({field}, '') AS {data_type}) AS {name}")
        if data_type != "string":
            conditions.append(
                f"({field} = '' OR regexp_full_match({field}, '[+-]?[0-9]+') AND {name} IS NOT NULL)"
            )
    return f"(SELECT * FROM (SELECT *, {', '.join(cast_exprs)} FROM {fields_sql}) WHERE {' AND '.join(conditions)})"


_RATING_FIELDS = r"(SELECT dataset, string_split(regexp_replace(raw_line, '\r$', ''), chr(9)) AS f FROM rating_lines)"

# Decode Latin-1: each byte value equals its Unicode code point.
_MOVIE_FIELDS = r"""(
    SELECT line_id, string_split(regexp_replace(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''), '\r$', ''), '|') AS f
    FROM movie_lines
)"""

ACCEPTED_MOVIE_LINES = f"(SELECT * FROM {_accepted_rows_sql(_MOVIE_FIELDS, MOVIE_COLUMNS)} WHERE movie_id IS NOT NULL)"

INGEST_RATING_FILES = (
    f"SELECT * EXCLUDE (f) FROM {_accepted_rows_sql(_RATING_FIELDS, RATING_COLUMNS)}"
)

INGEST_CATALOG_FILE = f"SELECT * EXCLUDE (line_id, f) FROM {ACCEPTED_MOVIE_LINES}"

LEADERBOARDS_FROM_FILES = leaderboard_tiers_sql(
    ranked_averages_sql(
        ACCEPTED_MOVIE_LINES, f"({INGEST_RATING_FILES} WHERE dataset = 'rating')"
    )
)

INFER_FILE_SCHEMAS = rf"""
SELECT dataset, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(TRY_CAST(whole_number AS INT)) = count(value) THEN 'int'
            WHEN count(TRY_CAST(whole_number AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(*) - count(value) AS n_empty
FROM (
    SELECT *, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN value END AS whole_number FROM (
        SELECT dataset, unnest({list(RATING_COLUMNS)}) AS column_name, unnest([nullif(x, '') FOR x IN f]) AS value
        FROM {_RATING_FIELDS} WHERE len(f) = 4 AND f[1] <> 'user_id'
    )
) GROUP BY dataset, column_name
"""

EXPORT_JSON_RECORDS = """
SELECT json_object('movie_id', movie_id, 'title', title, 'user_id', user_id, 'rating', rating)::VARCHAR AS record
FROM movies JOIN ratings USING (movie_id)
"""
