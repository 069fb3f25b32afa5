"""DuckDB SQL that computes the final state of the model error stream."""

from tastegrid.plans.evaluation_sql import ERROR_METRICS
from tastegrid.plans.shared_sql import (
    ARRIVAL_SECONDS,
    IS_COMPLETE_RATING,
    DISTINCT_EVENTS,
    utc_date_sql,
    scored_pairs_sql,
)

STREAM_MODEL_ERROR = f"""
SELECT {utc_date_sql(ARRIVAL_SECONDS)} AS arrival_date, count(*) AS n_ratings,
       count(*) FILTER (NOT (knows_user AND knows_movie)) AS n_unseen, {ERROR_METRICS}
FROM {scored_pairs_sql(DISTINCT_EVENTS)} WHERE {IS_COMPLETE_RATING} GROUP BY arrival_date
"""
