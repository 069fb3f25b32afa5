"""The registry jobs in DuckDB SQL."""


def _json_string_sql(name: str) -> str:
    return f"CASE WHEN json_type(config, '$.{name}') = 'VARCHAR' THEN json_extract_string(config, '$.{name}') END"


def _json_number_sql(name: str) -> str:
    is_number = f"json_type(config, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN json_extract(config, '$.{name}')::DOUBLE END AS {name}"


_VALID_CONFIGS = rf"""(
    SELECT * REPLACE (
        coalesce(nullif(model_name, ''), 'SVD_Model_' || strftime(created_at, '%Y%m%d_%H%M%S')) AS model_name
    ) FROM (
        SELECT save_id, {_json_string_sql("created_at")} AS created_text, TRY_CAST(created_text AS TIMESTAMP) AS created_at,
               {_json_string_sql("model_name")} AS model_name, {_json_string_sql("model_dir")} AS model_dir,
               {_json_number_sql("model_version")}, {_json_number_sql("test_rmse")}, {_json_number_sql("test_mae")}
        FROM (SELECT save_id, CASE WHEN json_valid(config_json) THEN config_json END AS config FROM model_configs)
    )
    WHERE model_dir IS NOT NULL AND year(created_at) > 0
      AND regexp_full_match(created_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
)"""

MODEL_SAVE_LOAD = """
SELECT model_name, side, id, 2::DOUBLE AS model_version, global_mean, bias, factors FROM stored_models JOIN (
    SELECT model_name, 'user' AS side, user_id AS id, bias, factors FROM user_factors
    UNION ALL SELECT model_name, 'movie', movie_id, bias, factors FROM movie_factors
) USING (model_name)
"""

READ_MODEL_CONFIGS = f"""
SELECT save_id, created_at, replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_iso,
       model_name, model_version, model_dir, test_rmse, test_mae
FROM {_VALID_CONFIGS}
"""

UPSERT_MODEL_REGISTRY = f"""
SELECT model_dir, model_name, save_id, created_at, model_version, test_rmse, test_mae,
       count(*) OVER model AS n_saves, global_mean IS NOT NULL AS loadable
FROM {_VALID_CONFIGS} LEFT JOIN stored_models USING (model_dir, model_name)
WINDOW model AS (PARTITION BY model_dir, model_name) QUALIFY save_id = max(save_id) OVER model
"""
