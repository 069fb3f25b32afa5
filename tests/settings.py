"""Spark config overrides that exercise large-scale code paths with small inputs."""

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.tastegrid.broadcast_bytes": 0,
}

SMALL_TASK_SETTINGS = {
    "spark.tastegrid.vectors_per_block": 16,
    "spark.tastegrid.movies_per_block": 25,
    "spark.tastegrid.entries_per_tile": 90,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

LARGE_SCALE_SETTINGS = NO_BROADCAST_SETTINGS | SMALL_TASK_SETTINGS

NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/Los_Angeles"}
