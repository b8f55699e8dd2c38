, d AS (SELECT DISTINCT * FROM model_runs WHERE stage IS NOT NULL)
SELECT model_name, stage, CAST(max(version) AS INTEGER) AS version, arg_max(run_id, version) AS run_id,
       arg_max(artifact_path, version) AS artifact_path, arg_max(logged_at, version) AS logged_at
FROM d GROUP BY model_name, stage
