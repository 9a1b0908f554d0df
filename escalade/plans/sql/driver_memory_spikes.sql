WITH l AS (SELECT DISTINCT ON (run_id, seq) pipeline, run_id, seq, line FROM job_log_lines), b AS (SELECT pipeline, run_id, seq, regexp_extract(line, '^(?:\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} )?([A-Z]+) ([A-Za-z0-9_.$]+: .*)$', 2) AS body FROM l WHERE regexp_matches(line, '^(?:\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} )?([A-Z]+) ([A-Za-z0-9_.$]+: .*)$')), signals AS (SELECT pipeline, run_id, seq, 'shuffle_partitions' AS kind, 'shuffle ' || regexp_extract(body, '^ShufflePlanner: shuffle (\S+) partitions set to ([0-9]+(?:\.[0-9]+)?)$', 1) AS subject, CAST(TRY_CAST(regexp_extract(body, '^ShufflePlanner: shuffle (\S+) partitions set to ([0-9]+(?:\.[0-9]+)?)$', 2) AS DOUBLE) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^ShufflePlanner: shuffle (\S+) partitions set to ([0-9]+(?:\.[0-9]+)?)$') UNION ALL SELECT pipeline, run_id, seq, 'broadcast' AS kind, regexp_extract(body, '^BroadcastExchangeExec: broadcast of relation (.+) built, ([0-9]+(?:\.[0-9]+)?) MB$', 1) AS subject, CAST(TRY_CAST(regexp_extract(body, '^BroadcastExchangeExec: broadcast of relation (.+) built, ([0-9]+(?:\.[0-9]+)?) MB$', 2) AS DOUBLE) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^BroadcastExchangeExec: broadcast of relation (.+) built, ([0-9]+(?:\.[0-9]+)?) MB$') UNION ALL SELECT pipeline, run_id, seq, 'stage_attempt' AS kind, 'stage ' || regexp_extract(body, '^DAGScheduler: stage (\S+) attempt ([0-9]+(?:\.[0-9]+)?) submitted$', 1) AS subject, CAST(TRY_CAST(regexp_extract(body, '^DAGScheduler: stage (\S+) attempt ([0-9]+(?:\.[0-9]+)?) submitted$', 2) AS DOUBLE) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^DAGScheduler: stage (\S+) attempt ([0-9]+(?:\.[0-9]+)?) submitted$') UNION ALL SELECT pipeline, run_id, seq, 'task_failure' AS kind, 'stage ' || regexp_extract(body, '^TaskSetManager: lost task (\S+) in stage (\S+): (.*)$', 2) AS subject, CAST(NULL AS DOUBLE) AS value, CAST(regexp_extract(body, '^TaskSetManager: lost task (\S+) in stage (\S+): (.*)$', 3) AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^TaskSetManager: lost task (\S+) in stage (\S+): (.*)$') UNION ALL SELECT pipeline, run_id, seq, 'join_strategy' AS kind, 'join ' || regexp_extract(body, '^AdaptivePlanner: join (\S+) uses (\S+)$', 1) AS subject, CAST(NULL AS DOUBLE) AS value, CAST(regexp_extract(body, '^AdaptivePlanner: join (\S+) uses (\S+)$', 2) AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^AdaptivePlanner: join (\S+) uses (\S+)$') UNION ALL SELECT pipeline, run_id, seq, 'skew' AS kind, 'shuffle ' || regexp_extract(body, '^AdaptivePlanner: skewed partition (\S+) in shuffle (\S+) \(([0-9]+(?:\.[0-9]+)?) MB, median ([0-9]+(?:\.[0-9]+)?) MB\)$', 2) AS subject, CAST(TRY_CAST(regexp_extract(body, '^AdaptivePlanner: skewed partition (\S+) in shuffle (\S+) \(([0-9]+(?:\.[0-9]+)?) MB, median ([0-9]+(?:\.[0-9]+)?) MB\)$', 3) AS DOUBLE) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^AdaptivePlanner: skewed partition (\S+) in shuffle (\S+) \(([0-9]+(?:\.[0-9]+)?) MB, median ([0-9]+(?:\.[0-9]+)?) MB\)$') UNION ALL SELECT pipeline, run_id, seq, 'driver_memory' AS kind, 'driver' AS subject, CAST(TRY_CAST(regexp_extract(body, '^DriverMonitor: heap usage ([0-9]+(?:\.[0-9]+)?)%$', 1) AS DOUBLE) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^DriverMonitor: heap usage ([0-9]+(?:\.[0-9]+)?)%$') UNION ALL SELECT pipeline, run_id, seq, 'runtime' AS kind, 'run' AS subject, CAST(TRY_CAST(regexp_extract(body, '^JobRunner: run finished in ([0-9]+(?:\.[0-9]+)?) min$', 1) AS DOUBLE) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS detail FROM b WHERE regexp_matches(body, '^JobRunner: run finished in ([0-9]+(?:\.[0-9]+)?) min$')), pipes AS (SELECT DISTINCT pipeline FROM job_log_lines), hit AS (SELECT DISTINCT pipeline FROM (SELECT pipeline FROM signals WHERE kind = 'driver_memory' AND value >= 85)) SELECT p.pipeline, h.pipeline IS NOT NULL AS flagged FROM pipes p LEFT JOIN hit h ON h.pipeline = p.pipeline
