WITH versions AS (
    SELECT DISTINCT secret_id, version_no, key_id, key_version,
           version_no = max(version_no) OVER (PARTITION BY secret_id) AS is_latest
    FROM secret_versions
), used AS (
    SELECT key_id, key_version, count(*) AS stored, count(*) FILTER (is_latest) AS latest
    FROM versions
    WHERE key_id IS NOT NULL AND key_version IS NOT NULL
    GROUP BY key_id, key_version
), listed AS (
    SELECT key_id, key_version, octet_length(key_bytes) = 32 AS is_usable,
           key_version = max(key_version) FILTER (octet_length(key_bytes) = 32) OVER (PARTITION BY key_id) AS is_current
    FROM crypto_keys
)
SELECT key_id, key_version, coalesce(stored, 0) AS stored_versions, coalesce(latest, 0) AS latest_versions,
       CASE WHEN is_current THEN 'current'
            WHEN is_usable THEN CASE WHEN stored IS NULL THEN 'unused' ELSE 'in_use' END
            ELSE CASE WHEN stored IS NULL THEN 'retired' ELSE 'lost' END
       END AS status
FROM listed
FULL JOIN used USING (key_id, key_version)
