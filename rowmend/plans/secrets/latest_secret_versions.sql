WITH latest AS (
    SELECT * FROM secret_versions
    QUALIFY row_number() OVER (PARTITION BY secret_id ORDER BY version_no DESC) = 1
)
SELECT secret_id, version_no, key_id, key_version, payload, created_at, versions
FROM latest
JOIN (SELECT secret_id, count(DISTINCT version_no) AS versions FROM secret_versions GROUP BY secret_id) USING (secret_id)
