WITH latest AS (
    SELECT * FROM secret_versions
    QUALIFY row_number() OVER (PARTITION BY secret_id ORDER BY version_no DESC) = 1
), aged AS (
    SELECT secret_id, version_no, s.key_id, s.key_version,
           (SELECT max(epoch_us(created_at)) FROM secret_versions) - epoch_us(k.created_at) AS micros
    FROM latest s
    LEFT JOIN crypto_keys k ON s.key_id = k.key_id AND s.key_version = k.key_version
)
SELECT * EXCLUDE micros, CAST(floor(micros / 86400e6) AS BIGINT) AS key_age_days,
       CASE WHEN micros IS NULL THEN 'no_key' WHEN micros > 2592000000000 THEN 'due' ELSE 'fresh' END AS status
FROM aged
