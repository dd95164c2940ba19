WITH entries AS (
    SELECT *, object ->> 'softwareVersion' AS software_version FROM {{accepted_entries}}
), marked AS (
    SELECT *, (serial_number, verbose_name, software_version)
                  IS DISTINCT FROM lag((serial_number, verbose_name, software_version))
                  OVER (PARTITION BY device_id ORDER BY fetched_at, snapshot_id) AS changed
    FROM entries
), versions AS (
    SELECT device_id, version, serial_number, verbose_name, software_version,
           min(fetched_at) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *, (sum(changed::INT) OVER (PARTITION BY device_id ORDER BY fetched_at, snapshot_id))::INT AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY device_id ORDER BY version) AS valid_to FROM versions
