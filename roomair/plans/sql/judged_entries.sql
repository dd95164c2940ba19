-- Each id's newest entry, and why it is refused, against a relation named register.
WITH taken AS (
    SELECT device_id, serial_number, verbose_name, object
    FROM {{accepted_entries}}
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
), claims AS (
    SELECT * FROM taken UNION ALL SELECT * FROM register
)
SELECT *,
       CASE WHEN EXISTS (FROM claims WHERE device_id != taken.device_id AND serial_number = taken.serial_number)
                THEN 'serial_number_taken'
            WHEN EXISTS (FROM claims WHERE device_id != taken.device_id AND verbose_name = taken.verbose_name)
                THEN 'verbose_name_taken' END AS refusal
FROM taken
