-- The entries of the device snapshots that may be loaded.
SELECT * FROM {{snapshot_entries}}
WHERE snapshot_id IN (SELECT snapshot_id FROM {{device_snapshot_check}} WHERE status = 'accepted')
