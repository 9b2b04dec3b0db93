SELECT *, worked_on ->> 'folderId' AS folder_id
FROM current_time_entries
WHERE stopped_at > started_at
