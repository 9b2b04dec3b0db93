SELECT DISTINCT ON (activity_id) item ->> 'id' AS activity_id, item ->> 'name' AS activity_name,
       item ->> 'color' AS color, item ->> 'folderId' AS folder_id, kind AS status,
       strptime(run_stamp, '%Y%m%dT%H%M%SZ') AS ingested_at
FROM response_records
WHERE endpoint = 'activities'
ORDER BY run_stamp DESC, response_id DESC,
         list_position(['active', 'inactive', 'archived'], kind) DESC, place DESC
