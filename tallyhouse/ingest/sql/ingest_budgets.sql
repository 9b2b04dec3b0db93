WITH landed AS (
    SELECT if(kind = 'budgets', item ->> 'id', request_key) AS budget_id, kind AS entity,
           run_stamp, item
    FROM response_records WHERE source = 'budget'
    UNION ALL
    SELECT request_key, 'category_months', run_stamp, unnest(json_extract(item, '$.categories[*]'))
    FROM response_records WHERE kind = 'months'
)
SELECT budget_id, entity, run_stamp, count(*) AS row_count,
       count(*) FILTER ((item -> 'deleted')::VARCHAR = 'true') AS deleted_count,
       (sum(try_cast(item ->> 'amount' AS BIGINT)) FILTER (entity = 'transactions'))::BIGINT
           AS amount_milliunits
FROM landed
GROUP BY ALL
