-- The latest fetch of each feed page, with its body as JSON if that is a complete object.
SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS page
FROM feed_pages
QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
