-- uses: daily_edges
SELECT * EXCLUDE (snapshot_date, is_current), 'catalog' AS source FROM daily_edges WHERE is_current
