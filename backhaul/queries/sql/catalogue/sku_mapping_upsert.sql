-- uses: sku_resolution
SELECT * FROM sku_mapping
WHERE match_method = 'manual' OR sku_reported NOT IN (SELECT sku_reported FROM sku_resolution)
UNION ALL
SELECT *, TIMESTAMPTZ '2026-11-01 00:00:00+00' FROM sku_resolution
WHERE sku_reported NOT IN (SELECT sku_reported FROM sku_mapping WHERE match_method = 'manual')
