SELECT band, count(p_retailprice) AS part_count, avg(p_retailprice) AS mean_price
FROM (VALUES ('low', 0, 950), ('mid', 950, 1000), ('high', 1000, 100000)) bands(band, low, high)
LEFT JOIN part ON p_retailprice >= low AND p_retailprice < high
GROUP BY band
