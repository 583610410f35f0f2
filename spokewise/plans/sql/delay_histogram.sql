-- Histogram of shipment delays in 20 equal-width bins.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     v AS (SELECT CAST(o.shipped_date - o.required_date AS DOUBLE) AS x
           FROM o JOIN stores s ON o.store_id = s.store_id WHERE o.shipped_date - o.required_date > 0),
     r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
     w AS (SELECT lo, hi, (hi - lo) / 20 AS width FROM r WHERE lo IS NOT NULL),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
     k AS (SELECT least(CAST(floor((x - lo) / width) AS INTEGER), 19) AS bin, count(*) AS n FROM v, w GROUP BY 1)
SELECT b.bin, w.lo + b.bin * w.width AS lower, w.lo + (b.bin + 1) * w.width AS upper,
       CAST(coalesce(k.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN w LEFT JOIN k ON k.bin = b.bin
ORDER BY b.bin
