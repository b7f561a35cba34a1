-- What the histogram_finish_time job returns, stated in portable SQL over the raw tables.
SELECT bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi, count(*) AS count
FROM (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(
           CASE WHEN v < lo + (g - 1) * w THEN g - 1 WHEN v >= lo + g * w THEN g + 1 ELSE g END, 1), 40) END AS bin, lo, w
  FROM (SELECT v, lo, hi, w, CAST(floor((v - lo) / w) AS INTEGER) + 1 AS g FROM (SELECT v, lo, hi, (hi - lo) / 40.0::DOUBLE AS w
        FROM (SELECT performance_seconds::DOUBLE / 3600.0::DOUBLE AS v FROM clean WHERE event_value = 50 AND event_unit = 'km' AND performance_seconds IS NOT NULL) vals, (SELECT min(v) AS lo, max(v) AS hi FROM (SELECT performance_seconds::DOUBLE / 3600.0::DOUBLE AS v FROM clean WHERE event_value = 50 AND event_unit = 'km' AND performance_seconds IS NOT NULL)) b))
)
GROUP BY bin, lo, w
