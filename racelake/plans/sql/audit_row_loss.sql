-- What the audit_row_loss job returns, stated in portable SQL over the raw tables.
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS dropped,
       CASE WHEN raw_rows = 0 THEN NULL ELSE 100.0::DOUBLE * (raw_rows - clean_rows) / raw_rows END AS pct_dropped
FROM (SELECT (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows)
