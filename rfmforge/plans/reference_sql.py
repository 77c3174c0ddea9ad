"""Reference SQL (DuckDB dialect) stating what the jobs in ``queries`` return.

Tests run each statement over the same Parquet tables, registered as views under their table
names, and compare the rows with the Spark job's rows. The statements are written for clarity,
not speed: window ranks over all buyers and correlated subqueries are fine at test scale.
"""

from __future__ import annotations

# Clean purchase lines: canonical buyer id, filters in order, amount, exact repeats removed.
CLEAN_LINES_CTE = r"""
canon AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         nullif(regexp_replace(trim(coalesce(CustomerID, '')), '^(-?[0-9]+)\.0$', '\1'), '')
           AS CustomerID,
         Country
  FROM txn_lines
),
clean AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CustomerID, Country, Quantity * UnitPrice AS TotalAmount
  FROM canon
  WHERE CustomerID IS NOT NULL
    AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
    AND coalesce(Quantity > 0, false)
    AND coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false)
)"""

# Recency / Frequency / Monetary per buyer; reference time = latest clean InvoiceDate + 24 h.
RFM_CTE = CLEAN_LINES_CTE + r""",
ref AS (SELECT epoch_us(max(InvoiceDate)) + 86400000000 AS ref_us FROM clean),
rfm AS (
  SELECT CustomerID,
         CAST(floor((any_value(ref_us) - epoch_us(max(InvoiceDate))) / 86400000000) AS INTEGER)
           AS Recency,
         CAST(count(DISTINCT InvoiceNo) AS INTEGER) AS Frequency,
         CAST(round(sum(CAST(TotalAmount AS DECIMAL(38,10))), 2) AS DOUBLE) AS Monetary
  FROM clean, ref
  GROUP BY CustomerID
)"""

# Quintile scores: first-come ranks for F and M, exact interpolated Recency edges for R.
SCORED_CTE = RFM_CTE + r""",
n_buyers AS (SELECT count(*) AS n FROM rfm),
ranks AS (
  SELECT CustomerID,
         row_number() OVER (ORDER BY Frequency, CustomerID) AS rf,
         row_number() OVER (ORDER BY Monetary, CustomerID) AS rm
  FROM rfm
),
rec_sorted AS (SELECT Recency, row_number() OVER (ORDER BY Recency) - 1 AS pos FROM rfm),
edge_pos AS (
  SELECT i, (i * (n - 1)) // 5 AS lo, (i * (n - 1)) % 5 AS rem
  FROM range(0, 6) t(i), n_buyers
),
edges AS (
  SELECT e.i, 5 * a.Recency + e.rem * (coalesce(b.Recency, a.Recency) - a.Recency) AS scaled
  FROM edge_pos e
  JOIN rec_sorted a ON a.pos = e.lo
  LEFT JOIN rec_sorted b ON b.pos = e.lo + 1
),
scored AS (
  SELECT r.CustomerID, r.Recency, r.Frequency, r.Monetary,
         CAST(5 - (SELECT count(*) FROM edges
                   WHERE edges.i BETWEEN 1 AND 4 AND 5 * r.Recency > edges.scaled) AS INTEGER)
           AS R_Score,
         CAST(CASE WHEN nb.n = 1 THEN 1
                   ELSE greatest(1, ((k.rf - 1) * 5 + nb.n - 2) // (nb.n - 1)) END AS INTEGER)
           AS F_Score,
         CAST(CASE WHEN nb.n = 1 THEN 1
                   ELSE greatest(1, ((k.rm - 1) * 5 + nb.n - 2) // (nb.n - 1)) END AS INTEGER)
           AS M_Score
  FROM rfm r JOIN ranks k USING (CustomerID), n_buyers nb
)"""

SEGMENT_RULE_SQL = """CASE
    WHEN R_Score >= 4 AND F_Score = 1 THEN 'New Customers'
    WHEN R_Score >= 4 AND F_Score = 2 THEN 'Potential Loyalists'
    WHEN R_Score >= 4 AND F_Score = 3 THEN 'Loyal Customers'
    WHEN R_Score >= 4 THEN 'Champions'
    WHEN R_Score = 3 AND F_Score = 1 THEN 'Promising'
    WHEN R_Score = 3 AND F_Score = 2 THEN 'Need Attention'
    WHEN R_Score = 3 THEN 'Loyal Customers'
    WHEN R_Score = 2 AND F_Score <= 2 THEN 'Hibernating'
    WHEN R_Score = 2 THEN 'At Risk'
    WHEN F_Score <= 3 THEN 'Lost'
    ELSE 'Can''t Lose Them' END"""

SEGMENTED_CTE = SCORED_CTE + f""",
customers AS (SELECT *, {SEGMENT_RULE_SQL} AS Segment FROM scored)"""

SEGMENT_TOTALS_CTE = SEGMENTED_CTE + """,
seg AS (
  SELECT Segment, count(*) AS CustomerCount, sum(Monetary) AS MonetaryTotal
  FROM customers GROUP BY Segment
),
seg_summary AS (
  SELECT Segment, CustomerCount, MonetaryTotal, MonetaryTotal / CustomerCount AS AverageMonetary,
         CustomerCount / sum(CustomerCount) OVER () AS CustomerShare,
         CASE WHEN sum(MonetaryTotal) OVER () = 0 THEN 0
              ELSE MonetaryTotal / sum(MonetaryTotal) OVER () END AS MonetaryShare
  FROM seg
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


CLEAN_TRANSACTIONS_SQL = _with(CLEAN_LINES_CTE, "SELECT * FROM clean")

CLEANING_STATS_SQL = _with(CLEAN_LINES_CTE, """
SELECT (SELECT count(*) FROM txn_lines) AS original_rows,
       (SELECT count(*) FROM canon WHERE CustomerID IS NULL) AS missing_customer,
       (SELECT count(*) FROM canon WHERE CustomerID IS NOT NULL
          AND coalesce(starts_with(InvoiceNo, 'C'), false)) AS cancelled,
       (SELECT count(*) FROM canon WHERE CustomerID IS NOT NULL
          AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
          AND NOT (coalesce(Quantity > 0, false)
                   AND coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false))) AS non_positive,
       (SELECT count(*) FROM canon WHERE CustomerID IS NOT NULL
          AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
          AND coalesce(Quantity > 0, false)
          AND coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false))
         - (SELECT count(*) FROM clean) AS duplicates,
       (SELECT count(*) FROM clean) AS final_rows
""")

CLEANING_SUMMARY_SQL = _with(CLEAN_LINES_CTE, """
SELECT r.n - c.n AS removed_rows, 100.0 * (r.n - c.n) / r.n AS removed_pct,
       100.0 - 100.0 * (r.n - c.n) / r.n AS retained_pct,
       c.customers, c.products, c.invoices
FROM (SELECT count(*) AS n FROM txn_lines) r,
     (SELECT count(*) AS n, count(DISTINCT CustomerID) AS customers,
             count(DISTINCT StockCode) AS products, count(DISTINCT InvoiceNo) AS invoices
      FROM clean) c
""")

MISSING_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS n FROM txn_lines),
m AS (
  SELECT 'InvoiceNo' AS column_name, count(*) FILTER (WHERE InvoiceNo IS NULL) AS missing FROM txn_lines
  UNION ALL SELECT 'StockCode', count(*) FILTER (WHERE StockCode IS NULL) FROM txn_lines
  UNION ALL SELECT 'Description', count(*) FILTER (WHERE Description IS NULL) FROM txn_lines
  UNION ALL SELECT 'Quantity', count(*) FILTER (WHERE Quantity IS NULL) FROM txn_lines
  UNION ALL SELECT 'InvoiceDate', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM txn_lines
  UNION ALL SELECT 'UnitPrice', count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice))
    FROM txn_lines
  UNION ALL SELECT 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL) FROM txn_lines
  UNION ALL SELECT 'Country', count(*) FILTER (WHERE Country IS NULL) FROM txn_lines
  UNION ALL SELECT 'LoadedAt', count(*) FILTER (WHERE LoadedAt IS NULL) FROM txn_lines
)
SELECT column_name, missing, 100.0 * missing / n AS missing_pct FROM m, n
"""

INPUT_PROFILE_SQL = _with(CLEAN_LINES_CTE, """
SELECT count(*) AS rows, count(DISTINCT CustomerID) AS customers,
       count(DISTINCT InvoiceNo) AS invoices, min(InvoiceDate) AS first_date,
       max(InvoiceDate) AS last_date,
       CAST(floor((epoch_us(max(InvoiceDate)) - epoch_us(min(InvoiceDate))) / 86400000000)
            AS INTEGER) AS span_days
FROM clean
""")

NORMALIZE_IDS_SQL = r"""
WITH ids AS (SELECT DISTINCT raw_id FROM (
  SELECT CustomerID AS raw_id FROM txn_lines UNION ALL SELECT CustomerID FROM status_events))
SELECT raw_id,
       regexp_replace(trim(coalesce(raw_id, '')), '^(-?[0-9]+)\.0$', '\1') AS canonical_id,
       raw_id IS DISTINCT FROM regexp_replace(trim(coalesce(raw_id, '')), '^(-?[0-9]+)\.0$', '\1')
         AS is_changed
FROM ids
"""

TRIM_P99_SQL = _with(CLEAN_LINES_CTE, """
SELECT * FROM clean
WHERE TotalAmount <= (SELECT quantile_cont(TotalAmount, 0.99) FROM clean)
""")

RFM_TABLE_SQL = _with(RFM_CTE, "SELECT * FROM rfm")

SCORE_RFM_SQL = _with(SCORED_CTE, "SELECT * FROM scored")

SEGMENT_CUSTOMERS_SQL = _with(SEGMENTED_CTE, "SELECT * FROM customers")

SEGMENT_CUSTOMERS_RFM_SQL = _with(SCORED_CTE, """
SELECT *, CASE
    WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions'
    WHEN R_Score >= 3 AND F_Score >= 3 AND M_Score >= 3 THEN 'Loyal Customers'
    WHEN R_Score >= 4 AND F_Score >= 3 AND M_Score < 3 THEN 'Potential Loyalists'
    WHEN R_Score >= 4 AND F_Score < 3 THEN 'New Customers'
    WHEN R_Score >= 3 AND F_Score < 3 AND M_Score >= 3 THEN 'Promising'
    WHEN R_Score = 3 AND F_Score >= 3 THEN 'Need Attention'
    WHEN R_Score = 2 AND F_Score >= 3 AND M_Score >= 3 THEN 'At Risk'
    WHEN R_Score <= 2 AND F_Score >= 4 AND M_Score >= 4 THEN 'Can''t Lose Them'
    WHEN R_Score <= 2 AND F_Score >= 2 AND M_Score >= 2 THEN 'Hibernating'
    ELSE 'Lost' END AS Segment
FROM scored
""")

RFM_SCORE_STRING_SQL = _with(SCORED_CTE, """
SELECT CustomerID, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR)
         AS RFM_Score,
       R_Score + F_Score + M_Score AS RFM_Total
FROM scored
""")

SEGMENT_SUMMARY_SQL = _with(SEGMENT_TOTALS_CTE, "SELECT * FROM seg_summary")

SCORE_CUTPOINTS_SQL = _with(SCORED_CTE, """
SELECT 'Recency' AS metric, R_Score AS score, count(*) AS customers,
       CAST(min(Recency) AS DOUBLE) AS min_value, CAST(max(Recency) AS DOUBLE) AS max_value,
       avg(Recency) AS mean_value FROM scored GROUP BY R_Score
UNION ALL
SELECT 'Frequency', F_Score, count(*), min(Frequency), max(Frequency), avg(Frequency)
FROM scored GROUP BY F_Score
UNION ALL
SELECT 'Monetary', M_Score, count(*), min(Monetary), max(Monetary), avg(Monetary)
FROM scored GROUP BY M_Score
""")

DESCRIBE_RFM_SQL = _with(RFM_CTE, """
SELECT 'Recency' AS metric, count(*) AS count, avg(Recency) AS mean, stddev_samp(Recency) AS std,
       CAST(min(Recency) AS DOUBLE) AS min, quantile_cont(Recency, 0.25) AS q25,
       quantile_cont(Recency, 0.5) AS median, quantile_cont(Recency, 0.75) AS q75,
       CAST(max(Recency) AS DOUBLE) AS max FROM rfm
UNION ALL
SELECT 'Frequency', count(*), avg(Frequency), stddev_samp(Frequency), min(Frequency),
       quantile_cont(Frequency, 0.25), quantile_cont(Frequency, 0.5),
       quantile_cont(Frequency, 0.75), max(Frequency) FROM rfm
UNION ALL
SELECT 'Monetary', count(*), avg(Monetary), stddev_samp(Monetary), min(Monetary),
       quantile_cont(Monetary, 0.25), quantile_cont(Monetary, 0.5),
       quantile_cont(Monetary, 0.75), max(Monetary) FROM rfm
""")

CUSTOMER_STATS_SQL = _with(RFM_CTE, """
SELECT avg(Frequency) AS mean_orders, quantile_cont(Frequency, 0.5) AS median_orders,
       max(Frequency) AS max_orders, avg(Monetary) AS mean_revenue,
       quantile_cont(Monetary, 0.5) AS median_revenue, sum(Monetary) AS total_revenue
FROM rfm
""")

MONETARY_P75_SQL = _with(RFM_CTE, """
SELECT p75, (SELECT count(*) FROM rfm WHERE Monetary >= p75) AS buyers_at_or_above
FROM (SELECT quantile_cont(Monetary, 0.75) AS p75 FROM rfm)
""")

PRIORITY_MATRIX_SQL = _with(SEGMENT_TOTALS_CTE, """
SELECT Segment, 100 * CustomerShare AS customer_pct, 100 * MonetaryShare AS revenue_pct
FROM seg_summary
""")

REVENUE_RISK_SQL = _with(SEGMENTED_CTE, """
, groups AS (
  SELECT * FROM (VALUES ('Safe Revenue', 'Champions'), ('Safe Revenue', 'Loyal Customers'),
    ('At Risk Revenue', 'At Risk'), ('At Risk Revenue', 'Can''t Lose Them'),
    ('At Risk Revenue', 'Need Attention'), ('Lost Revenue', 'Lost'),
    ('Lost Revenue', 'Hibernating'), ('Growth Potential', 'New Customers'),
    ('Growth Potential', 'Promising'), ('Growth Potential', 'Potential Loyalists'))
    t(risk_group, Segment)
),
per AS (
  SELECT g.risk_group, coalesce(sum(c.Monetary), 0) AS revenue
  FROM groups g LEFT JOIN customers c USING (Segment) GROUP BY g.risk_group
)
SELECT risk_group, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN 0 ELSE revenue / sum(revenue) OVER () END AS share
FROM per
""")

LIFECYCLE_FUNNEL_SQL = _with(SEGMENTED_CTE, """
SELECT s.stage_no, s.Segment, count(c.CustomerID) AS customers
FROM (VALUES (1, 'New Customers'), (2, 'Potential Loyalists'), (3, 'Loyal Customers'),
             (4, 'Champions')) s(stage_no, Segment)
LEFT JOIN customers c USING (Segment)
GROUP BY s.stage_no, s.Segment
""")

ACTION_PRIORITIES_SQL = _with(SEGMENTED_CTE, """
SELECT s.Segment, count(c.CustomerID) AS count, coalesce(sum(c.Monetary), 0) AS revenue,
       avg(c.Monetary) AS avg_value
FROM (VALUES ('Champions'), ('At Risk'), ('Can''t Lose Them'), ('Loyal Customers'),
             ('New Customers')) s(Segment)
LEFT JOIN customers c USING (Segment)
GROUP BY s.Segment
""")

REVENUE_SCENARIOS_SQL = _with(SEGMENTED_CTE, """
SELECT f.scenario, f.horizon, f.fc * m.C + f.fl * m.L + f.fr * m.R AS revenue
FROM (VALUES ('best', 'Now', 1.0, 1.0, 1.0), ('best', '+1M', 1.05, 1.02, 0.9),
             ('best', '+2M', 1.1, 1.05, 0.7), ('best', '+3M', 1.15, 1.08, 0.5),
             ('best', '+6M', 1.25, 1.15, 0.2), ('best', '+12M', 1.4, 1.3, 0.05),
             ('worst', 'Now', 1.0, 1.0, 1.0), ('worst', '+1M', 0.95, 0.9, 0.5),
             ('worst', '+2M', 0.9, 0.8, 0.2), ('worst', '+3M', 0.85, 0.7, 0.05),
             ('worst', '+6M', 0.75, 0.6, 0.0), ('worst', '+12M', 0.6, 0.5, 0.0))
     f(scenario, horizon, fc, fl, fr),
     (SELECT coalesce(sum(Monetary) FILTER (WHERE Segment = 'Champions'), 0) AS C,
             coalesce(sum(Monetary) FILTER (WHERE Segment = 'Loyal Customers'), 0) AS L,
             coalesce(sum(Monetary) FILTER (WHERE Segment IN ('At Risk', 'Can''t Lose Them')), 0)
               AS R
      FROM customers) m
""")

ACTION_CARDS_SQL = _with(SEGMENTED_CTE, """
SELECT Segment, count(*) AS customers, sum(Monetary) AS revenue, avg(Monetary) AS avg_monetary,
       avg(Recency) AS avg_recency, avg(Frequency) AS avg_frequency
FROM customers WHERE Segment <> 'Lost' GROUP BY Segment
""")

REVENUE_CONCENTRATION_SQL = _with(SEGMENT_TOTALS_CTE, """
SELECT string_agg(Segment, ', ' ORDER BY MonetaryTotal DESC, Segment) AS top_segments,
       CASE WHEN (SELECT sum(MonetaryTotal) FROM seg_summary) = 0 THEN 0
            ELSE sum(MonetaryTotal) / (SELECT sum(MonetaryTotal) FROM seg_summary) END
         AS top3_share
FROM (SELECT * FROM seg_summary ORDER BY MonetaryTotal DESC, Segment LIMIT 3)
""")

CUSTOMER_KPIS_SQL = _with(SEGMENTED_CTE, """
SELECT count(DISTINCT CustomerID) AS customers, coalesce(sum(Monetary), 0) AS monetary,
       coalesce(avg(Frequency), 0) AS mean_frequency, count(DISTINCT Segment) AS segments
FROM customers
""")

TOP_CUSTOMERS_SQL = _with(SEGMENTED_CTE, """
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC, CustomerID) AS INTEGER) AS rank,
       CustomerID, Recency, Frequency, Monetary, R_Score + F_Score + M_Score AS RFM_Total, Segment
FROM customers
ORDER BY Monetary DESC, CustomerID
LIMIT 20
""")

FEATURE_HISTOGRAM_SQL = _with(RFM_CTE, """
, vals AS (
  SELECT 'Recency' AS metric, CAST(Recency AS DOUBLE) AS x FROM rfm
  UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'Monetary', Monetary FROM rfm
),
b AS (SELECT metric, min(x) AS lo, max(x) AS hi FROM vals GROUP BY metric),
binned AS (
  SELECT v.metric, CASE WHEN b.hi = b.lo THEN 1
                        ELSE least(50, CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / 50)) AS INTEGER) + 1)
                   END AS bin
  FROM vals v JOIN b USING (metric)
)
SELECT b.metric, CAST(g.bin AS INTEGER) AS bin,
       b.lo + (g.bin - 1) * ((b.hi - b.lo) / 50) AS bin_start,
       b.lo + g.bin * ((b.hi - b.lo) / 50) AS bin_end,
       (SELECT count(*) FROM binned x WHERE x.metric = b.metric AND x.bin = g.bin) AS count
FROM b, range(1, 51) g(bin)
""")

FILTER_CUSTOMERS_SQL = _with(SEGMENTED_CTE, """
SELECT * FROM customers
WHERE Segment IN ('Champions', 'At Risk') AND strpos(CustomerID, '12') > 0
""")

_SALES_MEASURES = """coalesce(sum(TotalAmount), 0) AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
       count(DISTINCT CustomerID) AS Customers, coalesce(sum(Quantity), 0) AS Quantity"""

MONTHLY_SUMMARY_SQL = _with(CLEAN_LINES_CTE, f"""
SELECT *, CASE WHEN Orders = 0 THEN 0 ELSE Revenue / Orders END AS AverageOrderValue
FROM (SELECT strftime(InvoiceDate, '%Y-%m') AS Month, {_SALES_MEASURES}
      FROM clean GROUP BY 1)
""")

COUNTRY_SUMMARY_SQL = _with(CLEAN_LINES_CTE, f"""
SELECT *, CASE WHEN Orders = 0 THEN 0 ELSE Revenue / Orders END AS AverageOrderValue
FROM (SELECT Country, {_SALES_MEASURES} FROM clean GROUP BY Country)
""")

PRODUCT_SUMMARY_SQL = _with(CLEAN_LINES_CTE, f"""
SELECT StockCode, Description, {_SALES_MEASURES} FROM clean GROUP BY StockCode, Description
""")

_COHORT_BODY = """
, bm AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS m FROM {lines}),
firsts AS (SELECT CustomerID, min(m) AS c FROM bm GROUP BY CustomerID),
cells AS (
  SELECT strftime(f.c, '%Y-%m') AS CohortMonth,
         CAST((year(b.m) - year(f.c)) * 12 + month(b.m) - month(f.c) AS INTEGER) AS Period,
         count(*) AS Customers
  FROM bm b JOIN firsts f USING (CustomerID) GROUP BY 1, 2
),
cohort AS (
  SELECT CohortMonth, Period, Customers,
         max(Customers) FILTER (WHERE Period = 0) OVER (PARTITION BY CohortMonth) AS CohortSize
  FROM cells
)"""

COHORT_RETENTION_SQL = _with(
    CLEAN_LINES_CTE + _COHORT_BODY.format(lines="clean"),
    "SELECT *, Customers / CohortSize AS RetentionRate FROM cohort")

COHORT_MATRIX_SQL = _with(
    CLEAN_LINES_CTE + _COHORT_BODY.format(lines="clean"),
    "SELECT CohortMonth, " + ", ".join(
        f"max(Customers / CohortSize) FILTER (WHERE Period = {p}) AS p{p}" for p in range(24))
    + " FROM cohort GROUP BY CohortMonth")

MONTHLY_LONG_SQL = _with(CLEAN_LINES_CTE, """
, m AS (SELECT strftime(InvoiceDate, '%Y-%m') AS Month, count(DISTINCT InvoiceNo) AS Orders,
              count(DISTINCT CustomerID) AS Customers FROM clean GROUP BY 1)
SELECT Month, 'Orders' AS metric, Orders AS value FROM m
UNION ALL SELECT Month, 'Customers', Customers FROM m
""")

TRANSACTION_KPIS_SQL = _with(CLEAN_LINES_CTE, """
SELECT coalesce(sum(TotalAmount), 0) AS revenue, count(DISTINCT InvoiceNo) AS orders,
       count(DISTINCT CustomerID) AS customers,
       CASE WHEN count(DISTINCT InvoiceNo) = 0 THEN 0
            ELSE coalesce(sum(TotalAmount), 0) / count(DISTINCT InvoiceNo) END AS aov,
       coalesce(sum(Quantity), 0) AS quantity
FROM clean
""")

RECONCILE_SQL = _with(CLEAN_LINES_CTE, """
, s AS (SELECT coalesce(sum(TotalAmount), 0) AS source_revenue FROM clean),
sums AS (
  SELECT 'monthly' AS summary, sum(r) AS summary_revenue FROM
    (SELECT sum(TotalAmount) AS r FROM clean GROUP BY strftime(InvoiceDate, '%Y-%m'))
  UNION ALL SELECT 'country', sum(r) FROM (SELECT sum(TotalAmount) AS r FROM clean GROUP BY Country)
  UNION ALL SELECT 'product', sum(r) FROM
    (SELECT sum(TotalAmount) AS r FROM clean GROUP BY StockCode, Description)
)
SELECT summary, summary_revenue, source_revenue, summary_revenue - source_revenue AS difference,
       abs(summary_revenue - source_revenue) <= greatest(0.01, 1e-9 * abs(source_revenue)) AS ok
FROM sums, s
""")

COUNTRY_SHARE_SQL = _with(CLEAN_LINES_CTE, """
, c AS (SELECT Country, count(*) AS lines FROM clean WHERE Country IS NOT NULL GROUP BY Country)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, Country) AS INTEGER) AS rank, Country, lines,
       lines / (SELECT sum(lines) FROM c) AS share
FROM c ORDER BY lines DESC, Country LIMIT 5
""")

_PRODUCTS = f"(SELECT StockCode, Description, {_SALES_MEASURES} FROM clean GROUP BY 1, 2)"

TOP_PRODUCTS_REVENUE_SQL = _with(CLEAN_LINES_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, StockCode, Description NULLS LAST)
            AS INTEGER) AS rank, StockCode, Description, Revenue, Orders, Customers, Quantity
FROM {_PRODUCTS} ORDER BY Revenue DESC, StockCode, Description NULLS LAST LIMIT 10
""")

TOP_PRODUCTS_QUANTITY_SQL = _with(CLEAN_LINES_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY Quantity DESC, StockCode, Description NULLS LAST)
            AS INTEGER) AS rank, StockCode, Description, Revenue, Orders, Customers, Quantity
FROM {_PRODUCTS} ORDER BY Quantity DESC, StockCode, Description NULLS LAST LIMIT 10
""")

TOP_COUNTRIES_SQL = _with(CLEAN_LINES_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Country NULLS LAST) AS INTEGER) AS rank,
       Country, Revenue, Orders, Customers, Quantity,
       CASE WHEN Orders = 0 THEN 0 ELSE Revenue / Orders END AS AverageOrderValue
FROM (SELECT Country, {_SALES_MEASURES} FROM clean GROUP BY Country)
ORDER BY Revenue DESC, Country NULLS LAST LIMIT 20
""")

FILTER_TRANSACTIONS_SQL = _with(CLEAN_LINES_CTE, """
SELECT * FROM clean
WHERE InvoiceDate >= TIMESTAMP '2024-01-01' AND InvoiceDate < TIMESTAMP '2024-04-01'
  AND Country IN ('Germany', 'France')
  AND (coalesce(strpos(lower(InvoiceNo), 'lantern') > 0, false)
       OR coalesce(strpos(lower(CustomerID), 'lantern') > 0, false)
       OR coalesce(strpos(lower(StockCode), 'lantern') > 0, false)
       OR coalesce(strpos(lower(Description), 'lantern') > 0, false))
""")

LINKED_CTE = SEGMENTED_CTE + """,
step1 AS (
  SELECT * FROM clean
  WHERE InvoiceDate >= TIMESTAMP '2024-07-01' AND InvoiceDate < TIMESTAMP '2025-01-01'
    AND Country IN ('United Kingdom')
),
linked_customers AS (
  SELECT * FROM customers
  WHERE Segment IN ('Champions', 'Loyal Customers')
    AND CustomerID IN (SELECT CustomerID FROM step1 WHERE CustomerID <> '')
),
linked_lines AS (
  SELECT * FROM step1 WHERE CustomerID IN (SELECT CustomerID FROM linked_customers)
)"""

LINKED_FILTER_CUSTOMERS_SQL = _with(LINKED_CTE, "SELECT * FROM linked_customers")

LINKED_FILTER_TRANSACTIONS_SQL = _with(LINKED_CTE, "SELECT * FROM linked_lines")

FILTERED_MONTHLY_SQL = _with(LINKED_CTE, """
SELECT strftime(InvoiceDate, '%Y-%m') AS Month, coalesce(sum(TotalAmount), 0) AS Revenue,
       count(DISTINCT InvoiceNo) AS Orders, count(DISTINCT CustomerID) AS Customers
FROM linked_lines GROUP BY 1
""")

FILTERED_COUNTRY_SQL = _with(LINKED_CTE, """
SELECT Country, coalesce(sum(TotalAmount), 0) AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
       count(DISTINCT CustomerID) AS Customers
FROM linked_lines GROUP BY Country
""")

FILTERED_PRODUCT_SQL = _with(LINKED_CTE, """
SELECT StockCode, Description,
       coalesce(StockCode, '') || ' | ' || coalesce(Description, '') AS ProductKey,
       coalesce(sum(TotalAmount), 0) AS Revenue, coalesce(sum(Quantity), 0) AS Quantity,
       count(DISTINCT InvoiceNo) AS Orders
FROM linked_lines GROUP BY StockCode, Description
""")

FILTERED_SEGMENTS_SQL = _with(LINKED_CTE, """
, seg AS (
  SELECT Segment, count(*) AS CustomerCount, sum(Monetary) AS MonetaryTotal
  FROM linked_customers GROUP BY Segment
)
SELECT Segment, CustomerCount, MonetaryTotal, MonetaryTotal / CustomerCount AS AverageMonetary,
       CustomerCount / sum(CustomerCount) OVER () AS CustomerShare,
       CASE WHEN sum(MonetaryTotal) OVER () = 0 THEN 0
            ELSE MonetaryTotal / sum(MonetaryTotal) OVER () END AS MonetaryShare
FROM seg
""")

FILTERED_COHORT_SQL = _with(
    LINKED_CTE + _COHORT_BODY.format(lines="linked_lines"),
    "SELECT *, Customers / CohortSize AS RetentionRate FROM cohort")

TRANSACTION_PAGE_SQL = _with(LINKED_CTE, """
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY InvoiceDate, InvoiceNo, StockCode,
                                        Description NULLS FIRST, Quantity, UnitPrice,
                                        CustomerID, Country NULLS FIRST) AS row_no
  FROM linked_lines)
WHERE row_no BETWEEN 201 AND 300
""")

FILTER_OPTIONS_SQL = _with(SEGMENTED_CTE, """
, opts AS (
  SELECT DISTINCT 'country' AS option_type, Country AS value FROM clean WHERE Country IS NOT NULL
  UNION SELECT DISTINCT 'product', coalesce(StockCode, '') || ' | ' || coalesce(Description, '')
    FROM clean
  UNION SELECT DISTINCT 'segment', Segment FROM customers
)
SELECT option_type, value,
       CAST(row_number() OVER (PARTITION BY option_type ORDER BY value) AS INTEGER) AS sort_no
FROM opts
""")

CUSTOMER_TRANSACTIONS_SQL = _with(CLEAN_LINES_CTE,
                                  "SELECT * FROM clean WHERE CustomerID = '90210'")


def _standardized(x: str) -> str:
    return (f"CASE WHEN stddev_pop({x}) OVER () > 0 "
            f"THEN ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () ELSE 0 END")


LOG_FEATURES_CTE = RFM_CTE + f""",
features AS (
  SELECT CustomerID, {_standardized("CAST(Recency AS DOUBLE)")} AS f_recency,
         {_standardized("ln(1 + Frequency)")} AS f_frequency,
         {_standardized("ln(1 + Monetary)")} AS f_monetary
  FROM rfm
)"""

LOG_FEATURES_SQL = _with(LOG_FEATURES_CTE, "SELECT * FROM features")

RAW_FEATURES_SQL = _with(RFM_CTE, f"""
SELECT CustomerID, {_standardized("CAST(Recency AS DOUBLE)")} AS f_recency,
       {_standardized("CAST(Frequency AS DOUBLE)")} AS f_frequency,
       {_standardized("Monetary")} AS f_monetary
FROM rfm
""")

# Rule segments as labels of the log-feature points.
_SEGMENT_POINTS = (SEGMENTED_CTE + LOG_FEATURES_CTE[len(RFM_CTE):] + """,
pts AS (SELECT f.*, c.Segment AS label FROM features f JOIN customers c USING (CustomerID))""")

DAVIES_BOULDIN_SQL = _with(_SEGMENT_POINTS, """
, cent AS (SELECT label, avg(f_recency) AS cr, avg(f_frequency) AS cf, avg(f_monetary) AS cm
           FROM pts GROUP BY label),
scatter AS (
  SELECT p.label, avg(sqrt((p.f_recency - c.cr) ^ 2 + (p.f_frequency - c.cf) ^ 2
                           + (p.f_monetary - c.cm) ^ 2)) AS s
  FROM pts p JOIN cent c USING (label) GROUP BY p.label
),
ratios AS (
  SELECT a.label, max((sa.s + sb.s) / sqrt((a.cr - b.cr) ^ 2 + (a.cf - b.cf) ^ 2
                                          + (a.cm - b.cm) ^ 2)) AS worst
  FROM cent a JOIN cent b ON a.label <> b.label
  JOIN scatter sa ON sa.label = a.label JOIN scatter sb ON sb.label = b.label
  GROUP BY a.label
)
SELECT avg(worst) AS davies_bouldin, CAST(count(*) AS INTEGER) AS labels FROM ratios
""")

SILHOUETTE_SQL = _with(_SEGMENT_POINTS, """
, pair AS (
  SELECT a.CustomerID, a.label AS own, b.label AS other,
         sum(sqrt((a.f_recency - b.f_recency) ^ 2 + (a.f_frequency - b.f_frequency) ^ 2
                  + (a.f_monetary - b.f_monetary) ^ 2)) AS dsum,
         count(*) AS cnt
  FROM pts a JOIN pts b ON a.CustomerID <> b.CustomerID
  GROUP BY a.CustomerID, a.label, b.label
),
ab AS (
  SELECT p.CustomerID,
         max(CASE WHEN p.own = p.other THEN p.dsum / p.cnt END) AS a,
         min(CASE WHEN p.own <> p.other THEN p.dsum / p.cnt END) AS b
  FROM pair p GROUP BY p.CustomerID
),
s AS (
  SELECT pts.CustomerID,
         CASE WHEN ab.a IS NULL THEN 0
              WHEN greatest(ab.a, ab.b) = 0 THEN 0
              ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
  FROM pts LEFT JOIN ab USING (CustomerID)
)
SELECT avg(s) AS silhouette, CAST((SELECT count(DISTINCT label) FROM pts) AS INTEGER) AS labels,
       count(*) AS buyers
FROM s
""")

TYPED_UPLOAD_CTE = r"""
typed AS (
  SELECT UploadId, RowNo, InvoiceNo, StockCode, Description,
         CASE WHEN regexp_full_match(trim(Quantity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(Quantity) AS DOUBLE) END AS Quantity,
         coalesce(try_strptime(trim(InvoiceDate), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(InvoiceDate), '%Y-%m-%d %H:%M'),
                  try_strptime(trim(InvoiceDate), '%Y/%m/%d %H:%M'),
                  try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M'),
                  try_strptime(trim(InvoiceDate), '%Y-%m-%d')) AS InvoiceDate,
         CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(UnitPrice) AS DOUBLE) END AS UnitPrice,
         CASE WHEN trim(CustomerID) <> '' THEN CustomerID END AS CustomerID,
         Country
  FROM upload_cells
)"""

TYPED_UPLOAD_LINES_SQL = _with(TYPED_UPLOAD_CTE, "SELECT * FROM typed")

UPLOAD_MEASURES_CTE = TYPED_UPLOAD_CTE + r""",
absent AS (
  SELECT UploadId, CAST(count(InvoiceNo) = 0 AS INT) + CAST(count(StockCode) = 0 AS INT)
         + CAST(count(Description) = 0 AS INT) + CAST(count(Quantity) = 0 AS INT)
         + CAST(count(InvoiceDate) = 0 AS INT) + CAST(count(UnitPrice) = 0 AS INT)
         + CAST(count(CustomerID) = 0 AS INT) + CAST(count(Country) = 0 AS INT) AS missing_column
  FROM upload_cells GROUP BY UploadId
),
base AS (
  SELECT UploadId,
         count(*) FILTER (WHERE InvoiceDate IS NULL) AS bad_date,
         count(DISTINCT InvoiceDate) AS n_dates,
         count(*) FILTER (WHERE Quantity IS NULL) AS bad_quantity,
         count(*) FILTER (WHERE UnitPrice IS NULL) AS bad_unit_price,
         count(*) FILTER (WHERE CustomerID IS NULL) AS missing_customer,
         count(*) FILTER (WHERE Quantity <= 0 OR UnitPrice <= 0) AS non_positive_rows,
         count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled,
         count(*) FILTER (WHERE StockCode IS NULL OR trim(StockCode) = '') AS missing_StockCode,
         count(*) FILTER (WHERE Description IS NULL OR trim(Description) = '') AS missing_Description,
         count(*) FILTER (WHERE Country IS NULL OR trim(Country) = '') AS missing_Country
  FROM typed GROUP BY UploadId
),
reps AS (
  SELECT UploadId, sum(n - 1) AS duplicates FROM (
    SELECT UploadId, count(*) AS n FROM typed
    GROUP BY UploadId, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
             CustomerID, Country) GROUP BY UploadId
),
cleaned AS (
  SELECT UploadId, count(*) AS clean_rows, count(DISTINCT CustomerID) AS clean_customers FROM (
    SELECT DISTINCT UploadId, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
           cid AS CustomerID, Country, Quantity * UnitPrice AS TotalAmount
    FROM (SELECT *, nullif(regexp_replace(trim(coalesce(CustomerID, '')), '^(-?[0-9]+)\.0$', '\1'), '')
                      AS cid FROM typed)
    WHERE cid IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
      AND coalesce(Quantity > 0 AND NOT isnan(Quantity), false)
      AND coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false))
  GROUP BY UploadId
),
m0 AS (
  SELECT b.*, a.missing_column, coalesce(r.duplicates, 0) AS duplicates, coalesce(c.clean_rows, 0) AS clean_rows,
         coalesce(c.clean_customers, 0) AS clean_customers,
         CASE WHEN b.bad_date = 0 AND b.n_dates = 1 THEN 1 ELSE 0 END AS single_date
  FROM base b JOIN absent a USING (UploadId) LEFT JOIN reps r USING (UploadId) LEFT JOIN cleaned c USING (UploadId)
),
measures AS (
  SELECT *,
    (missing_column + bad_date + single_date + bad_quantity + bad_unit_price) = 0 AS cleaned_ok,
    CASE WHEN (missing_column + bad_date + single_date + bad_quantity + bad_unit_price) = 0
              AND clean_rows = 0 THEN 1 ELSE 0 END AS no_clean_rows,
    CASE WHEN (missing_column + bad_date + single_date + bad_quantity + bad_unit_price) = 0
              AND clean_customers BETWEEN 1 AND 15 THEN clean_customers ELSE 0 END AS few_customers,
    CASE WHEN bad_quantity = 0 AND bad_unit_price = 0 THEN non_positive_rows ELSE 0 END AS non_positive
  FROM m0
),
report AS (
  SELECT UploadId, rule, severity, count FROM (
    SELECT UploadId, 'missing_column' AS rule, 'error' AS severity, missing_column AS count FROM measures
    UNION ALL SELECT UploadId, 'bad_date', 'error', bad_date FROM measures
    UNION ALL SELECT UploadId, 'single_date', 'error', single_date FROM measures
    UNION ALL SELECT UploadId, 'bad_quantity', 'error', bad_quantity FROM measures
    UNION ALL SELECT UploadId, 'bad_unit_price', 'error', bad_unit_price FROM measures
    UNION ALL SELECT UploadId, 'no_clean_rows', 'error', no_clean_rows FROM measures
    UNION ALL SELECT UploadId, 'few_customers', 'error', few_customers FROM measures
    UNION ALL SELECT UploadId, 'missing_customer', 'warning', missing_customer FROM measures
    UNION ALL SELECT UploadId, 'duplicates', 'warning', duplicates FROM measures
    UNION ALL SELECT UploadId, 'non_positive', 'warning', non_positive FROM measures
    UNION ALL SELECT UploadId, 'cancelled', 'warning', cancelled FROM measures
    UNION ALL SELECT UploadId, 'missing_StockCode', 'warning', missing_StockCode FROM measures
    UNION ALL SELECT UploadId, 'missing_Description', 'warning', missing_Description FROM measures
    UNION ALL SELECT UploadId, 'missing_Country', 'warning', missing_Country FROM measures)
  WHERE count > 0 AND (rule = 'missing_column'
    OR UploadId IN (SELECT UploadId FROM absent WHERE missing_column = 0))
)"""

QUALITY_REPORT_SQL = _with(UPLOAD_MEASURES_CTE, "SELECT * FROM report")

UPLOAD_PUBLISH_SQL = _with(UPLOAD_MEASURES_CTE, """
SELECT m.UploadId,
       CASE WHEN coalesce(r.errors, 0) = 0 THEN 'published' ELSE 'rejected' END AS verdict,
       coalesce(r.errors, 0) AS errors, coalesce(r.warnings, 0) AS warnings,
       CASE WHEN cleaned_ok THEN clean_rows ELSE 0 END AS processable_rows,
       CASE WHEN cleaned_ok THEN clean_customers ELSE 0 END AS processable_customers
FROM measures m LEFT JOIN (
  SELECT UploadId, count(*) FILTER (WHERE severity = 'error') AS errors,
         count(*) FILTER (WHERE severity = 'warning') AS warnings
  FROM report GROUP BY UploadId) r USING (UploadId)
""")

_TEN_SEGMENTS = """(VALUES ('Champions', 0, 'maintain'), ('Loyal Customers', 1, 'maintain'),
  ('Potential Loyalists', 2, 'nurture'), ('New Customers', 3, 'nurture'), ('Promising', 4, 'nurture'),
  ('Need Attention', 5, 'win back'), ('At Risk', 6, 'win back'), ('Can''t Lose Them', 7, 'win back'),
  ('Hibernating', 8, 'low-cost wake-up'), ('Lost', 9, 'low-cost wake-up')) ten(Segment, SegmentOrder, ExpectedGroup)"""

STRATEGY_VALIDATION_SQL = f"""
WITH s AS (SELECT * FROM segment_strategies),
v AS (
  SELECT 'missing_field' AS "check", (SELECT count(*) FROM s WHERE
      Segment IS NULL OR trim(Segment) = '' OR LocalName IS NULL OR trim(LocalName) = ''
      OR OperationGroup IS NULL OR trim(OperationGroup) = '' OR PriorityLevel IS NULL
      OR trim(PriorityLevel) = '' OR CustomerCharacteristics IS NULL
      OR trim(CustomerCharacteristics) = '' OR RecommendationReason IS NULL
      OR trim(RecommendationReason) = '' OR OperationGoal IS NULL OR len(OperationGoal) = 0
      OR Actions IS NULL OR len(Actions) = 0 OR SuccessMetrics IS NULL
      OR len(SuccessMetrics) = 0) AS violations
  UNION ALL SELECT 'duplicate_segment',
    (SELECT count(*) - count(DISTINCT coalesce(Segment, chr(0))) FROM s)
  UNION ALL SELECT 'unknown_segment',
    (SELECT count(*) FROM s WHERE Segment IS NULL OR Segment NOT IN (SELECT Segment FROM {_TEN_SEGMENTS}))
  UNION ALL SELECT 'missing_segment',
    (SELECT count(*) FROM {_TEN_SEGMENTS} WHERE Segment NOT IN (SELECT Segment FROM s WHERE Segment IS NOT NULL))
  UNION ALL SELECT 'bad_group',
    (SELECT count(*) FROM s WHERE OperationGroup IS NULL
       OR OperationGroup NOT IN ('maintain', 'nurture', 'win back', 'low-cost wake-up'))
  UNION ALL SELECT 'bad_priority',
    (SELECT count(*) FROM s WHERE PriorityLevel IS NULL
       OR PriorityLevel NOT IN ('highest', 'high', 'medium-high', 'medium', 'medium-low', 'low'))
  UNION ALL SELECT 'group_mismatch',
    (SELECT count(*) FROM s JOIN {_TEN_SEGMENTS} USING (Segment)
     WHERE OperationGroup IS DISTINCT FROM ExpectedGroup)
)
SELECT "check", violations, violations = 0 AS ok FROM v
"""

_TEXTS = ["ShortMessage", "CareMessage", "RecommendedAction", "AvoidAction"]
_BANNED = ["churn probability", "ai prediction", "conversion probability", "clv", "discount",
           "coupon", "free gift", "stock", "compensation"]

TEMPLATE_VALIDATION_SQL = f"""
WITH t AS (SELECT * FROM message_templates),
v AS (
  SELECT 'blank_text' AS "check", (SELECT count(*) FROM t WHERE
    {" OR ".join(f"{c} IS NULL OR trim({c}) = ''" for c in _TEXTS)}) AS violations
  UNION ALL SELECT 'duplicate_segment',
    (SELECT count(*) - count(DISTINCT coalesce(Segment, chr(0))) FROM t)
  UNION ALL SELECT 'unknown_segment',
    (SELECT count(*) FROM t WHERE Segment IS NULL OR Segment NOT IN (SELECT Segment FROM {_TEN_SEGMENTS}))
  UNION ALL SELECT 'missing_segment',
    (SELECT count(*) FROM {_TEN_SEGMENTS} WHERE Segment NOT IN (SELECT Segment FROM t WHERE Segment IS NOT NULL))
  UNION ALL SELECT 'banned_term', (SELECT count(*) FROM t WHERE
    {" OR ".join(f"strpos(lower(coalesce({c}, '')), '{b}') > 0" for c in _TEXTS for b in _BANNED)})
  UNION ALL SELECT 'unknown_placeholder', (SELECT count(*) FROM t WHERE
    {" OR ".join(f"len(list_filter(regexp_extract_all(coalesce({c}, ''), '\\{{([^{{}}]*)\\}}', 1), lambda x: x NOT IN ('customer_id', 'last_product', 'top_product', 'last_date', 'frequency', 'order_count'))) > 0" for c in _TEXTS)})
)
SELECT "check", violations, violations = 0 AS ok FROM v
"""

RECOMMENDATIONS_CTE = SEGMENTED_CTE + f""",
per AS (SELECT Segment, count(*) AS n, sum(Monetary) AS m, sum(Recency) AS r, sum(Frequency) AS f
        FROM customers GROUP BY Segment),
tot AS (SELECT count(*) AS all_n, coalesce(sum(Monetary), 0) AS all_m FROM customers),
recs0 AS (
  SELECT ten.Segment, ten.SegmentOrder, s.LocalName, s.OperationGroup, s.PriorityLevel,
         CASE s.PriorityLevel WHEN 'highest' THEN 6 WHEN 'high' THEN 5 WHEN 'medium-high' THEN 4
              WHEN 'medium' THEN 3 WHEN 'medium-low' THEN 2 WHEN 'low' THEN 1 ELSE 0 END
           AS PriorityRank,
         coalesce(p.n, 0) AS CustomerCount,
         CASE WHEN tot.all_n = 0 THEN 0 ELSE coalesce(p.n, 0) / tot.all_n END AS CustomerShare,
         coalesce(p.m, 0) AS MonetaryTotal,
         CASE WHEN tot.all_m = 0 THEN 0 ELSE coalesce(p.m, 0) / tot.all_m END AS MonetaryShare,
         CASE WHEN coalesce(p.n, 0) = 0 THEN 0 ELSE p.m / p.n END AS AverageMonetary,
         CASE WHEN coalesce(p.n, 0) = 0 THEN 0 ELSE p.r / p.n END AS AverageRecency,
         CASE WHEN coalesce(p.n, 0) = 0 THEN 0 ELSE p.f / p.n END AS AverageFrequency,
         coalesce(p.n, 0) > 0 AS SegmentExists, s.Actions,
         s.RecommendationReason AS reason, s.OperationGoal, s.SuccessMetrics
  FROM {_TEN_SEGMENTS} LEFT JOIN segment_strategies s USING (Segment)
  LEFT JOIN per p USING (Segment), tot
),
recs AS (
  SELECT *, CASE WHEN SegmentExists THEN
      format('{{:,}}', CustomerCount) || ' customers, ' || printf('%.2f', CustomerShare * 100)
      || '% of customers, ' || printf('%.2f', MonetaryShare * 100) || '% of spend; average Recency '
      || printf('%.1f', AverageRecency) || ' days, average Frequency '
      || printf('%.2f', AverageFrequency) || '. '
    ELSE 'No customers in this segment yet. ' END || coalesce(reason, '') AS RecommendationReason
  FROM recs0
)"""

SEGMENT_RECOMMENDATIONS_SQL = _with(RECOMMENDATIONS_CTE, """
SELECT Segment, LocalName, OperationGroup, PriorityLevel, PriorityRank, CustomerCount,
       CustomerShare, MonetaryTotal, MonetaryShare, AverageMonetary, AverageRecency,
       AverageFrequency, SegmentExists, Actions, RecommendationReason
FROM recs
""")

GROUP_OVERVIEW_SQL = _with(RECOMMENDATIONS_CTE, """
SELECT g.OperationGroup,
       coalesce(string_agg(r.Segment, ', ' ORDER BY r.SegmentOrder), '') AS Segments,
       coalesce(sum(r.CustomerCount), 0) AS CustomerCount,
       coalesce(sum(r.CustomerShare), 0) AS CustomerShare,
       coalesce(sum(r.MonetaryTotal), 0) AS MonetaryTotal,
       coalesce(sum(r.MonetaryShare), 0) AS MonetaryShare,
       arg_max(r.PriorityLevel, (r.PriorityRank, r.MonetaryShare, r.CustomerCount, -r.SegmentOrder))
         AS HighestPriority
FROM (VALUES ('maintain'), ('nurture'), ('win back'), ('low-cost wake-up')) g(OperationGroup)
LEFT JOIN recs r USING (OperationGroup)
GROUP BY g.OperationGroup
""")

HIGH_PRIORITY_METRICS_SQL = _with(RECOMMENDATIONS_CTE, """
SELECT coalesce(sum(CustomerCount) FILTER (WHERE PriorityLevel IN ('highest', 'high')), 0) AS customers,
       coalesce(sum(MonetaryTotal) FILTER (WHERE PriorityLevel IN ('highest', 'high')), 0.0) AS monetary
FROM recs
""")

VALUE_RISK_MATRIX_SQL = _with(RECOMMENDATIONS_CTE, """
SELECT Segment, OperationGroup, PriorityLevel, CustomerCount, CustomerShare, MonetaryShare,
       AverageRecency
FROM recs WHERE SegmentExists
""")

TOP_PRIORITY_ACTIONS_SQL = _with(RECOMMENDATIONS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY PriorityRank DESC, MonetaryShare DESC, CustomerCount DESC,
                                        Segment) AS INTEGER) AS rank,
       Segment, PriorityLevel, OperationGroup, CustomerCount, MonetaryShare, Actions[1] AS FirstAction
FROM recs WHERE SegmentExists
ORDER BY PriorityRank DESC, MonetaryShare DESC, CustomerCount DESC, Segment
LIMIT 3
""")

STRATEGY_CARDS_SQL = _with(RECOMMENDATIONS_CTE, """
SELECT Segment, LocalName, OperationGroup, PriorityLevel, Actions[1] AS FirstAction,
       CustomerCount, CustomerShare, MonetaryTotal, MonetaryShare, SegmentExists
FROM recs WHERE OperationGroup IN ('win back', 'maintain')
""")

TARGET_CUSTOMERS_SQL = _with(SEGMENTED_CTE, """
SELECT CAST(row_number() OVER (ORDER BY c.Recency DESC, c.CustomerID) AS INTEGER) AS rank,
       c.CustomerID, c.Recency, c.Frequency, c.Monetary, c.Segment, s.LocalName, s.OperationGroup,
       s.PriorityLevel, s.Actions[1] AS RecommendedAction
FROM customers c JOIN segment_strategies s USING (Segment)
WHERE s.OperationGroup IN ('win back') AND strpos(lower(c.CustomerID), '10') > 0
ORDER BY c.Recency DESC, c.CustomerID
LIMIT 100
""")

CUSTOMER_FEATURES_CTE = CLEAN_LINES_CTE + """,
fl AS (SELECT CustomerID, InvoiceNo, StockCode, InvoiceDate, coalesce(Description, '') AS Description,
              Quantity FROM clean),
per AS (SELECT CustomerID, max(InvoiceDate) AS last_ts, count(DISTINCT InvoiceNo) AS OrderCount,
               CAST(coalesce(sum(Quantity), 0) AS DOUBLE) AS TotalQuantity FROM fl GROUP BY CustomerID),
at_last AS (
  SELECT fl.CustomerID, fl.Description, min((fl.InvoiceNo, fl.StockCode)) AS first_pos
  FROM fl JOIN per ON fl.CustomerID = per.CustomerID AND fl.InvoiceDate = per.last_ts
  WHERE fl.Description <> '' GROUP BY fl.CustomerID, fl.Description
),
top3 AS (
  SELECT CustomerID, string_agg(Description, ', ' ORDER BY first_pos, Description) AS products
  FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY first_pos, Description) AS i
        FROM at_last) WHERE i <= 3 GROUP BY CustomerID
),
units AS (
  SELECT CustomerID, arg_min(Description, (-q, Description)) AS top_product FROM (
    SELECT CustomerID, Description, sum(Quantity) AS q FROM fl WHERE Description <> ''
    GROUP BY CustomerID, Description) GROUP BY CustomerID
),
features AS (
  SELECT per.CustomerID, strftime(per.last_ts, '%Y-%m-%d') AS LastPurchaseDate,
         coalesce(top3.products, '') AS LastPurchasedProducts,
         coalesce(units.top_product, '') AS TopPurchasedProduct, OrderCount, TotalQuantity
  FROM per LEFT JOIN top3 USING (CustomerID) LEFT JOIN units USING (CustomerID)
)"""

CUSTOMER_FEATURES_SQL = _with(CUSTOMER_FEATURES_CTE, "SELECT * FROM features")

LATEST_STATUS_CTE = r"""
acc AS (
  SELECT RunId, regexp_replace(trim(coalesce(CustomerID, '')), '^(-?[0-9]+)\.0$', '\1') AS CustomerID,
         Status, MerchantNote, UpdatedAt
  FROM status_events
  WHERE Status IN ('to contact', 'contacted', 'follow up', 'done', 'do not contact')
    AND regexp_replace(trim(coalesce(CustomerID, '')), '^(-?[0-9]+)\.0$', '\1') <> ''
),
latest AS (
  SELECT RunId, CustomerID, Status, coalesce(MerchantNote, '') AS MerchantNote, UpdatedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY RunId, CustomerID
                                 ORDER BY UpdatedAt DESC, Status DESC, MerchantNote DESC NULLS LAST) AS i
    FROM acc) WHERE i = 1
)"""

LATEST_STATUS_SQL = _with(LATEST_STATUS_CTE, "SELECT * FROM latest")

# Contact queue: features + latest status of one run + rule table + exact Monetary p75.
ACTION_QUEUE_CTE = (SEGMENTED_CTE + CUSTOMER_FEATURES_CTE[len(CLEAN_LINES_CTE):] + ","
                    + LATEST_STATUS_CTE + r""",
p75 AS (SELECT coalesce(quantile_cont(Monetary, 0.75), 0) AS p75 FROM rfm),
rules AS (SELECT * FROM (VALUES
  ('Can''t Lose Them', 'act now', 100, 10), ('At Risk', 'follow up first', 82, 9),
  ('Champions', 'maintain', 80, 8), ('Loyal Customers', 'maintain', 75, 7),
  ('Need Attention', 'follow up first', 70, 6), ('Potential Loyalists', 'nurture', 60, 5),
  ('New Customers', 'onboard', 55, 4), ('Promising', 'watch', 45, 3),
  ('Hibernating', 'low-cost touch', 35, 2), ('Lost', 'low priority', 20, 1))
  r(Segment, label, base, sort_rank)),
q0 AS (
  SELECT c.CustomerID, c.Segment, s.LocalName, s.OperationGroup, s.PriorityLevel,
         CASE WHEN c.Segment = 'At Risk' AND c.Monetary >= p75.p75 THEN 'act now' ELSE r.label END
           AS ActionPriorityLabel,
         round(least((CASE WHEN c.Segment = 'At Risk' AND c.Monetary >= p75.p75 THEN 92 ELSE r.base END)
                     + CASE WHEN p75.p75 = 0 THEN 0 ELSE 7 * least(c.Monetary / p75.p75, 1) END
                     + 2 * least(c.Recency / 365, 1) + least(c.Frequency / 20, 1), 100), 2)
           AS ActionPriorityScore,
         c.Recency, c.Frequency, c.Monetary,
         coalesce(f.LastPurchaseDate, '') AS LastPurchaseDate,
         coalesce(f.LastPurchasedProducts, '') AS LastPurchasedProducts,
         coalesce(f.TopPurchasedProduct, '') AS TopPurchasedProduct,
         coalesce(f.OrderCount, 0) AS OrderCount, coalesce(f.TotalQuantity, 0) AS TotalQuantity,
         coalesce(l.Status, 'to contact') AS Status, coalesce(l.MerchantNote, '') AS MerchantNote,
         r.sort_rank
  FROM customers c JOIN segment_strategies s USING (Segment) JOIN rules r USING (Segment)
  LEFT JOIN features f USING (CustomerID)
  LEFT JOIN (SELECT * FROM latest WHERE RunId = 'run_20250102_080000_a7f3') l USING (CustomerID),
  p75
),
queue AS (
  SELECT row_number() OVER (ORDER BY sort_rank DESC, Monetary DESC, Recency DESC, Frequency DESC,
                                     CustomerID) AS queue_rank,
         * EXCLUDE (sort_rank)
  FROM q0
)""")

ACTION_QUEUE_SQL = _with(ACTION_QUEUE_CTE, "SELECT * FROM queue")

QUEUE_METRICS_SQL = _with(ACTION_QUEUE_CTE, """
SELECT count(*) AS queue_size, count(*) FILTER (WHERE ActionPriorityLabel = 'act now') AS act_now,
       count(*) FILTER (WHERE Monetary >= (SELECT p75 FROM p75)) AS high_value,
       coalesce(sum(Monetary), 0) AS monetary_total
FROM queue
""")

QUEUE_SORTED_SQL = _with(ACTION_QUEUE_CTE, """
SELECT row_number() OVER (ORDER BY ActionPriorityScore DESC, CustomerID) AS score_rank,
       CustomerID, ActionPriorityScore, Segment, Monetary
FROM queue
""")

QUEUE_FILTERED_SQL = _with(ACTION_QUEUE_CTE, """
SELECT queue_rank, CustomerID, ActionPriorityLabel, Status, Monetary FROM queue
WHERE ActionPriorityLabel IN ('act now', 'follow up first') AND Status IN ('to contact')
  AND strpos(lower(CustomerID), '90') > 0
""")

_RENDER = """replace(replace(replace(replace(replace(replace(coalesce({t}, ''),
    '{{customer_id}}', q.CustomerID),
    '{{last_product}}', CASE WHEN q.LastPurchasedProducts <> '' THEN q.LastPurchasedProducts ELSE 'your recent purchase' END),
    '{{top_product}}', CASE WHEN q.TopPurchasedProduct <> '' THEN q.TopPurchasedProduct ELSE 'your usual products' END),
    '{{last_date}}', CASE WHEN q.LastPurchaseDate <> '' THEN q.LastPurchaseDate ELSE 'your last visit' END),
    '{{frequency}}', format('{{:,.0f}}', CAST(q.Frequency AS DOUBLE))),
    '{{order_count}}', format('{{:,.0f}}', CAST(q.OrderCount AS DOUBLE)))"""

CONTACT_MESSAGES_SQL = _with(ACTION_QUEUE_CTE, f"""
SELECT q.CustomerID,
       'Spent ' || format('{{:,.0f}}', q.Monetary) || ', bought '
       || format('{{:,.0f}}', CAST(q.Frequency AS DOUBLE)) || ' times, no purchase for '
       || format('{{:,.0f}}', CAST(q.Recency AS DOUBLE)) || ' days; '
       || coalesce(s.CustomerCharacteristics, '') || ' Usual product: '
       || CASE WHEN q.TopPurchasedProduct <> '' THEN q.TopPurchasedProduct ELSE 'none' END || '.'
         AS ContactReason,
       {_RENDER.format(t="t.RecommendedAction")} AS NextBestAction,
       {_RENDER.format(t="t.ShortMessage")} AS ShortMessage,
       {_RENDER.format(t="t.CareMessage")} AS CareMessage,
       {_RENDER.format(t="t.AvoidAction")} AS AvoidAction
FROM queue q LEFT JOIN message_templates t USING (Segment)
LEFT JOIN segment_strategies s USING (Segment)
""")
