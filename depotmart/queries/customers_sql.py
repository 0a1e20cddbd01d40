"""Reference DuckDB SQL for the customer queries."""

from depotmart.queries.ledger_sql import LEDGER_CLEAN, normalise_sql
from depotmart.queries.star_sql import KEYED_SALES, customer_id_sql

CUSTOMER_SPELLINGS = f"""
SELECT {normalise_sql("spelling")} AS nama_pelanggan, sum(uses)::BIGINT AS row_count,
    count(*) AS spellings, first(spelling ORDER BY uses DESC, first_use) AS usual_spelling
FROM (
    SELECT nama_pelanggan AS spelling, count(*) AS uses, min(row_id) AS first_use
    FROM ledger_rows WHERE nama_pelanggan IS NOT NULL GROUP BY ALL
)
GROUP BY ALL"""

CUSTOMER_KEY_COLLISIONS = f"""
SELECT nama_pelanggan, jenis_pelanggan, id_pelanggan,
    count(*) OVER (PARTITION BY id_pelanggan) AS members, fact_rows,
    {customer_id_sql("jenis_pelanggan", 32)} AS wide_id,
    count(*) OVER (PARTITION BY nama_pelanggan || '_' || jenis_pelanggan) > 1 AS same_text
FROM (
    SELECT nama_pelanggan, jenis_pelanggan, id_pelanggan, count(*) AS fact_rows
    FROM ({KEYED_SALES}) GROUP BY ALL
)
QUALIFY members > 1"""

CUSTOMER_TYPE_CHANGES = f"""
SELECT *, {customer_id_sql("old_type")} AS old_id, {customer_id_sql("new_type")} AS new_id
FROM (
    SELECT row_id, nama_pelanggan, tanggal,
        lag(jenis_pelanggan) OVER (PARTITION BY nama_pelanggan ORDER BY tanggal, row_id)
            AS old_type,
        jenis_pelanggan AS new_type
    FROM ({LEDGER_CLEAN})
)
WHERE old_type <> new_type"""

CUSTOMER_REFILL_DUE = """
WITH dated AS (FROM mart_penjualan JOIN mart_waktu USING (id_waktu)), bought AS (
    SELECT id_pelanggan, tanggal, sum(jumlah_galon)::BIGINT AS gallons,
        tanggal - lag(tanggal) OVER (PARTITION BY id_pelanggan ORDER BY tanggal) AS gap
    FROM dated GROUP BY id_pelanggan, tanggal HAVING gallons > 0
)
SELECT id_pelanggan, count(*) AS purchases, max(tanggal) AS last_date,
    quantile_disc(gallons, 0.5) AS usual_gallons, quantile_disc(gap, 0.5) AS usual_gap,
    last_date + usual_gap::INT AS due_date,
    CASE WHEN purchases = 1 THEN 'single' WHEN today - last_date > 2 * max(gap) THEN 'lapsed'
        WHEN due_date <= today THEN 'due' ELSE 'stocked' END AS state
FROM bought, (SELECT max(tanggal) AS today FROM dated) GROUP BY id_pelanggan, today"""

CUSTOMER_COHORT_RETENTION = """
WITH dated AS (
    SELECT *, date_trunc('month', tanggal) AS month,
        min(month) FILTER (jumlah_galon > 0) OVER (PARTITION BY id_pelanggan) AS joined
    FROM mart_penjualan JOIN mart_waktu USING (id_waktu)
), spine AS (
    SELECT joined, count(DISTINCT id_pelanggan) AS cohort_size,
        unnest(generate_series(joined, (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS month
    FROM dated WHERE joined IS NOT NULL GROUP BY joined
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, month) AS months_since,
    cohort_size, count(DISTINCT id_pelanggan) FILTER (jumlah_galon > 0) AS active_customers,
    active_customers / cohort_size AS retention, coalesce(sum(jumlah_galon), 0)::BIGINT AS gallons,
    coalesce(sum(total_laba), 0)::BIGINT AS profit,
    sum(profit) OVER (PARTITION BY joined ORDER BY month) / cohort_size AS profit_per_customer
FROM spine LEFT JOIN dated USING (joined, month) GROUP BY joined, month, cohort_size"""
