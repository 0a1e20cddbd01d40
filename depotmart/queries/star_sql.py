"""DuckDB reference SQL for the star schema queries."""

from depotmart.queries.ledger_sql import (
    HAS_REQUIRED_KEYS,
    LEDGER_APPLY_EDITS,
    LEDGER_CLEAN,
    LEDGER_VALIDATE,
    clean_ledger_sql,
    typed,
)
from depotmart.tables import FACT_SALES

FACT_COLUMN_LIST = ", ".join(FACT_SALES.columns)


def customer_id_sql(customer_type_expr: str, hash_length: int = 8) -> str:
    return f"'PLG_' || left(md5(nama_pelanggan || '_' || {customer_type_expr}), {hash_length})"


def keyed(sales_sql: str, order: str = "row_id") -> str:
    """Return SQL that numbers cleaned sales per customer and day and adds all four keys."""
    return f"""
    SELECT *,
        md5(concat_ws('_', tanggal || ' 00:00:00', nama_pelanggan, jenis_layanan, urutan))
            AS id_transaksi,
        strftime(tanggal, '%Y%m%d')::BIGINT AS id_waktu,
        {customer_id_sql("jenis_pelanggan")} AS id_pelanggan,
        'LYN_' || left(md5(jenis_layanan), 8) AS id_layanan
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY tanggal, nama_pelanggan ORDER BY {order}) - 1 AS urutan
        FROM ({sales_sql})
    )"""


KEYED_SALES = keyed(LEDGER_CLEAN)

STAR_LOAD = f"SELECT {FACT_COLUMN_LIST} FROM ({KEYED_SALES})"

DIM_DATE_BUILD = f"""
SELECT DISTINCT id_waktu, tanggal, day(tanggal) AS hari, dayname(tanggal) AS nama_hari,
    month(tanggal) AS bulan, monthname(tanggal) AS nama_bulan, year(tanggal) AS tahun
FROM ({KEYED_SALES})"""

DIM_CUSTOMER_BUILD = f"""
SELECT DISTINCT id_pelanggan, nama_pelanggan, jenis_pelanggan FROM ({KEYED_SALES})"""

DIM_SERVICE_BUILD = f"SELECT DISTINCT id_layanan, jenis_layanan FROM ({KEYED_SALES})"

TRANSACTION_KEYS = f"""
SELECT row_id, tanggal, nama_pelanggan, urutan, id_transaksi FROM ({KEYED_SALES})"""

FACT_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY tanggal, nama_pelanggan, row_id) AS position, {FACT_COLUMN_LIST}
FROM ({KEYED_SALES}) QUALIFY position <= 5"""

STAR_LOAD_STRICT = f"""
WITH kept AS ({typed(LEDGER_VALIDATE)}), facts AS ({STAR_LOAD}), checks(check_name, violations) AS (
    SELECT 'empty_input', (count(*) = 0)::BIGINT FROM ledger_rows
    UNION ALL SELECT 'bad_date', count(*) FROM kept WHERE bad_date
    UNION ALL SELECT 'bad_money', count(*) FROM kept WHERE bad_money
    UNION ALL SELECT 'bad_quantity', count(*) FROM kept WHERE bad_quantity
    UNION ALL SELECT 'duplicate_transaction', count(*) - count(DISTINCT id_transaksi) FROM facts
    UNION ALL SELECT 'duplicate_date_key', count(*) - count(DISTINCT id_waktu)
        FROM ({DIM_DATE_BUILD})
    UNION ALL SELECT 'unknown_customer', count(*)
        FROM facts ANTI JOIN ({DIM_CUSTOMER_BUILD}) USING (id_pelanggan)
    UNION ALL SELECT 'unknown_service', count(*)
        FROM facts ANTI JOIN ({DIM_SERVICE_BUILD}) USING (id_layanan)
)
SELECT *, max(violations) OVER () = 0 AS published FROM checks"""

STAGE_ROW_COUNTS = f"""
SELECT 'extracted' AS stage, count(*) AS row_count FROM ledger_rows
UNION ALL SELECT 'with_keys', count(*) FROM ledger_rows WHERE {HAS_REQUIRED_KEYS}
UNION ALL SELECT 'validated', count(*) FROM ({LEDGER_VALIDATE})
UNION ALL SELECT 'quarantined', count(*) FROM ({typed(LEDGER_VALIDATE)}) WHERE NOT readable
UNION ALL SELECT 'fact_penjualan', count(*) FROM ({STAR_LOAD})
UNION ALL SELECT 'dim_waktu', count(*) FROM ({DIM_DATE_BUILD})
UNION ALL SELECT 'dim_pelanggan', count(*) FROM ({DIM_CUSTOMER_BUILD})
UNION ALL SELECT 'dim_layanan', count(*) FROM ({DIM_SERVICE_BUILD})"""

FACT_CHANGES_FROM_EDITS = f"""
WITH was AS ({STAR_LOAD}), now AS (SELECT {FACT_COLUMN_LIST} FROM ({keyed(clean_ledger_sql(LEDGER_APPLY_EDITS))}))
SELECT id_transaksi,
    CASE WHEN was.id_waktu IS NULL THEN 'insert' WHEN now.id_waktu IS NULL THEN 'delete'
        ELSE 'update' END AS change_kind,
    was.jumlah_galon AS old_gallons, now.jumlah_galon AS new_gallons,
    was.total_pendapatan AS old_revenue, now.total_pendapatan AS new_revenue
FROM was FULL JOIN now USING (id_transaksi)
WHERE {" OR ".join(f"was.{name} IS DISTINCT FROM now.{name}" for name in FACT_SALES.columns)}"""
