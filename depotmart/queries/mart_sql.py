"""Reference DuckDB SQL for the mart queries."""

from depotmart.queries.star_sql import FACT_COLUMN_LIST, KEYED_SALES
from depotmart.tables import MONEY_COLUMNS

_DIMENSION_KEYS = {
    "mart_waktu": "id_waktu",
    "mart_pelanggan": "id_pelanggan",
    "mart_layanan": "id_layanan",
}

MART_NULL_PROFILE = f"""
SELECT column_name, row_count, row_count - filled AS null_count, null_count = 0 AS passed
FROM (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (if(isnan(liter_terpakai), NULL, liter_terpakai) AS liter_terpakai)
        FROM mart_penjualan
    )
) UNPIVOT (filled FOR column_name IN ({FACT_COLUMN_LIST}))"""

MART_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) - 1 AS extra_rows,
        count(DISTINCT {table}) AS versions
    FROM {table} GROUP BY {key} HAVING count(*) > 1"""
    for table, key in {"mart_penjualan": "id_transaksi", **_DIMENSION_KEYS}.items()
)

MART_ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, {key}::VARCHAR AS key_value, count(*) AS fact_rows,
        coalesce(sum(jumlah_galon), 0)::BIGINT AS gallons
    FROM mart_penjualan ANTI JOIN {table} USING ({key}) GROUP BY {key}"""
    for table, key in _DIMENSION_KEYS.items()
)

MART_REPAIR = f"""
FROM (
    FROM (SELECT DISTINCT * FROM mart_penjualan)
    QUALIFY count(*) OVER (PARTITION BY id_transaksi) = 1
)
{" ".join(f"SEMI JOIN {table} USING ({key})" for table, key in _DIMENSION_KEYS.items())}
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(liter_terpakai)"""

STORED_KEY_LOOKUP = f"""
SELECT row_id, id_waktu, mart_pelanggan.id_pelanggan, mart_layanan.id_layanan, jumlah_galon
FROM ({KEYED_SALES})
JOIN mart_pelanggan USING (nama_pelanggan, jenis_pelanggan)
JOIN mart_layanan USING (jenis_layanan)"""

MART_MERGE_LEDGER = f"""
WITH incoming AS (
    SELECT id_transaksi,
        coalesce((SELECT min(id_waktu) FROM mart_waktu WHERE tanggal = sale.tanggal), sale.id_waktu)
            AS id_waktu,
        coalesce(mart_pelanggan.id_pelanggan, sale.id_pelanggan) AS id_pelanggan,
        coalesce(mart_layanan.id_layanan, sale.id_layanan) AS id_layanan,
        jumlah_galon, liter_terpakai, {", ".join(MONEY_COLUMNS)}
    FROM ({KEYED_SALES}) sale
    LEFT JOIN mart_pelanggan USING (nama_pelanggan, jenis_pelanggan)
    LEFT JOIN mart_layanan USING (jenis_layanan)
)
FROM incoming UNION ALL FROM mart_penjualan ANTI JOIN incoming USING (id_transaksi)"""
