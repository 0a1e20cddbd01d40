"""Reference DuckDB SQL for the demand and report queries."""

from depotmart.queries.ledger_sql import week_end_sql

_DATED_FACTS = "mart_penjualan JOIN mart_waktu USING (id_waktu)"
_GALLONS = "coalesce(sum(jumlah_galon), 0)::BIGINT AS gallons"
_LITRES = "sum(if(isfinite(liter_terpakai), liter_terpakai, 0)) AS litres"
_REVENUE = "sum(total_pendapatan)::BIGINT AS revenue"


def _label_subquery(table: str, key: str, label: str) -> str:
    return (
        f"(SELECT min({label}) FROM {table} WHERE {table}.{key} = mart_penjualan.{key})"
    )


_CUSTOMER_TYPE = _label_subquery("mart_pelanggan", "id_pelanggan", "jenis_pelanggan")
_SERVICE = _label_subquery("mart_layanan", "id_layanan", "jenis_layanan")


def daily_series_sql(key: str) -> str:
    """Build SQL for gap-filled daily demand per ``key``. ``business`` is a constant key for the total."""
    return f"""
    WITH sold AS (
        SELECT {key}, tanggal AS ds, sum(jumlah_galon) AS gallons
        FROM (SELECT *, 'all' AS business FROM {_DATED_FACTS}) GROUP BY ALL
    ), spine AS (
        SELECT {key}, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
        FROM sold GROUP BY {key}
    )
    SELECT {key}, ds, coalesce(gallons, 0)::DOUBLE AS y, (y = 0)::BIGINT AS is_libur,
        (y > 0)::BIGINT AS is_buka, (isodow(ds) >= 6)::BIGINT AS is_weekend
    FROM spine LEFT JOIN sold USING ({key}, ds)"""


def weekly_series_sql(key: str) -> str:
    return f"""
    SELECT *, lag(y, 1, 0) OVER (PARTITION BY {key} ORDER BY ds) AS lag_1
    FROM (
        SELECT {key}, {week_end_sql("ds")} AS ds, sum(y) AS y, sum(is_libur)::BIGINT AS is_libur,
            sum(is_buka)::BIGINT AS is_buka, sum(is_weekend)::BIGINT AS is_weekend
        FROM ({daily_series_sql(key)}) GROUP BY ALL
    )"""


DAILY_DEMAND = f"""
SELECT tanggal AS ds, sum(jumlah_galon)::DOUBLE AS y FROM {_DATED_FACTS} GROUP BY ALL ORDER BY ds"""

DAILY_DEMAND_FILLED = daily_series_sql("id_pelanggan")

WEEKLY_FEATURES = f"SELECT * EXCLUDE (business) FROM ({weekly_series_sql('business')})"

WEEKLY_FEATURES_BY_CUSTOMER = weekly_series_sql("id_pelanggan")

WEEKLY_DEMAND_BY_SEGMENT = f"""
WITH labelled AS (
    SELECT *, coalesce({_CUSTOMER_TYPE}, '(missing)') AS jenis_pelanggan,
        coalesce({_SERVICE}, '(missing)') AS jenis_layanan, {week_end_sql("tanggal")} AS ds
    FROM {_DATED_FACTS}
), sold AS (
    SELECT jenis_pelanggan, jenis_layanan, ds, {_GALLONS}, {_LITRES}, {_REVENUE}
    FROM labelled GROUP BY ALL
), spine AS (
    SELECT jenis_pelanggan, jenis_layanan,
        unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAY))::DATE AS ds
    FROM sold GROUP BY jenis_pelanggan, jenis_layanan
)
SELECT jenis_pelanggan, jenis_layanan, ds, coalesce(gallons, 0) AS gallons,
    coalesce(litres, 0) AS litres, coalesce(revenue, 0) AS revenue
FROM spine LEFT JOIN sold USING (jenis_pelanggan, jenis_layanan, ds)"""

MONTHLY_SALES_ROLLUP = f"""
WITH labelled AS (
    SELECT *, coalesce({_SERVICE}, '(missing)') AS name,
        unnest([strftime(tanggal, '%Y-%m'), strftime(tanggal, '%Y'), 'all']) AS period
    FROM {_DATED_FACTS}
)
SELECT period, grouping(name) = 1 AS all_services, coalesce(name, '(all)') AS service,
    count(*) AS fact_rows, {_GALLONS}, {_LITRES}, {_REVENUE},
    sum(total_modal)::BIGINT AS cost, sum(total_laba)::BIGINT AS profit
FROM labelled GROUP BY period, ROLLUP (name)"""

TOP_CUSTOMERS = f"""
WITH bought AS (SELECT tahun, id_pelanggan, {_GALLONS}, {_REVENUE} FROM {_DATED_FACTS} GROUP BY ALL)
SELECT tahun,
    row_number() OVER (PARTITION BY tahun ORDER BY gallons DESC, id_pelanggan) AS position,
    id_pelanggan,
    (SELECT min(nama_pelanggan) FROM mart_pelanggan WHERE id_pelanggan = bought.id_pelanggan)
        AS nama_pelanggan,
    gallons, revenue, gallons / nullif(sum(gallons) OVER (PARTITION BY tahun), 0) AS share
FROM bought QUALIFY position <= 10"""

WEEKDAY_DEMAND_PROFILE = f"""
SELECT id_layanan, dayname(ds) AS nama_hari, count(*) AS n_days,
    count(*) FILTER (y = 0) AS zero_days, avg(y) AS mean_gallons,
    sum(y) / nullif(sum(sum(y)) OVER (PARTITION BY id_layanan), 0) AS share
FROM ({daily_series_sql("id_layanan")}) GROUP BY id_layanan, nama_hari"""

CLOSURE_RUNS = f"""
SELECT id_layanan, min(ds) AS first_date, max(ds) AS last_date, count(*) AS n_days
FROM (
    SELECT *, sum(1 - is_libur) OVER (PARTITION BY id_layanan ORDER BY ds) AS active_days_so_far
    FROM ({daily_series_sql("id_layanan")})
)
WHERE is_libur = 1 GROUP BY id_layanan, active_days_so_far"""
