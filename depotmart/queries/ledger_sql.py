"""Reference DuckDB SQL for the ledger queries."""

from depotmart.tables import DATA_COLUMNS, MONEY_COLUMNS, REQUIRED_COLUMNS

DATA_COLUMN_LIST = ", ".join(DATA_COLUMNS)
REQUIRED_COLUMN_LIST = ", ".join(REQUIRED_COLUMNS)
HAS_REQUIRED_KEYS = "tanggal IS NOT NULL AND nama_pelanggan IS NOT NULL"


def strip_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def normalise_sql(expr: str) -> str:
    return f"coalesce(lower({strip_sql(expr)}), '')"


def week_end_sql(date_expr: str) -> str:
    return f"({date_expr} + (7 - isodow({date_expr}))::INT)"


def _parse_date_sql(expr: str) -> str:
    pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_strptime({expr}, '%d/%m/%y')::DATE, NULL)"


def _parse_integer_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


def _money_digits_sql(expr: str) -> str:
    return strip_sql(
        f"translate(replace(lower(coalesce({expr}, '')), 'rp', ''), '.,', '')"
    )


def _parse_money_sql(expr: str) -> str:
    return f"if({_money_digits_sql(expr)} = '', 0, {_parse_integer_sql(_money_digits_sql(expr))})"


def typed(ledger_query: str) -> str:
    """Build SQL that parses raw rows into typed columns and flags each kind of parse error."""
    litres_expr = strip_sql("liter_terpakai")
    return f"""
    SELECT *,
        tanggal IS NULL AS bad_date,
        {" OR ".join(f"{name} IS NULL" for name in MONEY_COLUMNS)} AS bad_money,
        jumlah_galon IS NULL OR liter_terpakai IS NULL AS bad_quantity,
        NOT (bad_date OR bad_money OR bad_quantity) AS readable
    FROM (
        SELECT * REPLACE (
            {_parse_date_sql("tanggal")} AS tanggal,
            {normalise_sql("nama_pelanggan")} AS nama_pelanggan,
            coalesce(nullif({normalise_sql("jenis_pelanggan")}, ''), 'unknown') AS jenis_pelanggan,
            {normalise_sql("jenis_layanan")} AS jenis_layanan,
            {_parse_integer_sql(strip_sql("jumlah_galon"))} AS jumlah_galon,
            CASE WHEN regexp_full_match({litres_expr}, '[+-]?[0-9]+([.][0-9]+)?')
                AND try_cast(split_part({litres_expr}, '.', 1) AS BIGINT) IS NOT NULL
                THEN try_cast({litres_expr} AS DOUBLE) END AS liter_terpakai,
            {", ".join(f"{_parse_money_sql(name)} AS {name}" for name in MONEY_COLUMNS)}
        )
        FROM ({ledger_query})
    )"""


def validated(ledger_query: str) -> str:
    return f"""
    SELECT min(row_id) AS row_id, {DATA_COLUMN_LIST}, count(*) AS copies
    FROM ({ledger_query}) WHERE {HAS_REQUIRED_KEYS} GROUP BY ALL"""


def clean_ledger_sql(ledger_query: str) -> str:
    return f"SELECT row_id, {REQUIRED_COLUMN_LIST} FROM ({typed(validated(ledger_query))}) WHERE readable"


LEDGER_VALIDATE = validated("FROM ledger_rows")

LEDGER_CLEAN = clean_ledger_sql("FROM ledger_rows")

LEDGER_REJECTS = f"""
WITH raw AS (
    SELECT row_id,
        min(row_id) OVER (PARTITION BY {DATA_COLUMN_LIST}) AS first_copy,
        list_filter(
            [if(tanggal IS NULL, 'tanggal', ''), if(nama_pelanggan IS NULL, 'nama_pelanggan', '')],
            lambda name: name <> '') AS null_keys
    FROM ledger_rows
)
SELECT row_id,
    CASE WHEN len(null_keys) > 0 THEN 'null_key' WHEN first_copy < row_id THEN 'repeat'
        WHEN bad_date THEN 'bad_date' WHEN bad_money THEN 'bad_money'
        WHEN bad_quantity THEN 'bad_quantity' END AS reason,
    if(reason = 'repeat', first_copy, NULL) AS first_row_id,
    CASE reason WHEN 'null_key' THEN null_keys WHEN 'repeat' THEN [] ELSE list_filter(
        [{", ".join(f"if({name} IS NULL, '{name}', '')" for name in REQUIRED_COLUMNS)}],
        lambda name: name <> '') END AS bad_columns
FROM raw JOIN ({typed("FROM ledger_rows")}) USING (row_id)
WHERE reason IS NOT NULL"""

LEDGER_PARSE_DATES = f"""
SELECT date_text, {_parse_date_sql("date_text")} AS tanggal,
    strftime(tanggal, '%Y%m%d')::BIGINT AS id_waktu, row_count
FROM (SELECT tanggal AS date_text, count(*) AS row_count FROM ledger_rows GROUP BY ALL)
WHERE date_text IS NOT NULL"""

LEDGER_PARSE_AMOUNTS = f"""
SELECT column_name, money_text, {_parse_money_sql("money_text")} AS amount,
    CASE WHEN {_money_digits_sql("money_text")} = '' THEN 'blank'
        WHEN amount IS NULL THEN 'bad' ELSE 'ok' END AS outcome,
    row_count
FROM (
    SELECT column_name, coalesce(cell, '') AS money_text, count(*) AS row_count
    FROM ledger_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(MONEY_COLUMNS)}))
    GROUP BY ALL
)"""

LEDGER_HIDDEN_DUPLICATES = f"""
WITH receipts AS (SELECT row_id, {strip_sql("no_nota")} AS no_nota FROM ledger_rows)
SELECT min(row_id) AS first_row_id, no_nota, list(row_id ORDER BY row_id) AS row_ids,
    (sum(jumlah_galon) - jumlah_galon)::BIGINT AS extra_gallons,
    (sum(total_pendapatan) - total_pendapatan)::BIGINT AS extra_revenue
FROM ({LEDGER_CLEAN}) JOIN receipts USING (row_id)
WHERE no_nota <> ''
GROUP BY no_nota, {REQUIRED_COLUMN_LIST}
HAVING count(*) > 1"""

LEDGER_AMOUNT_MISMATCHES = f"""
SELECT row_id, tanggal,
    try_cast(total_pendapatan - jumlah_galon::HUGEINT * harga_satuan AS BIGINT) AS revenue_gap,
    try_cast(total_laba - (total_pendapatan::HUGEINT - total_modal) AS BIGINT) AS profit_gap
FROM ({LEDGER_CLEAN})
WHERE revenue_gap IS DISTINCT FROM 0 OR profit_gap IS DISTINCT FROM 0"""

LEDGER_PRICE_OUTLIERS = f"""
WITH sales AS (SELECT *, strftime(tanggal, '%Y-%m') AS month FROM ({LEDGER_CLEAN})), usual AS (
    SELECT DISTINCT ON (jenis_layanan, month) jenis_layanan, month, harga_satuan AS usual_price
    FROM sales WHERE harga_satuan > 0
    GROUP BY jenis_layanan, month, harga_satuan ORDER BY count(*) DESC, harga_satuan
)
SELECT row_id, tanggal, jenis_layanan, harga_satuan, usual_price
FROM sales JOIN usual USING (jenis_layanan, month)
WHERE harga_satuan / usual_price NOT BETWEEN 0.5 AND 2"""

LEDGER_SUSPECT_DATES = f"""
SELECT row_id, clean.tanggal, entered_at::DATE AS entry_date,
    list_max(list_filter(
        list_transform(range(-200, 200), lambda n: (clean.tanggal + to_years(n::INT))::DATE),
        lambda day: day <= entered_at::DATE)) AS likely_date,
    clean.jumlah_galon
FROM ({LEDGER_CLEAN}) clean JOIN ledger_rows USING (row_id)
WHERE entered_at::DATE - clean.tanggal NOT BETWEEN 0 AND 365"""

LATE_ENTRY_RESTATEMENT = f"""
WITH sales AS (
    SELECT {week_end_sql("clean.tanggal")} AS ds, clean.jumlah_galon, entered_at::DATE - ds AS delay
    FROM ({LEDGER_CLEAN}) clean JOIN ledger_rows USING (row_id)
)
SELECT ds, sum(jumlah_galon)::BIGINT AS gallons,
    count(*) FILTER (delay > 0) AS late_rows,
    coalesce(sum(jumlah_galon) FILTER (delay > 0), 0)::BIGINT AS late_gallons,
    coalesce(max(delay) FILTER (delay > 0), 0) AS days_to_settle
FROM sales GROUP BY ds"""

LEDGER_APPLY_EDITS = f"""
WITH winners AS (
    FROM ledger_edits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT row_id, {DATA_COLUMN_LIST}, 'original' AS origin
FROM ledger_rows WHERE row_id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT row_id, {DATA_COLUMN_LIST}, if(row_id IN (SELECT row_id FROM ledger_rows), 'updated', 'inserted')
FROM winners WHERE NOT is_deleted"""
