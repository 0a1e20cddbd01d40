"""Customer profiling: name spelling variants, customer type changes and key collisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotmart.functions.keys import DEFAULT_KEY_DIGITS, customer_key
from depotmart.functions.text import normalize_text
from depotmart.operators.skew import add_previous_value, row_block
from depotmart.tables import DIM_CUSTOMER


def spellings(raw: DataFrame) -> DataFrame:
    """Count rows and raw spellings per normalised name, and pick the most frequent spelling.

    Ties go to the spelling that appears first.
    """
    spelling_counts = (
        raw.filter("nama_pelanggan IS NOT NULL")
        .groupBy(F.col("nama_pelanggan").alias("spelling"))
        .agg(F.count("*").alias("uses"), F.min("row_id").alias("first_use"))
    )
    return spelling_counts.groupBy(
        normalize_text(F.col("spelling")).alias("nama_pelanggan")
    ).agg(
        F.sum("uses").alias("row_count"),
        F.count("*").alias("spellings"),
        F.min_by("spelling", F.struct(-F.col("uses"), "first_use")).alias(
            "usual_spelling"
        ),
    )


def count_customer_sales(
    sales: DataFrame, key_digits: int = DEFAULT_KEY_DIGITS
) -> DataFrame:
    """Return the customer dimension with each customer's sales count in ``fact_rows``."""
    customers = sales.groupBy(*DIM_CUSTOMER.key).agg(F.count("*").alias("fact_rows"))
    return customers.withColumn(
        "id_pelanggan", customer_key(*map(F.col, DIM_CUSTOMER.key), key_digits)
    )


def find_key_collisions(
    sales: DataFrame, key_digits: int = DEFAULT_KEY_DIGITS
) -> DataFrame:
    """Find customers whose hash keys collide, with the full-width key that would distinguish them.

    ``same_text`` flags collisions that no key width can resolve, because name and type concatenate
    to the same hash input.
    """
    name, customer_type = map(F.col, DIM_CUSTOMER.key)
    key_window = Window.partitionBy("id_pelanggan")
    hash_input_window = Window.partitionBy(
        "id_pelanggan", F.concat_ws("_", name, customer_type)
    )
    return (
        count_customer_sales(sales, key_digits)
        .withColumn("members", F.count("*").over(key_window))
        .filter("members > 1")
        .select(
            *DIM_CUSTOMER.key,
            "id_pelanggan",
            "members",
            "fact_rows",
            customer_key(name, customer_type, 32).alias("wide_id"),
            (F.count("*").over(hash_input_window) > 1).alias("same_text"),
        )
    )


def find_type_changes(sales: DataFrame) -> DataFrame:
    """Find sales whose customer type differs from the previous sale for the same name."""
    name, old_type, new_type = map(F.col, ("nama_pelanggan", "old_type", "new_type"))
    renamed = sales.withColumnRenamed("jenis_pelanggan", "new_type")
    block = F.struct("tanggal", row_block())
    return (
        add_previous_value(
            renamed, ["nama_pelanggan"], ["row_id"], block, "new_type", "old_type"
        )
        .filter(old_type != new_type)
        .select(
            "row_id",
            name,
            "tanggal",
            old_type,
            new_type,
            customer_key(name, old_type).alias("old_id"),
            customer_key(name, new_type).alias("new_id"),
        )
    )
