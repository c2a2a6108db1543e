"""Remove the data of customers who have withdrawn consent from the zone tables.

Customer rows and accelerometer readings identify their customer, so they are filtered directly. Step
readings do not: the zone stores one copy per curated row with the same serial number. If a serial loses
only some of its curated rows, the copies of its readings and their pairs are reduced proportionally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.quoting import column
from stridelake.operators.joins import lookup, repeat_rows


def exclude_emails(df: DataFrame, withdrawn: DataFrame, email_column: str) -> DataFrame:
    """Return the rows whose ``email_column`` does not match a ``withdrawn`` email address."""
    return lookup(df, withdrawn.toDF(email_column), email_column, "anti")


def serials_losing_owners(curated: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Return withdrawn customers' serials, with curated row counts in ``owners_before`` and ``owners_after``."""
    return (
        lookup(
            curated.select("email", "serialnumber"),
            withdrawn.withColumn("leaves", F.lit(True)),
            "email",
            "left",
        )
        .groupBy("serialnumber")
        .agg(
            F.count("*").alias("owners_before"),
            F.count_if(F.isnull("leaves")).alias("owners_after"),
        )
        .filter("owners_after < owners_before")
    )


def reduce_reading_copies(readings: DataFrame, serials: DataFrame) -> DataFrame:
    """Scale down the number of copies of each reading for ``serials``. Other readings skip the aggregation.

    Fails if a reading's copy count is not a multiple of its serial's owner count, because the copies
    cannot then be attributed to owners.
    """
    unaffected_df = lookup(
        readings, serials.select("serialnumber"), "serialnumber", "anti"
    )
    shared_serials = serials.filter("owners_after > 0")
    if shared_serials.isEmpty():
        return unaffected_df
    # Grouping by a float would normalize -0.0 to 0.0, so cast to string to preserve exact values.
    string_values = F.array(
        *(column(name).cast("string") for name in readings.columns)
    ).alias("values")
    typed_columns = [
        F.col("values")[i].cast(sql_type).alias(name)
        for i, (name, sql_type) in enumerate(readings.dtypes)
    ]
    error_expr = "raise_error('the readings of a serial do not fit its curated customers; build the zones again')"
    reduced_df = (
        lookup(
            readings.select("serialnumber", string_values),
            shared_serials,
            "serialnumber",
        )
        .groupBy("values", "owners_before", "owners_after")
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "values",
            f"IF(copies % owners_before = 0, copies div owners_before * owners_after, {error_expr})",
        )
    )
    return unaffected_df.union(
        repeat_rows(reduced_df.toDF("values", "copies")).select(typed_columns)
    )
