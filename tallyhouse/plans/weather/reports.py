"""Reports on the sources of readings and on their nested ``addresses`` struct."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.unions import union_with_label

OBSERVATION_KEYS = ("station_number", "year", "month", "day")


def summarise_monthly_contributions(readings: DataFrame) -> DataFrame:
    """Aggregate reading and station counts by ``source``, year and month."""
    return readings.groupBy("source", "year", "month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("station_number").alias("n_stations"),
        F.count("min_temperature").alias("n_with_minimum"),
        F.count_if("rain").alias("n_rain"),
        F.count_if("snow").alias("n_snow"),
    )


def summarise_problems(invalid_lines: DataFrame) -> DataFrame:
    """Count affected lines and files per ``source`` and ``problem``, with an example line."""
    return invalid_lines.groupBy("source", "problem").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("line").alias("example_line"),
    )


def reconcile(
    csv_df: DataFrame, json_df: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Report whether both sources cover each station and day and agree on ``max_temperature``.

    The largest pairwise difference follows from each source's minimum and maximum, which
    avoids joining individual readings.
    """

    def value_for_source(source: str, column: str) -> Column:
        return F.when(F.col("source") == source, F.col(column))

    csv_max_temp, json_max_temp = (
        value_for_source(name, "max_temperature") for name in ("csv", "json")
    )
    n_csv, n_json = (
        F.count(value_for_source(name, "source")) for name in ("csv", "json")
    )
    max_difference = F.greatest(
        F.max(csv_max_temp) - F.min(json_max_temp),
        F.max(json_max_temp) - F.min(csv_max_temp),
    )
    status = (
        F.when(n_json == 0, "csv_only")
        .when(n_csv == 0, "json_only")
        .when(max_difference > tolerance, "differ")
        .otherwise("agree")
    )
    return (
        union_with_label({"csv": csv_df, "json": json_df}, "source")
        .dropna(subset=OBSERVATION_KEYS)
        .groupBy(*OBSERVATION_KEYS)
        .agg(n_csv.alias("n_csv"), n_json.alias("n_json"), status.alias("status"))
    )


def flatten_addresses(readings: DataFrame) -> DataFrame:
    """Explode to one row per reading and ``ip``. ``ip_no`` is 1-based, or 0 if there are no IPs."""
    exploded_df = _unnest_addresses(readings).select(
        "*", F.posexplode_outer("ips").alias("position", "ip")
    )
    other_columns = [
        name
        for name in exploded_df.columns
        if name not in ("row_id", "ips", "position")
    ]
    return exploded_df.select(
        "row_id", F.zeroifnull(F.col("position") + 1).alias("ip_no"), *other_columns
    )


def describe_addresses(readings: DataFrame) -> DataFrame:
    """Return one row per reading, with its IPs as the ``|``-delimited string ``ips_text``."""
    return (
        _unnest_addresses(readings)
        .withColumn("ips_text", F.array_join("ips", "|", "None"))
        .drop("ips")
    )


def summarise_ip_usage(readings: DataFrame) -> DataFrame:
    """Count distinct readings, stations and cities per IP address.

    Spark deduplicates by shuffling on both IP and counted value, which limits skew from hot IPs.
    """
    return (
        readings.select(
            "row_id",
            "station_number",
            "addresses.city",
            F.explode("addresses.ips").alias("ip"),
        )
        .filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count_distinct("row_id").alias("n_readings"),
            F.count_distinct("station_number").alias("n_stations"),
            F.count_distinct("city").alias("n_cities"),
        )
    )


def _unnest_addresses(readings: DataFrame) -> DataFrame:
    return readings.select(
        "*",
        F.col("addresses").isNotNull().alias("has_addresses"),
        "addresses.city",
        "addresses.postal_code",
        F.array_size("addresses.ips").alias("n_ips"),
        "addresses.ips",
    ).drop("addresses")
