"""Carrier directory: code lookup, main carrier and code repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_small

# The carrier used when the directory lacks a delivery's main code.
DEFAULT_CARRIER_CODE = "970"
DEFAULT_COMPANY_NO = "90209055"
DEFAULT_SHORT_NAME = "DRV-Bund"


def directory_codes(carriers: DataFrame) -> DataFrame:
    """One lookup row per carrier code; if a code is listed by several
    entries, the last entry in table order wins."""
    ordered = carriers.select(F.monotonically_increasing_id().alias("_entry"), "carrier_id",
                              "branch", "company_no", "short_name", "panrs")
    codes = ordered.select("*", F.explode("panrs").alias("panr"))
    last_wins = Window.partitionBy("panr").orderBy(F.desc("_entry"))
    return (codes.withColumn("_rk", F.row_number().over(last_wins)).where(F.col("_rk") == 1)
            .select("panr", "carrier_id", "branch", "company_no", "short_name"))


def lookup_codes(codes: DataFrame, carriers: DataFrame, code_col: str = "panr",
                 carriers_small: bool | None = None) -> DataFrame:
    """Attach the carrier of each code: found, carrier_id, company_no,
    short_name; a miss gives the default carrier's number and name."""
    dim = directory_codes(carriers).withColumnRenamed("panr", code_col)
    joined = join_small(codes, dim, on=code_col, how="left", known_small=carriers_small)
    found = F.col("carrier_id").isNotNull()
    return joined.select(
        *[c for c in codes.columns],
        found.alias("found"), "carrier_id",
        F.when(found, F.col("company_no")).otherwise(F.lit(DEFAULT_COMPANY_NO)).alias("company_no"),
        F.when(found, F.col("short_name")).otherwise(F.lit(DEFAULT_SHORT_NAME)).alias("short_name"))


def main_codes(records: DataFrame, code_col: str = "panr") -> DataFrame:
    """Per delivery, the most frequent code (ties: smallest code), how many
    records carry it and how many records there are. Counting per code is
    combined map-side, so a delivery of any size is cheap."""
    per_code = records.groupBy("delivery_id", code_col).agg(F.count(F.lit(1)).alias("n"))
    best = per_code.groupBy("delivery_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(code_col).alias("code"))).alias("b"),
        F.sum("n").alias("selected"))
    return best.select("delivery_id", F.col("b.code").alias(code_col),
                       (-F.col("b.neg")).cast("bigint").alias("records"),
                       F.col("selected").cast("bigint").alias("selected"))


def allowed_codes(main: DataFrame, carriers: DataFrame,
                  carriers_small: bool | None = None) -> DataFrame:
    """Per delivery: main code M (``970`` when the directory lacks it) and
    the codes that may stay: M's entry's list, or just ``970``. Of a code
    that several entries list, the last entry counts, as in every lookup."""
    lists = carriers.select("carrier_id", F.col("panrs").alias("allowed")).dropDuplicates(["carrier_id"])
    dim = directory_codes(carriers).select("panr", "carrier_id").join(lists, "carrier_id").drop("carrier_id")
    joined = join_small(main.select("delivery_id", "panr"), dim, on="panr", how="left",
                        known_small=carriers_small)
    hit = F.col("allowed").isNotNull()
    return joined.select(
        "delivery_id",
        F.when(hit, F.col("panr")).otherwise(F.lit(DEFAULT_CARRIER_CODE)).alias("main_panr"),
        F.when(hit, F.col("allowed")).otherwise(F.array(F.lit(DEFAULT_CARRIER_CODE))).alias("allowed"))


def directory_problems(carriers: DataFrame) -> DataFrame:
    """Entries with codes listed twice, or that cannot head a delivery
    (company number not 8 digits, short name missing, blank or too long)."""
    codes = carriers.select("carrier_id", F.explode("panrs").alias("panr"))
    counts = codes.groupBy("panr").agg(F.count(F.lit(1)).alias("n"))
    dup = (codes.join(counts, "panr").where(F.col("n") > 1)
           .groupBy("carrier_id").agg(F.array_sort(F.collect_set("panr")).alias("dups")))
    base = carriers.join(dup, "carrier_id", "left")
    missing_company = F.col("company_no").isNull() | ~F.col("company_no").rlike("^[0-9]{8}$")
    missing_short = (F.col("short_name").isNull() | (F.trim(F.col("short_name")) == F.lit(""))
                     | (F.char_length("short_name") > 15))
    dups = F.coalesce(F.col("dups"), F.array().cast("array<string>"))
    out = base.select("carrier_id", dups.alias("duplicate_codes"),
                      missing_company.alias("missing_company"),
                      missing_short.alias("missing_short_name"))
    return out.where((F.size("duplicate_codes") > 0) | F.col("missing_company")
                     | F.col("missing_short_name"))
