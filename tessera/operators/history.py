"""The history of each case's payment terms, kept up to date as files arrive in any order.

A history is a catalogue table with a case's terms at each file date: one row per load,
case and date, in buckets of cases. A load only appends. The line that counts for a date is
the greatest one by a fixed order, so a late file finds its place, and a load that is
repeated changes nothing. :func:`periods` joins equal dates into validity periods; the
buckets spare it a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.delivery import with_amount
from tessera.operators.profiles import file_date
from tessera.session import new_database, work_root

# A case's terms and the columns of the wide form that they come from.
TERMS = {"voat": "SFT_voat", "panr": "SFT_panr", "amount": "amount", "zlzr": "S61_zlzr", "zlte": "S61_zlte"}
TERMS_TYPE = "struct<voat:string,panr:string,amount:bigint,zlzr:string,zlte:string>"
# Which line counts where several give a case's terms for one file date: the greatest.
LATEST = ["received_at", "file_name", "line_no"]


def create_history(spark: SparkSession, name: str | None = None, buckets: int | None = None) -> str:
    """Create a history table, by default a new one in the shared work folder; returns its name.

    ``buckets``: tasks that share the cases, by default the session's shuffle partitions.
    """
    work_root(spark)
    name = name or f"{new_database(spark, 'history')}.payment_terms"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (prnr string, file_date date, received_at timestamp, file_name string, "
              f"line_no bigint, terms {TERMS_TYPE}) USING parquet CLUSTERED BY (prnr) INTO {buckets} BUCKETS")
    return name


def latest_terms(seen: DataFrame) -> DataFrame:
    """One row per case and file date: its greatest line's terms. Reduced before the shuffle."""
    best = seen.groupBy("prnr", "file_date").agg(F.max(F.struct(*LATEST, "terms")).alias("best"))
    return best.select("prnr", "file_date", "best.*")


def add_to_history(wide: DataFrame, table: str) -> None:
    """Add the lines of newly loaded files, given in wide form. Files without a date in their name have no place here."""
    spark = wide.sparkSession
    terms = F.struct(*[F.col(column).alias(name) for name, column in TERMS.items()])
    seen = with_amount(wide).select(F.col("SFT_prnr").alias("prnr"), file_date(F.col("file_name")).alias("file_date"),
                                    *LATEST, terms.alias("terms")).where("file_date IS NOT NULL")
    buckets = next(int(r.data_type) for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect() if r.col_name == "Num Buckets")
    # Dealt out as the buckets are, so that each gets one file.
    latest_terms(seen).repartition(buckets, "prnr").write.insertInto(table)


def periods(history: DataFrame) -> DataFrame:
    """Validity periods of each case's terms: consecutive file dates with equal terms, nulls being equal.

    ``valid_to`` is the start of the case's next period, null for the last. A case has one
    row per file date at most, so none can outgrow a task.
    """
    by_date = Window.partitionBy("prnr").orderBy("file_date")
    same = F.lag("terms").over(by_date).eqNullSafe(F.col("terms"))
    starts = latest_terms(history).withColumn("same", same).where("NOT same")
    return starts.select("prnr", F.col("file_date").alias("valid_from"), F.lead("file_date").over(by_date).alias("valid_to"),
                         "terms.*")
