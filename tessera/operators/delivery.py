"""Selecting, numbering, totalling and enveloping delivery records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codec import decode_cp1252, encode_cp1252
from tessera.functions.fixed_width import digits_or_zero, zero_filled
from tessera.operators.joins import join_small
from tessera.operators.ordering import number_in_order
from tessera.sources.layouts import SourceLayout, column_name

RECORD_ORDER = ["received_at", "line_no"]

# Largest sequence number and running total the target control fields hold.
MAX_SEQUENCE = 999_999
MAX_TOTAL = 99_999_999_999


def lead_field(layout: SourceLayout, field_name: str) -> Column:
    """A field of the leading segment, cut from the line itself (the lead
    segment starts at offset 0), so that filters on it reach the scan side."""
    f = next(f for f in layout.lead.fields if f.name == field_name)
    return F.when(F.col("has_lead"), F.substring(F.col("line"), f.start + 1, f.width))


def lacks_segments(segments: list[str]) -> Column:
    """No kept occurrence of any of ``segments``."""
    return ~F.arrays_overlap(F.col("seg_keys"), F.array(*[F.lit(s) for s in segments]))


def selection_predicate(layout: SourceLayout, voat: str = "21",
                        excluded: tuple[str, ...] = ("71", "72", "74")) -> Column:
    """Records of transaction type ``voat`` (exact text) lacking ``excluded``."""
    return ((F.col("has_lead")) & (lead_field(layout, "voat") == F.lit(voat))
            & lacks_segments(list(excluded)))


DELIVERY_COLUMNS = ["delivery_id", "file_name", "order_date", "accounting_month",
                    "shipment_no", "delivery_no", "fix_carrier", "fix_ids", "fix_addresses"]


def select_delivery_records(parsed: DataFrame, deliveries: DataFrame, layout: SourceLayout,
                            predicate: Column | None = None,
                            deliveries_small: bool | None = None) -> DataFrame:
    """Each delivery's records: the selected lines of its source file.

    A file with several deliveries gives rows for each. The deliveries table
    is broadcast after a row-count check; a hot file is then no problem.
    """
    pred = selection_predicate(layout) if predicate is None else predicate
    chosen = parsed.where(pred)
    return join_small(chosen, deliveries.select(*DELIVERY_COLUMNS), on="file_name",
                      known_small=deliveries_small)


def payment_amount_columns(amount_sources: list[tuple[str, str, int, int | None]]) -> tuple[Column, Column]:
    """(source, amount) from the first present source segment.

    ``amount_sources``: (segment, field, first char, chars) in priority order,
    with no number of chars for the whole field; presence of the segment
    decides, so a blank amount still hides later ones.
    """
    source = F.lit("none")
    amount = F.lit(0).cast("bigint")
    for seg, fld, first, n in reversed(amount_sources):
        col = F.col(column_name(seg, fld))
        text = col if n is None else F.substring(col, first, n)
        source = F.when(col.isNotNull(), F.lit(seg)).otherwise(source)
        amount = F.when(col.isNotNull(), digits_or_zero(text)).otherwise(amount)
    return source, amount


# Where a record's payment amount comes from, in priority order: segment,
# field, first character (1-based) and length of the amount text.
AMOUNT_SOURCES = [("61", "zlbt", 1, None), ("71", "zlbt", 1, None), ("72", "zlbt", 1, None),
                  ("76", "temp", 3, 7)]


def with_amount(wide: DataFrame, sources=None) -> DataFrame:
    source, amount = payment_amount_columns(sources or AMOUNT_SOURCES)
    return wide.select("*", source.alias("amount_source"), amount.alias("amount"))


def number_records(records: DataFrame, with_total: bool = True) -> DataFrame:
    """``seq`` and (optionally) running ``total`` per delivery in record order."""
    return number_in_order(records, ["delivery_id"], RECORD_ORDER,
                           amount_col="amount" if with_total else None)


def checked_sequence(seq: Column) -> Column:
    return zero_filled(seq, 6, "sequence number")


def checked_total(total: Column) -> Column:
    return zero_filled(total, 11, "running total")


def header_line(company_no: Column, short_name: Column, order_date: Column,
                accounting_month: Column, shipment_no: Column, delivery_no: Column) -> Column:
    """80-character delivery header naming the sending carrier."""
    return F.concat(
        F.lit("VOSZRP"), F.lit(" "), F.rpad(company_no, 8, " "), F.lit("99999999"),
        F.date_format(order_date, "ddMMyy"), F.rpad(short_name, 15, " "),
        F.rpad(F.lit("DBP Rente"), 15, " "), F.lit("ZA"), F.rpad(accounting_month, 5, " "),
        F.lpad(shipment_no.cast("string"), 4, " "), F.lit(" " * 7),
        F.lpad(delivery_no.cast("string"), 3, "0"))


def trailer_line(records: Column, total: Column, delivery_no: Column) -> Column:
    """80-character delivery trailer with counts and the amount total."""
    n = F.lpad(records.cast("string"), 8, "0")
    return F.concat(
        F.lit("NCSZ"), F.lit(" "), n, F.lit(" "), n, F.lit("00000000"),
        F.lpad(total.cast("string"), 13, " "), F.lit(" " * 34),
        F.lpad(delivery_no.cast("string"), 3, "0"))


def delivery_totals(records: DataFrame) -> DataFrame:
    """Per delivery: records, records with an amount source, total amount."""
    return records.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("amount_source") != F.lit("none"), F.lit(1))).alias("with_amount"),
        F.sum("amount").cast("bigint").alias("total_amount"))


def trailers(records: DataFrame) -> DataFrame:
    """One trailer per delivery with records; the delivery number comes
    along with the records."""
    agg = records.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("bigint").alias("t"),
        F.first("delivery_no").alias("delivery_no"))
    check = F.when(F.col("n") > F.lit(MAX_SEQUENCE),
                   F.raise_error(F.lit("delivery has more records than the sequence holds")))
    return agg.select("delivery_id", F.coalesce(check, trailer_line(F.col("n"), F.col("t"),
                                                                    F.col("delivery_no")))
                      .alias("trailer"))


def delivery_file_lines(converted: DataFrame, headers: DataFrame, trailer_rows: DataFrame) -> DataFrame:
    """(delivery_id, line_no, line, has_header): header at 0, records by sequence,
    trailer last. Deliveries without a header keep their records and trailer and
    are marked, so that none is lost; their lines can't make up a file yet."""
    body = converted.select("delivery_id", F.col("seq").cast("long").alias("line_no"), "line")
    head = headers.select("delivery_id", F.lit(0).cast("long").alias("line_no"),
                          F.col("header").alias("line"), F.lit(True).alias("has_header"))
    counts = converted.groupBy("delivery_id").agg(F.max("seq").cast("long").alias("n"))
    tail = trailer_rows.join(counts, "delivery_id").select(
        "delivery_id", (F.col("n") + 1).alias("line_no"), F.col("trailer").alias("line"))
    marked = body.unionByName(tail).join(head.select("delivery_id", "has_header"), "delivery_id", "left")
    return marked.withColumn("has_header", F.coalesce("has_header", F.lit(False))).unionByName(head)


def write_delivery_files(lines: DataFrame, out_dir: str, line_sep: str = "\r\n") -> DataFrame:
    """Write one Windows-1252 file per delivery, lines in order; returns
    (delivery_id, path). A delivery is at most a million lines (the sequence
    bound), so one task per delivery is bounded; lines are sorted with the
    partition column first, so the writer needs no second sort."""
    spark = lines.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # An exchange by the plain column can be left out where the lines are a union of parts that are
    # already dealt by it. Those parts may be dealt differently, which would give a delivery two files.
    (lines.repartition(n, F.xxhash64("delivery_id")).sortWithinPartitions("delivery_id", "line_no")
     .select("delivery_id", encode_cp1252(F.col("line")).cast("string").alias("value"))
     .write.partitionBy("delivery_id").option("lineSep", line_sep).text(out_dir))
    return stored_files(spark, out_dir).select("delivery_id", "path")


def stored_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """(delivery_id, path, content) of written delivery files. Contents are read only
    where that column is asked for."""
    # Taken from the path, since a folder without files has no partition column.
    delivery_id = F.regexp_extract("path", "/delivery_id=([0-9]+)/", 1).cast("bigint")
    return spark.read.format("binaryFile").load(out_dir).select(delivery_id.alias("delivery_id"), "path", "content")


def compare_files(stored: DataFrame, lines: DataFrame, line_sep: str = "\r\n") -> DataFrame:
    """Compare the bytes of stored delivery files with the ``lines`` they should hold.

    One row per file: its lines, size and SHA-256, and at how many line positions file
    and ``lines`` differ, missing and extra lines included.
    """
    # The size is taken before the lines are dealt out; beside them, each line would split its whole file again.
    split = stored.select("delivery_id", F.split(decode_cp1252(F.col("content")), line_sep).alias("_pieces"))
    found = (split.select("delivery_id", F.size("_pieces").alias("_n"), "_pieces")
             .select("delivery_id", "_n", F.posexplode("_pieces").alias("_at", "found"))
             # After the last line end nothing follows; anything there is an extra line.
             .where("_at < _n - 1 or found != ''")
             .select("delivery_id", F.col("_at").cast("long").alias("line_no"), "found"))
    both = found.join(lines.select("delivery_id", "line_no", "line"), ["delivery_id", "line_no"], "full")
    counts = both.groupBy("delivery_id").agg(
        F.count("found").alias("lines"), F.count_if(~F.col("found").eqNullSafe(F.col("line"))).alias("differing_lines"))
    files = stored.select("delivery_id", F.length("content").cast("long").alias("bytes"),
                          F.sha2("content", 256).alias("sha256"))
    return files.join(counts, "delivery_id").select("delivery_id", "lines", "bytes", "sha256", "differing_lines")
