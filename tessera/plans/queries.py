"""One job per report over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(``<root>/<name>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fixed_width import fit
from tessera.operators import carriers as C
from tessera.operators import delivery as D
from tessera.operators import mapping as MP
from tessera.operators import parse as P
from tessera.operators.joins import fits_broadcast, join_small
from tessera.plans.inputs import Inputs
from tessera.session import new_database, new_work_dir, work_root
from tessera.sources.layouts import column_name

LINE_KEY = P.LINE_KEY


# --- parsing -----------------------------------------------------------------

def parse_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every kept segment occurrence with its ordinal, key, offset and body."""
    return Inputs(spark, root).segments


def slice_fields(spark: SparkSession, root: str, segment: str = "61") -> DataFrame:
    """All occurrences of one segment type cut into its named fields."""
    inp = Inputs(spark, root)
    return P.slice_fields(inp.segments, inp.layout, segment)


def parse_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per line, one column per source field (last occurrence wins)."""
    return Inputs(spark, root).wide


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose chain breaks: offset, tag, reason and kept segments.

    Exact repeats of a line give identical reject rows, so the walk runs on
    the raw lines and only the (few) reject rows are deduplicated: the full
    input is never shuffled."""
    inp = Inputs(spark, root)
    raw = inp.table("payment_lines").select(*LINE_KEY, "line")
    return P.rejects_from_parsed(P.parse_lines(raw, inp.layout)).dropDuplicates()


def union_records(spark: SparkSession, root: str) -> DataFrame:
    """All segment tables stacked by column name."""
    inp = Inputs(spark, root)
    return P.union_segment_tables(inp.segments, inp.layout)


def exclude_segments(spark: SparkSession, root: str,
                     segments: tuple[str, ...] = ("71", "72", "74")) -> DataFrame:
    """Lines with the leading segment and none of ``segments``."""
    parsed = Inputs(spark, root).parsed
    return parsed.where((F.col("has_lead")) & D.lacks_segments(list(segments))) \
        .select(*LINE_KEY)


# --- carriers ------------------------------------------------------------------

def _lead_codes(inp: Inputs) -> DataFrame:
    """Lines with the leading segment and their carrier code and case id."""
    return P.lines_with_lead(inp.lines, inp.layout).select(
        *LINE_KEY, D.lead_field(inp.layout, "panr").alias("panr"),
        D.lead_field(inp.layout, "prnr").alias("prnr"))


def carrier_directory_codes(spark: SparkSession, root: str) -> DataFrame:
    """One lookup row per carrier code of the directory."""
    return C.directory_codes(Inputs(spark, root).table("carriers"))


def carrier_directory_check(spark: SparkSession, root: str) -> DataFrame:
    """Directory entries that list a code twice or cannot head a delivery."""
    return C.directory_problems(Inputs(spark, root).table("carriers"))


def lookup_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Carrier of every code used in records (default carrier on a miss)."""
    inp = Inputs(spark, root)
    codes = _lead_codes(inp).select("panr").distinct()
    return C.lookup_codes(codes, inp.table("carriers"), carriers_small=inp.is_small("carriers"))


def unknown_carrier_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes missing from the directory, with lines and files carrying them."""
    inp = Inputs(spark, root)
    dim = C.directory_codes(inp.table("carriers")).select("panr")
    missing = join_small(_lead_codes(inp), dim, on="panr", how="left_anti",
                         known_small=inp.is_small("carriers"))
    return missing.groupBy("panr").agg(F.count(F.lit(1)).alias("lines"),
                                       F.count_distinct("file_name").alias("files"))


def carrier_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct case ids per carrier and arrival month."""
    inp = Inputs(spark, root)
    dim = C.directory_codes(inp.table("carriers")).select("panr", "carrier_id")
    joined = join_small(_lead_codes(inp), dim, on="panr", how="left",
                        known_small=inp.is_small("carriers"))
    month = F.date_format("received_at", "yyyy-MM")
    # Distinct cases are counted after a map-side pre-aggregation per
    # (carrier, month, case), so a hot carrier does not funnel raw lines.
    per_case = joined.groupBy("carrier_id", month.alias("month"), "prnr").agg(
        F.count(F.lit(1)).alias("n"))
    return per_case.groupBy("carrier_id", "month").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("cases"))


def approx_distinct_cases(spark: SparkSession, root: str) -> DataFrame:
    """Exact lines and approximate distinct case ids per carrier code."""
    codes = _lead_codes(Inputs(spark, root))
    return codes.groupBy("panr").agg(F.count(F.lit(1)).alias("lines"),
                                     F.approx_count_distinct("prnr", 0.01).alias("cases"))


def amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of segment-61 amounts per code."""
    inp = Inputs(spark, root)
    amounts = D.with_amount(inp.wide).where(F.col("amount_source") == F.lit("61"))
    return amounts.groupBy(F.col("SFT_panr").alias("panr")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", 0.5, 10000).cast("bigint").alias("p50"),
        F.percentile_approx("amount", 0.95, 10000).cast("bigint").alias("p95"))


# --- delivery records ------------------------------------------------------------

DELIVERY_KEEP = LINE_KEY + [c for c in D.DELIVERY_COLUMNS if c != "file_name"]
RECORD_KEY = ["delivery_id"] + LINE_KEY


def _selected(inp: Inputs) -> DataFrame:
    """Selected records of every delivery with their parsed chain.

    They are not stored, unless :func:`_stored_selection` has done so for this job."""
    if "_selection" in inp.__dict__:
        return inp.__dict__["_selection"]
    return D.select_delivery_records(inp.parsed, inp.table("deliveries"), inp.layout,
                                     deliveries_small=inp.is_small("deliveries"))


def _stored_selection(inp: Inputs) -> DataFrame:
    """As :func:`_selected`, for jobs that read whole records in several branches.

    The records are written once to the shared checkpoint folder, so source lines are
    scanned, deduplicated and parsed once per job, and retries start from there."""
    if "_selection" not in inp.__dict__:
        work_root(inp.spark)
        inp.__dict__["_selection"] = _selected(inp).select(
            *LINE_KEY, "line", "has_lead", "seg_keys", "seg_bodies",
            *[c for c in D.DELIVERY_COLUMNS if c != "file_name"]).checkpoint()
    return inp.__dict__["_selection"]


def _stored(rows: DataFrame) -> DataFrame:
    """A few columns that several branches of a job read, written once."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


def _numbered_lines(inp: Inputs) -> DataFrame:
    """Selected records with amount, seq and running total, their parsed line packed as ``row``.

    Records cross the network in this narrow form; fields are cut afterwards."""
    row = F.struct("has_lead", "seg_keys", "seg_bodies", *[c for c in DELIVERY_KEEP if c not in LINE_KEY])
    packed = _stored_selection(inp).withColumn("row", row)
    amounts = D.with_amount(P.wide_from_parsed(packed, inp.layout, keep=["delivery_id", *LINE_KEY], extra=["row"]))
    return D.number_records(amounts.select("delivery_id", *LINE_KEY, "amount_source", "amount", "row"))


def delivery_records(inp: Inputs, numbered: bool = True, with_codes: bool = False) -> DataFrame:
    """Selected records per delivery in wide form with amount, target
    presence flags, record length and (optionally) seq and running total.

    ``with_codes`` adds the delivery's main carrier code and those it allows to numbered records."""
    if numbered:
        lines = _numbered_lines(inp)
        found = ["amount_source", "amount", "seq", "total"]
        if with_codes:
            lines = join_small(lines, _main_and_allowed(inp), "delivery_id", known_small=inp.is_small("deliveries"))
            found += ["main_panr", "allowed"]
        # A generator, since the optimizer would unpack a plain struct before the exchange.
        lines = lines.select(*LINE_KEY, *found, F.inline(F.array("row")))
        wide = P.wide_from_parsed(lines, inp.layout, keep=DELIVERY_KEEP, extra=found)
    else:
        wide = D.with_amount(P.wide_from_parsed(_selected(inp), inp.layout, keep=DELIVERY_KEEP))
    wide = MP.with_presence(wide, inp.layout, inp.mapping)
    return wide.withColumn("record_length", MP.record_length_column(inp.mapping))


def select_delivery_records(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery's records: type-21 lines of its file without 71, 72, 74."""
    inp = Inputs(spark, root)
    sel = _selected(inp)
    return sel.select("delivery_id", *LINE_KEY, D.lead_field(inp.layout, "panr").alias("panr"),
                      D.lead_field(inp.layout, "prnr").alias("prnr"))


def payment_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each line's payment amount and the segment it came from."""
    wide = D.with_amount(Inputs(spark, root).wide)
    return wide.select(*LINE_KEY, F.col("amount_source").alias("source"), "amount")


def sequence_number(spark: SparkSession, root: str) -> DataFrame:
    """Records numbered from 1 per delivery in arrival and line order."""
    inp = Inputs(spark, root)
    recs = D.number_in_order(
        _stored(_selected(inp).select("delivery_id", *LINE_KEY)), ["delivery_id"], D.RECORD_ORDER)
    return recs.select(*RECORD_KEY, F.col("seq").cast("int").alias("seq"),
                       D.checked_sequence(F.col("seq")).alias("seq_text"))


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative amount per delivery including the current record."""
    amounts = delivery_records(Inputs(spark, root), numbered=False).select(*RECORD_KEY, "amount")
    recs = D.number_records(_stored(amounts))
    return recs.select(*RECORD_KEY, "amount", "total",
                       D.checked_total(F.col("total")).alias("total_text"))


def delivery_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: records, records with an amount and the total amount."""
    return D.delivery_totals(delivery_records(Inputs(spark, root), numbered=False))


def delivery_trailer(spark: SparkSession, root: str) -> DataFrame:
    """80-character trailer per delivery with counts and amount total."""
    return D.trailers(delivery_records(Inputs(spark, root), numbered=False))


def main_carrier_code(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent carrier code per delivery before any repair."""
    inp = Inputs(spark, root)
    recs = _selected(inp).select("delivery_id", D.lead_field(inp.layout, "panr").alias("panr"))
    return C.main_codes(recs)


def _main_and_allowed(inp: Inputs, codes: DataFrame | None = None) -> DataFrame:
    """Main code of every delivery and the codes it allows; ``codes`` has the ``panr`` of each record."""
    recs = codes if codes is not None else _selected(inp).select(
        "delivery_id", D.lead_field(inp.layout, "panr").alias("panr"))
    return C.allowed_codes(C.main_codes(recs), inp.table("carriers"),
                           carriers_small=inp.is_small("carriers"))


def repair_carrier_code(spark: SparkSession, root: str) -> DataFrame:
    """Carrier codes outside the main carrier's list replaced by the main code."""
    inp = Inputs(spark, root)
    recs = _stored(_selected(inp).select("delivery_id", *LINE_KEY, "fix_carrier",
                                         D.lead_field(inp.layout, "panr").alias("panr_old")))
    codes = recs.select("delivery_id", F.col("panr_old").alias("panr"))
    joined = recs.join(_main_and_allowed(inp, codes), "delivery_id")
    new = F.when(F.col("fix_carrier") & ~F.array_contains("allowed", F.col("panr_old")),
                 F.col("main_panr")).otherwise(F.col("panr_old"))
    return joined.select(*RECORD_KEY, "panr_old", new.alias("panr_new"))


def _headers(inp: Inputs, deliveries: DataFrame | None = None) -> DataFrame:
    """Header of every delivery, see :func:`headers_of`."""
    recs = _selected(inp).select("delivery_id", D.lead_field(inp.layout, "panr").alias("panr"))
    deliveries = inp.table("deliveries") if deliveries is None else deliveries
    return headers_of(inp, C.main_codes(recs), deliveries.select(*D.DELIVERY_COLUMNS))


def headers_of(inp: Inputs, main: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Header per delivery, with the carrier's number and name (null when the
    main carrier lacks either). ``main`` has each delivery's main code as ``panr``."""
    carrier = C.lookup_codes(main.select("delivery_id", "panr"), inp.table("carriers"),
                             carriers_small=inp.is_small("carriers"))
    joined = carrier.join(deliveries, "delivery_id")
    ok = F.col("company_no").isNotNull() & F.col("short_name").isNotNull()
    header = D.header_line(F.col("company_no"), F.col("short_name"), F.col("order_date"),
                           F.col("accounting_month"), F.col("shipment_no"), F.col("delivery_no"))
    return joined.select("delivery_id", "panr", "carrier_id", "company_no", "short_name",
                         F.when(ok, header).alias("header"))


def delivery_header(spark: SparkSession, root: str) -> DataFrame:
    """80-character header per delivery naming its main carrier; deliveries
    whose carrier lacks company number or short name get none (see
    :func:`delivery_header_problems`)."""
    return _headers(Inputs(spark, root)).where(F.col("header").isNotNull()) \
        .select("delivery_id", "header")


def delivery_header_problems(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose main carrier cannot head a delivery file."""
    return _headers(Inputs(spark, root)).where(F.col("header").isNull()) \
        .select("delivery_id", "panr", "carrier_id", "company_no", "short_name")


# --- mapping -----------------------------------------------------------------------

def _prepared_wide(inp: Inputs) -> DataFrame:
    return MP.with_presence(inp.wide, inp.layout, inp.mapping)


def detect_segments(spark: SparkSession, root: str) -> DataFrame:
    """Target segments each line needs, in canonical order."""
    return _prepared_wide(Inputs(spark, root)).select(*LINE_KEY, "segments")


def record_length(spark: SparkSession, root: str) -> DataFrame:
    """Length of each converted record: 1 plus the widths of its segments."""
    inp = Inputs(spark, root)
    return _prepared_wide(inp).select(*LINE_KEY,
                                      MP.record_length_column(inp.mapping).alias("record_length"))


def record_length_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery, records by their set of target segments, with record length and
    bytes including line ends, to size delivery files before writing them."""
    records = delivery_records(Inputs(spark, root), numbered=False)
    return (records.groupBy("delivery_id", "segments", "record_length").agg(F.count("*").alias("records"))
            .withColumn("bytes", F.col("records") * (F.col("record_length") + 2)))


def map_fields(spark: SparkSession, root: str) -> DataFrame:
    """Unformatted value of every non-keyword target field of every line."""
    inp = Inputs(spark, root)
    vals = MP.with_values(_prepared_wide(inp), inp.layout, inp.mapping)
    return MP.mapped_rows(vals, inp.mapping, LINE_KEY, MP.RAW)


def format_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every resolved target value fitted to its width."""
    inp = Inputs(spark, root)
    vals = MP.with_values(_prepared_wide(inp), inp.layout, inp.mapping)
    return MP.mapped_rows(vals, inp.mapping, LINE_KEY, MP.FORMATTED)


def _coded(inp: Inputs) -> DataFrame:
    rows = MP.coded_rows(inp.mapping, inp.codes)
    items = [F.when(MP.present(r.target_segment), F.struct(
        F.lit(r.row_no).alias("row_no"), F.lit(r.label).alias("field"),
        MP.value_col(MP.FORMATTED, r).alias("value_before"),
        MP.value_col(MP.CHECKED, r).alias("value_after"))) for r in rows]
    if not items:
        return inp.spark.createDataFrame(
            [], "file_name string, received_at timestamp, line_no bigint, row_no int, "
                "field string, value_before string, value_after string")
    vals = MP.with_values(_prepared_wide(inp), inp.layout, inp.mapping, inp.codes, only=rows)
    return (vals.select(*LINE_KEY, F.explode(F.array_compact(F.array(*items))).alias("c"))
            .select(*LINE_KEY, "c.row_no", "c.field", "c.value_before", "c.value_after"))


def enforce_codes(spark: SparkSession, root: str) -> DataFrame:
    """Coded target values before and after the code-list check."""
    return _coded(Inputs(spark, root))


def code_list_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per coded field: values checked, values outside the list, distinct bad values."""
    coded = _coded(Inputs(spark, root))
    bad = F.col("value_before") != F.col("value_after")
    per_value = coded.groupBy("field", "value_before").agg(
        F.count(F.lit(1)).alias("n"), F.max(bad.cast("int")).alias("bad"))
    return per_value.groupBy("field").agg(
        F.sum("n").cast("bigint").alias("checked"),
        F.sum(F.col("n") * F.col("bad")).cast("bigint").alias("violations"),
        F.sum("bad").cast("bigint").alias("distinct_bad"))


def unmapped_fields(spark: SparkSession, root: str) -> DataFrame:
    """Populated source fields that no mapping row uses, with line counts."""
    inp = Inputs(spark, root)
    return MP.unmapped_field_counts(inp.wide, inp.layout, inp.mapping)


# --- payment start -----------------------------------------------------------------


# --- replacement values and conversion ---------------------------------------------


def surrogate_id(spark: SparkSession, root: str) -> DataFrame:
    """Replacement case ids (stand-in birth date, initial, gender, sequence)."""
    from tessera.operators import masking as M
    inp = Inputs(spark, root)
    recs = D.number_in_order(
        _stored(P.wide_from_parsed(_selected(inp), inp.layout, keep=DELIVERY_KEEP)
                .select(*RECORD_KEY, "fix_ids", "SFT_prnr", "S11_name", "S11_anrede")),
        ["delivery_id"], D.RECORD_ORDER)
    has_11 = F.col("S11_anrede").isNotNull()
    new = F.when(F.col("fix_ids"), M.surrogate_case_id(F.col("S11_name"), has_11, F.col("seq"))) \
        .otherwise(F.col("SFT_prnr"))
    return recs.select(*RECORD_KEY, F.col("SFT_prnr").alias("prnr_old"), new.alias("prnr_new"))


def surrogate_id_intended(spark: SparkSession, root: str) -> DataFrame:
    """Replacement case ids with the real birth date and intended gender code."""
    from tessera.operators import masking as M
    inp = Inputs(spark, root)
    anrede = next(r for r in inp.mapping.rows
                  if r.target_segment == "11" and r.target_field == "anrede")
    recs = MP.with_values(delivery_records(inp), inp.layout, inp.mapping, inp.codes, only=[anrede])
    has_11 = F.col("S11_anrede").isNotNull()
    staged = recs.select(*RECORD_KEY, "fix_ids", "seq", "SFT_prnr", "S11_name", has_11.alias("_h11"),
                         M.intended_birth(F.col("S12_gebdat")).alias("_birth"),
                         F.col(MP.checked_name(anrede, inp.codes)).alias("_anrede"))
    sur = M.surrogate_case_id(F.col("S11_name"), F.col("_h11"), F.col("seq"), birth=F.col("_birth"),
                              gender=M.intended_gender(F.col("_h11"), F.col("_anrede")))
    new = F.when(F.col("fix_ids"), sur).otherwise(F.col("SFT_prnr"))
    return staged.select(*RECORD_KEY, F.col("SFT_prnr").alias("prnr_old"), new.alias("prnr_new"))


def case_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Replacement case ids shared by several records of one delivery."""
    inp = Inputs(spark, root)
    fixed = inp.table("deliveries").where(F.col("fix_ids")).select("delivery_id")
    ids = join_small(surrogate_id(spark, root), fixed, on="delivery_id",
                     known_small=inp.is_small("deliveries"))
    return (ids.groupBy("delivery_id", "prnr_new").agg(F.count(F.lit(1)).alias("records"))
            .where(F.col("records") > 1))


# Personal values of a record: source segment and field.
PERSONAL_FIELDS = {"case_id": ("FT", "prnr"), "name": ("11", "name"), "birth_date": ("12", "gebdat"),
                   "street": ("14", "strasse"), "iban": ("15", "iban")}


def crosswalk_rows(inp: Inputs) -> DataFrame:
    """Old and new carrier code and case id of every record of deliveries
    that replace ids."""
    from tessera.operators import masking as M
    recs = delivery_records(inp, with_codes=True).where(F.col("fix_ids"))
    has_11 = F.col("S11_anrede").isNotNull()
    panr_new = F.when(F.col("fix_carrier") & ~F.array_contains("allowed", F.col("SFT_panr")),
                      F.col("main_panr")).otherwise(F.col("SFT_panr"))
    return recs.select("delivery_id", F.col("seq").cast("int").alias("seq"),
                       F.col("SFT_prnr").alias("prnr_original"),
                       M.surrogate_case_id(F.col("S11_name"), has_11, F.col("seq")).alias("prnr_new"),
                       F.col("SFT_panr").alias("panr_original"), panr_new.alias("panr_new"),
                       F.col("SFT_voat").alias("voat"))


# --- views ---------------------------------------------------------------------------

PAYMENTS_VIEW = ("payments", ["11", "13", "61"])


# --- catalogue and crosswalk -----------------------------------------------------------


# --- run store ---------------------------------------------------------------------------


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity periods of each case's payment terms, from a new history of all files."""
    from tessera.operators import history as H
    table = H.create_history(spark)
    H.add_to_history(Inputs(spark, root).wide, table)
    return H.periods(spark.table(table))


# --- delivery files -------------------------------------------------------------------------

SELECTION = "type 21 records of the delivery's source file without segments 71, 72 or 74"
