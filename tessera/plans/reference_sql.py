"""Independent SQL statements of what several jobs return, used to test the
jobs. They run on DuckDB over the same tables registered as views by name.

The segment walk is written as a recursive query: one step per segment,
reading the next tag, resolving its key and looking up the segment length
from ``source_layout``.
"""

SEGMENT_WALK_SQL = """
WITH RECURSIVE
seglen AS (SELECT segment, max(start + width) AS len FROM source_layout GROUP BY segment),
lead AS (SELECT len FROM seglen WHERE segment = 'FT'),
lines AS (SELECT DISTINCT file_name, received_at, line_no, line FROM payment_lines),
walk AS (
    SELECT l.file_name, l.received_at, l.line_no, l.line, 0 AS ordinal, 'FT' AS segment,
           0 AS "offset", substr(l.line, 1, lead.len) AS body, lead.len AS nextpos
    FROM lines l, lead
    WHERE length(l.line) >= lead.len
    UNION ALL
    SELECT w.file_name, w.received_at, w.line_no, w.line, w.ordinal + 1, s.segment, w.nextpos,
           substr(w.line, w.nextpos + 1, s.len), w.nextpos + s.len
    FROM walk w
    JOIN seglen s ON s.segment = CASE
            WHEN substr(w.line, w.nextpos + 1, 2) IN ('ST', 'SO') THEN substr(w.line, w.nextpos + 1, 4)
            WHEN substr(w.line, w.nextpos + 1, 2) IN ('36', '37', '38', '39')
                THEN substr(w.line, w.nextpos + 1, 2) || CASE substr(w.line, w.nextpos + 3, 1)
                    WHEN '1' THEN 'B' WHEN ' ' THEN 'B' WHEN '2' THEN 'E' ELSE '' END
            ELSE substr(w.line, w.nextpos + 1, 2) END
    WHERE w.nextpos < length(w.line)
      AND substr(w.line, w.nextpos + 1, 2) <> '  '
      AND w.nextpos + s.len <= length(w.line)
),
segs AS (SELECT file_name, received_at, line_no, line, ordinal, segment, "offset", body, nextpos FROM walk),
ft AS (
    SELECT file_name, received_at, line_no,
           substr(body, 1, 2) AS voat, substr(body, 3, 3) AS panr, substr(body, 6, 14) AS prnr
    FROM segs WHERE ordinal = 0
)
"""

PARSE_SEGMENTS_SQL = SEGMENT_WALK_SQL + """
SELECT file_name, received_at, line_no, CAST(ordinal AS INTEGER) AS ordinal, segment,
       CAST("offset" AS INTEGER) AS "offset", body
FROM segs
"""

SLICE_FIELDS_61_SQL = SEGMENT_WALK_SQL + """,
f AS (SELECT field, start, width FROM source_layout WHERE segment = '61')
SELECT file_name, received_at, line_no, CAST(ordinal AS INTEGER) AS ordinal,
       substr(body, (SELECT start FROM f WHERE field = 'zlbe') + 1, (SELECT width FROM f WHERE field = 'zlbe')) AS zlbe,
       substr(body, (SELECT start FROM f WHERE field = 'zlbt') + 1, (SELECT width FROM f WHERE field = 'zlbt')) AS zlbt,
       substr(body, (SELECT start FROM f WHERE field = 'zlzr') + 1, (SELECT width FROM f WHERE field = 'zlzr')) AS zlzr,
       substr(body, (SELECT start FROM f WHERE field = 'zlte') + 1, (SELECT width FROM f WHERE field = 'zlte')) AS zlte,
       substr(body, (SELECT start FROM f WHERE field = 'zw') + 1, (SELECT width FROM f WHERE field = 'zw')) AS zw
FROM segs WHERE segment = '61'
"""

PARSE_REJECTS_SQL = SEGMENT_WALK_SQL + """,
last_seg AS (
    SELECT file_name, received_at, line_no, arg_max(line, ordinal) AS line,
           max(nextpos) AS pos, CAST(count(*) AS INTEGER) AS kept
    FROM segs GROUP BY file_name, received_at, line_no
),
state AS (
    SELECT *, substr(line, pos + 1) AS rest FROM last_seg
),
resolved AS (
    SELECT *,
        CASE WHEN substr(rest, 1, 2) IN ('ST', 'SO') THEN substr(rest, 1, 4)
             WHEN substr(rest, 1, 2) IN ('36', '37', '38', '39')
                 THEN substr(rest, 1, 2) || CASE substr(rest, 3, 1)
                     WHEN '1' THEN 'B' WHEN ' ' THEN 'B' WHEN '2' THEN 'E' ELSE '' END
             ELSE substr(rest, 1, 2) END AS rkey,
        CASE WHEN substr(rest, 1, 2) IN ('ST', 'SO') THEN substr(rest, 1, 4) ELSE substr(rest, 1, 2) END AS raw
    FROM state
)
SELECT file_name, received_at, line_no, CAST(pos AS INTEGER) AS "offset",
       CASE WHEN rkey IN (SELECT segment FROM seglen) THEN rkey ELSE raw END AS tag,
       CASE WHEN rkey IN (SELECT segment FROM seglen) THEN 'truncated' ELSE 'unknown_tag' END AS reason,
       kept
FROM resolved
WHERE rest <> '' AND NOT starts_with(rest, '  ')
UNION ALL
SELECT file_name, received_at, line_no, 0, 'FT', 'truncated', 0
FROM lines WHERE length(line) < (SELECT len FROM lead)
"""

EXCLUDE_SEGMENTS_SQL = SEGMENT_WALK_SQL + """
SELECT file_name, received_at, line_no FROM segs
GROUP BY file_name, received_at, line_no
HAVING count(*) FILTER (WHERE segment IN ('71', '72', '74')) = 0
"""

SEGMENT_PROFILE_SQL = SEGMENT_WALK_SQL + """
SELECT file_name, received_at, segment, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT line_no) AS BIGINT) AS lines
FROM segs GROUP BY file_name, received_at, segment
"""

SEGMENT_SET_PROFILE_SQL = SEGMENT_WALK_SQL + """,
ranks AS (SELECT DISTINCT segment, segment_rank FROM source_layout),
per_line AS (
    SELECT DISTINCT s.file_name, s.received_at, s.line_no, s.segment, r.segment_rank
    FROM segs s JOIN ranks r USING (segment)
),
sets AS (
    SELECT file_name, received_at, line_no, list(segment ORDER BY segment_rank) AS segments
    FROM per_line GROUP BY file_name, received_at, line_no
)
SELECT segments, CAST(count(*) AS BIGINT) AS lines FROM sets GROUP BY segments
"""

SELECTED_SQL = SEGMENT_WALK_SQL + """,
excluded AS (
    SELECT DISTINCT file_name, received_at, line_no FROM segs WHERE segment IN ('71', '72', '74')
),
selected AS (
    SELECT d.delivery_id, f.file_name, f.received_at, f.line_no, f.panr, f.prnr
    FROM ft f JOIN deliveries d ON d.file_name = f.file_name
    WHERE f.voat = '21'
      AND NOT EXISTS (SELECT 1 FROM excluded e WHERE e.file_name = f.file_name
                      AND e.received_at = f.received_at AND e.line_no = f.line_no)
)
"""

SELECT_DELIVERY_RECORDS_SQL = SELECTED_SQL + """
SELECT delivery_id, file_name, received_at, line_no, panr, prnr FROM selected
"""

SEQUENCE_NUMBER_SQL = SELECTED_SQL + """
SELECT delivery_id, file_name, received_at, line_no,
       CAST(row_number() OVER (PARTITION BY delivery_id ORDER BY received_at, line_no) AS INTEGER) AS seq,
       lpad(CAST(row_number() OVER (PARTITION BY delivery_id ORDER BY received_at, line_no) AS VARCHAR), 6, '0') AS seq_text
FROM selected
"""

MAIN_CARRIER_CODE_SQL = SELECTED_SQL + """,
per_code AS (SELECT delivery_id, panr, count(*) AS n FROM selected GROUP BY delivery_id, panr),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY n DESC, panr) AS rk,
           sum(n) OVER (PARTITION BY delivery_id) AS total
    FROM per_code
)
SELECT delivery_id, panr, CAST(n AS BIGINT) AS records, CAST(total AS BIGINT) AS selected
FROM ranked WHERE rk = 1
"""

DIRECTORY_SQL = """
WITH dir AS (
    SELECT unnest(panrs) AS panr, carrier_id, branch, company_no, short_name FROM carriers
)
"""

CARRIER_DIRECTORY_CODES_SQL = DIRECTORY_SQL + """
SELECT panr, carrier_id, branch, company_no, short_name FROM dir
"""

LOOKUP_CARRIER_SQL = SEGMENT_WALK_SQL + """,
dir AS (SELECT unnest(panrs) AS panr, carrier_id, company_no, short_name FROM carriers),
codes AS (SELECT DISTINCT panr FROM ft)
SELECT c.panr, d.carrier_id IS NOT NULL AS found, d.carrier_id,
       CASE WHEN d.carrier_id IS NULL THEN '90209055' ELSE d.company_no END AS company_no,
       CASE WHEN d.carrier_id IS NULL THEN 'DRV-Bund' ELSE d.short_name END AS short_name
FROM codes c LEFT JOIN dir d ON d.panr = c.panr
"""

UNKNOWN_CARRIER_CODES_SQL = SEGMENT_WALK_SQL + """,
dir AS (SELECT unnest(panrs) AS panr FROM carriers)
SELECT panr, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM ft WHERE panr NOT IN (SELECT panr FROM dir) GROUP BY panr
"""

CARRIER_MONTH_PROFILE_SQL = SEGMENT_WALK_SQL + """,
dir AS (SELECT unnest(panrs) AS panr, carrier_id FROM carriers)
SELECT d.carrier_id, strftime(f.received_at, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT f.prnr) AS BIGINT) AS cases
FROM ft f LEFT JOIN dir d ON d.panr = f.panr
GROUP BY d.carrier_id, strftime(f.received_at, '%Y-%m')
"""

CARRIER_DIRECTORY_CHECK_SQL = """
WITH codes AS (SELECT carrier_id, unnest(panrs) AS panr FROM carriers),
counts AS (SELECT panr, count(*) AS n FROM codes GROUP BY panr),
dups AS (
    SELECT c.carrier_id, list_sort(list(DISTINCT c.panr)) AS d
    FROM codes c JOIN counts n USING (panr) WHERE n.n > 1 GROUP BY c.carrier_id
),
checked AS (
    SELECT c.carrier_id, coalesce(d.d, []::VARCHAR[]) AS duplicate_codes,
           (c.company_no IS NULL OR NOT regexp_full_match(c.company_no, '[0-9]{8}')) AS missing_company,
           (c.short_name IS NULL OR trim(c.short_name) = '' OR length(c.short_name) > 15) AS missing_short_name
    FROM carriers c LEFT JOIN dups d USING (carrier_id)
)
SELECT * FROM checked WHERE len(duplicate_codes) > 0 OR missing_company OR missing_short_name
"""

LATE_FILES_SQL = """
SELECT file_name, received_at,
       strptime(substr(file_name, 6, 8), '%Y%m%d')::DATE AS file_date,
       CAST(date_diff('day', strptime(substr(file_name, 6, 8), '%Y%m%d')::DATE, received_at::DATE) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS lines
FROM (SELECT DISTINCT file_name, received_at, line_no, line FROM payment_lines)
GROUP BY file_name, received_at
HAVING date_diff('day', strptime(substr(file_name, 6, 8), '%Y%m%d')::DATE, received_at::DATE) > 30
"""

RESENT_FILES_SQL = """
WITH copies AS (
    SELECT file_name, received_at, line_no, line, count(*) AS c
    FROM payment_lines GROUP BY file_name, received_at, line_no, line
)
SELECT file_name, CAST(count(DISTINCT received_at) AS BIGINT) AS arrivals,
       CAST(max(c) AS BIGINT) AS max_copies, CAST(count(DISTINCT line_no) AS BIGINT) AS lines
FROM copies GROUP BY file_name
HAVING max(c) > 1 OR count(DISTINCT received_at) > 1
"""

PURGE_CROSSWALK_SQL = """
SELECT mapping_id, file_name, prnr_original, prnr_new, panr_original, panr_new, voat, written_at
FROM id_crosswalk WHERE written_at >= TIMESTAMP '2022-01-01 00:00:00'
"""

CROSSWALK_LINEAGE_SQL = """
WITH RECURSIVE
cand AS (
    SELECT r.mapping_id AS child, q.mapping_id AS parent,
           row_number() OVER (PARTITION BY r.mapping_id ORDER BY q.written_at DESC, q.mapping_id DESC) AS rk
    FROM id_crosswalk r JOIN id_crosswalk q
      ON q.prnr_new = r.prnr_original AND q.panr_new = r.panr_original AND q.written_at < r.written_at
),
parent AS (SELECT child, parent FROM cand WHERE rk = 1),
chain AS (
    SELECT mapping_id AS start, mapping_id AS node, 0 AS depth FROM id_crosswalk
    UNION ALL
    SELECT c.start, p.parent, c.depth + 1 FROM chain c JOIN parent p ON p.child = c.node
),
roots AS (SELECT start, arg_max(node, depth) AS root, max(depth) AS depth FROM chain GROUP BY start)
SELECT r.start AS mapping_id, r.root AS root_id, x.prnr_original AS root_prnr,
       x.panr_original AS root_panr, CAST(r.depth AS INTEGER) AS depth
FROM roots r JOIN id_crosswalk x ON x.mapping_id = r.root
"""

CATALOG_SQL = """
WITH rows AS (SELECT DISTINCT ON (sheet_name, row_no) sheet_name, row_no, cells FROM test_sheets),
sheets AS (
    SELECT sheet_name, min(row_no) FILTER (WHERE cells[1] = 'Nr.') AS marker,
           max(CASE WHEN len(cells) <> 18 THEN 1 ELSE 0 END) AS bad
    FROM rows GROUP BY sheet_name
),
clean AS (
    SELECT r.sheet_name, r.row_no,
           list_transform(r.cells, lambda c: regexp_replace(c, '[\\p{C}\\p{Z}]', ' ', 'g')) AS c
    FROM rows r JOIN sheets s USING (sheet_name)
    WHERE s.marker IS NOT NULL AND s.bad = 0 AND r.row_no > s.marker
),
catalog AS (
    SELECT sheet_name AS "Sheet_Name", CAST(row_no AS INTEGER) AS row_no,
           c[1] AS "Nr", c[2] AS "PANR_PRNR_DEKAS", c[3] AS "BESTA", c[4] AS "BESTA_KENN",
           c[5] AS "ZLZR", c[6] AS "ZW", c[7] AS "DEKAS", c[8] AS "DEKAS_KENN",
           c[9] AS "DEKAS_ZLZR", c[10] AS "DEKAS_ZW", c[11] AS "DEKAS_KZ", c[12] AS "MF",
           c[13] AS "H", c[14] AS "MF_als_ML", c[15] AS "Beschreibung", c[16] AS "Projekt",
           c[17] AS "Sonstiges", c[18] AS "erweiterte_Infos"
    FROM clean
)
"""

IMPORT_TEST_CATALOG_SQL = CATALOG_SQL + """
SELECT * FROM catalog
"""

MATCH_TEST_CASES_SQL = CATALOG_SQL + """
SELECT x.mapping_id, x.panr_new || ' ' || x.prnr_new AS "PANR_PRNR_aus_Datei", x.voat AS "VOAT", c.*
FROM id_crosswalk x JOIN catalog c
  ON ends_with(upper(replace(c."PANR_PRNR_DEKAS", ' ', '')), upper(x.panr_original || x.prnr_original))
 AND contains(upper(c."DEKAS"), upper(x.voat))
"""

CATALOG_COVERAGE_SQL = CATALOG_SQL + """,
matched AS (
    SELECT DISTINCT c."Sheet_Name", c.row_no FROM id_crosswalk x JOIN catalog c
      ON ends_with(upper(replace(c."PANR_PRNR_DEKAS", ' ', '')), upper(x.panr_original || x.prnr_original))
)
SELECT c."Sheet_Name", CAST(count(*) AS BIGINT) AS rows, CAST(count(m.row_no) AS BIGINT) AS matched,
       CAST(count(*) - count(m.row_no) AS BIGINT) AS unmatched
FROM catalog c LEFT JOIN matched m ON m."Sheet_Name" = c."Sheet_Name" AND m.row_no = c.row_no
GROUP BY c."Sheet_Name"
"""

# Query name -> SQL stating its result.
ORACLES = {
    "parse_segments": PARSE_SEGMENTS_SQL,
    "slice_fields": SLICE_FIELDS_61_SQL,
    "parse_rejects": PARSE_REJECTS_SQL,
    "exclude_segments": EXCLUDE_SEGMENTS_SQL,
    "select_delivery_records": SELECT_DELIVERY_RECORDS_SQL,
    "sequence_number": SEQUENCE_NUMBER_SQL,
    "main_carrier_code": MAIN_CARRIER_CODE_SQL,
    "carrier_directory_codes": CARRIER_DIRECTORY_CODES_SQL,
    "lookup_carrier": LOOKUP_CARRIER_SQL,
    "unknown_carrier_codes": UNKNOWN_CARRIER_CODES_SQL,
    "carrier_month_profile": CARRIER_MONTH_PROFILE_SQL,
    "carrier_directory_check": CARRIER_DIRECTORY_CHECK_SQL,
}


# Source fields of the wide form, in layout order: (segment, field).
WIDE_FIELDS = [
    ("FT", "voat"), ("FT", "panr"), ("FT", "prnr"), ("FT", "kennz"),
    ("11", "anrede"), ("11", "titel"), ("11", "name"), ("11", "vorname"),
    ("12", "gebdat"), ("12", "gebname"), ("12", "gebort"), ("13", "plz"), ("13", "ort"),
    ("14", "strasse"), ("14", "hausnr"), ("15", "iban"), ("15", "bic"),
    ("36B", "variante"), ("36B", "menge"), ("36E", "variante"), ("36E", "menge"), ("36E", "kennz"),
    ("61", "zlbe"), ("61", "zlbt"), ("61", "zlzr"), ("61", "zlte"), ("61", "zw"),
    ("71", "zlbt"), ("72", "zlbt"), ("74", "zlbt"), ("76", "zlbt"), ("76", "temp"),
    ("B7", "plz"), ("B7", "ort"), ("B8", "strasse"), ("B8", "hausnr"),
    ("M7", "plz"), ("M7", "ort"), ("M8", "strasse"), ("M8", "hausnr"),
    ("60", "kvdb"), ("60", "pvdb"), ("60", "steuer"), ("60", "pfand"),
    ("65", "kvnr"), ("65", "beitrag"), ("65", "satz"), ("65", "beginn"),
    ("66", "beitrag"), ("66", "satz"), ("66", "beginn"), ("ST01", "prio"), ("SO02", "freitext"),
]


def _field_sql(body: str, seg: str, fld: str) -> str:
    pos = f"source_layout WHERE segment = '{seg}' AND field = '{fld}'"
    return f"substr({body}, (SELECT start FROM {pos}) + 1, (SELECT width FROM {pos}))"


WIDE_SQL = SEGMENT_WALK_SQL + """,
last_occ AS (
    SELECT file_name, received_at, line_no, segment, arg_max(body, ordinal) AS body
    FROM segs GROUP BY file_name, received_at, line_no, segment
),
pos AS (SELECT segment, field, start + 1 AS s, width AS w FROM source_layout),
wide AS (
    SELECT o.file_name, o.received_at, o.line_no,
""" + ",\n".join(
    f"        max(CASE WHEN o.segment = '{s}' THEN substr(o.body, (SELECT s FROM pos WHERE segment = '{s}' "
    f"AND field = '{c}'), (SELECT w FROM pos WHERE segment = '{s}' AND field = '{c}')) END) AS S{s}_{c}"
    for s, c in WIDE_FIELDS) + """
    FROM last_occ o
    GROUP BY o.file_name, o.received_at, o.line_no
)
"""

PARSE_WIDE_SQL = WIDE_SQL + """
SELECT * FROM wide
"""

UNION_RECORDS_SQL = SEGMENT_WALK_SQL + """
SELECT file_name, received_at, line_no, CAST(ordinal AS INTEGER) AS ordinal, segment,
""" + ",\n".join(
    f"    CASE WHEN segment = '{s}' THEN {_field_sql('body', s, c)} END AS S{s}_{c}"
    for s, c in WIDE_FIELDS) + """
FROM segs
"""

AMOUNTS_SQL = WIDE_SQL + """,
amounts AS (
    SELECT *,
        CASE WHEN S61_zlbt IS NOT NULL THEN '61' WHEN S71_zlbt IS NOT NULL THEN '71'
             WHEN S72_zlbt IS NOT NULL THEN '72' WHEN S76_zlbt IS NOT NULL THEN '76' ELSE 'none' END AS source,
        replace(CASE WHEN S61_zlbt IS NOT NULL THEN S61_zlbt WHEN S71_zlbt IS NOT NULL THEN S71_zlbt
                     WHEN S72_zlbt IS NOT NULL THEN S72_zlbt WHEN S76_zlbt IS NOT NULL THEN substr(S76_temp, 3, 7)
                END, ' ', '0') AS amount_text
    FROM wide
),
amounted AS (
    SELECT *, CASE WHEN regexp_full_match(coalesce(amount_text, ''), '[0-9]+')
                   THEN CAST(amount_text AS BIGINT) ELSE CAST(0 AS BIGINT) END AS amount
    FROM amounts
),
selected_amounts AS (
    SELECT d.delivery_id, d.delivery_no, a.*
    FROM amounted a JOIN deliveries d ON d.file_name = a.file_name
    WHERE a.SFT_voat = '21' AND a.S71_zlbt IS NULL AND a.S72_zlbt IS NULL AND a.S74_zlbt IS NULL
)
"""

PAYMENT_AMOUNT_SQL = AMOUNTS_SQL + """
SELECT file_name, received_at, line_no, source, amount FROM amounted
"""

DELIVERY_TOTALS_SQL = AMOUNTS_SQL + """
SELECT delivery_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE source <> 'none') AS BIGINT) AS with_amount,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM selected_amounts GROUP BY delivery_id
"""

RUNNING_TOTAL_SQL = AMOUNTS_SQL + """,
totals AS (
    SELECT delivery_id, file_name, received_at, line_no, amount,
           CAST(sum(amount) OVER (PARTITION BY delivery_id ORDER BY received_at, line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
    FROM selected_amounts
)
SELECT *, lpad(CAST(total AS VARCHAR), 11, '0') AS total_text FROM totals
"""

DELIVERY_TRAILER_SQL = AMOUNTS_SQL + """,
t AS (
    SELECT delivery_id, any_value(delivery_no) AS delivery_no, count(*) AS n, sum(amount) AS total
    FROM selected_amounts GROUP BY delivery_id
)
SELECT delivery_id,
       'NCSZ ' || lpad(CAST(n AS VARCHAR), 8, '0') || ' ' || lpad(CAST(n AS VARCHAR), 8, '0') || '00000000'
       || lpad(CAST(CAST(total AS BIGINT) AS VARCHAR), 13, ' ') || repeat(' ', 34)
       || lpad(CAST(delivery_no AS VARCHAR), 3, '0') AS trailer
FROM t
"""

SURROGATE_ID_SQL = AMOUNTS_SQL + """,
numbered AS (
    SELECT s.*, row_number() OVER (PARTITION BY delivery_id ORDER BY received_at, line_no) AS seq,
           d.fix_ids
    FROM selected_amounts s JOIN deliveries d USING (delivery_id)
)
SELECT delivery_id, file_name, received_at, line_no, SFT_prnr AS prnr_old,
       CASE WHEN fix_ids THEN '19690000'
            || CASE WHEN S11_name IS NULL OR substr(S11_name, 1, 1) IN ('+', '=') THEN 'A' ELSE substr(S11_name, 1, 1) END
            || CASE WHEN S11_name IS NULL THEN '00' ELSE '55' END
            || lpad(CAST(seq % 1000 AS VARCHAR), 3, '0')
            ELSE SFT_prnr END AS prnr_new
FROM numbered
"""

MAIN_CODES_SQL = SELECTED_SQL + """,
per_code AS (SELECT delivery_id, panr, count(*) AS n FROM selected GROUP BY delivery_id, panr),
main AS (
    SELECT delivery_id, arg_min(panr, (-n, panr)) AS panr FROM per_code GROUP BY delivery_id
),
dir AS (SELECT unnest(panrs) AS code, panrs, carrier_id, company_no, short_name FROM carriers),
main_carrier AS (
    SELECT m.delivery_id, m.panr, d.carrier_id, d.company_no, d.short_name, d.panrs,
           CASE WHEN d.code IS NULL THEN '970' ELSE m.panr END AS main_panr,
           CASE WHEN d.code IS NULL THEN ['970'] ELSE d.panrs END AS allowed
    FROM main m LEFT JOIN dir d ON d.code = m.panr
)
"""

REPAIR_CARRIER_CODE_SQL = MAIN_CODES_SQL + """
SELECT s.delivery_id, s.file_name, s.received_at, s.line_no, s.panr AS panr_old,
       CASE WHEN dl.fix_carrier AND NOT list_contains(m.allowed, s.panr) THEN m.main_panr ELSE s.panr END AS panr_new
FROM selected s JOIN main_carrier m USING (delivery_id) JOIN deliveries dl USING (delivery_id)
"""

DELIVERY_HEADER_SQL = MAIN_CODES_SQL + """,
carrier AS (
    SELECT delivery_id,
           CASE WHEN carrier_id IS NULL THEN '90209055' ELSE company_no END AS company_no,
           CASE WHEN carrier_id IS NULL THEN 'DRV-Bund' ELSE short_name END AS short_name
    FROM main_carrier
)
SELECT c.delivery_id,
       'VOSZRP ' || rpad(c.company_no, 8, ' ') || '99999999' || strftime(d.order_date, '%d%m%y')
       || rpad(c.short_name, 15, ' ') || rpad('DBP Rente', 15, ' ') || 'ZA' || rpad(d.accounting_month, 5, ' ')
       || lpad(CAST(d.shipment_no AS VARCHAR), 4, ' ') || repeat(' ', 7)
       || lpad(CAST(d.delivery_no AS VARCHAR), 3, '0') AS header
FROM carrier c JOIN deliveries d USING (delivery_id)
WHERE c.company_no IS NOT NULL AND c.short_name IS NOT NULL
"""

LATEST_RECORD_PER_CASE_SQL = SEGMENT_WALK_SQL + """,
ranked AS (
    SELECT prnr, file_name, received_at, line_no, voat, panr,
           row_number() OVER (PARTITION BY prnr ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rk
    FROM ft
)
SELECT prnr, file_name, received_at, line_no, voat, panr FROM ranked WHERE rk = 1
"""

PAYMENT_HISTORY_SQL = AMOUNTS_SQL + """,
dated AS (
    SELECT SFT_prnr AS prnr, strptime(substr(file_name, 6, 8), '%Y%m%d')::DATE AS file_date, SFT_voat AS voat,
           SFT_panr AS panr, amount, S61_zlzr AS zlzr, S61_zlte AS zlte
    FROM amounted WHERE SFT_prnr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY SFT_prnr, substr(file_name, 6, 8)
                               ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY prnr ORDER BY file_date)
              - row_number() OVER (PARTITION BY prnr, voat, panr, amount, zlzr, zlte ORDER BY file_date) AS island
    FROM dated
),
islands AS (
    SELECT prnr, min(file_date) AS valid_from, voat, panr, amount, zlzr, zlte
    FROM numbered GROUP BY prnr, voat, panr, amount, zlzr, zlte, island
)
SELECT prnr, valid_from, lead(valid_from) OVER (PARTITION BY prnr ORDER BY valid_from) AS valid_to,
       voat, panr, amount, zlzr, zlte
FROM islands
"""

COMPOSE_VIEW_SQL = SEGMENT_WALK_SQL + """,
lead_rows AS (SELECT file_name, received_at, line_no, body FROM segs WHERE ordinal = 0),
s11 AS (SELECT file_name, received_at, line_no, body FROM segs WHERE segment = '11'),
s13 AS (SELECT file_name, received_at, line_no, body FROM segs WHERE segment = '13'),
s61 AS (SELECT file_name, received_at, line_no, body FROM segs WHERE segment = '61')
SELECT l.file_name, l.received_at, l.line_no,
       """ + ", ".join(f"{_field_sql('l.body', 'FT', c)} AS {c}" for c in ("voat", "panr", "prnr", "kennz")) + """,
       """ + ",\n       ".join(f"{_field_sql(f'a{s}.body', s, c)} AS SA_{s}_{c}" for s, c in WIDE_FIELDS
                               if s in ("11", "13", "61")) + """
FROM lead_rows l
LEFT JOIN s11 a11 ON a11.file_name = l.file_name AND a11.received_at = l.received_at AND a11.line_no = l.line_no
LEFT JOIN s13 a13 ON a13.file_name = l.file_name AND a13.received_at = l.received_at AND a13.line_no = l.line_no
LEFT JOIN s61 a61 ON a61.file_name = l.file_name AND a61.received_at = l.received_at AND a61.line_no = l.line_no
"""

ORACLES.update({
    "parse_wide": PARSE_WIDE_SQL,
    "union_records": UNION_RECORDS_SQL,
    "payment_amount": PAYMENT_AMOUNT_SQL,
    "delivery_totals": DELIVERY_TOTALS_SQL,
    "running_total": RUNNING_TOTAL_SQL,
    "delivery_trailer": DELIVERY_TRAILER_SQL,
    "surrogate_id": SURROGATE_ID_SQL,
    "repair_carrier_code": REPAIR_CARRIER_CODE_SQL,
    "delivery_header": DELIVERY_HEADER_SQL,
    "payment_history": PAYMENT_HISTORY_SQL,
})

NORMALIZE_COLUMNS_SQL = "SELECT file_name, received_at, line_no, " + ", ".join(
    [f"{c} AS SFT_{c}" for c in ("voat", "panr", "prnr", "kennz")]
    + [f"SA_{s}_{c} AS S{s}_{c}" for s, c in WIDE_FIELDS if s in ("11", "13", "61")]
) + " FROM (" + COMPOSE_VIEW_SQL + ")"

SELECT_RECORDS_SQL = WIDE_SQL + """
SELECT file_name, received_at, line_no, SFT_voat AS voat, SFT_panr AS panr, SFT_prnr AS prnr,
       S61_zlzr AS zlzr
FROM wide WHERE SFT_voat = '21' AND S61_zlzr IN ('3', '6', '9')
ORDER BY file_name, received_at, line_no
LIMIT 1000
"""

CASE_ID_COLLISIONS_SQL = "SELECT delivery_id, prnr_new, CAST(count(*) AS BIGINT) AS records FROM (" \
    + SURROGATE_ID_SQL + ") s JOIN deliveries d USING (delivery_id) WHERE d.fix_ids " \
    "GROUP BY delivery_id, prnr_new HAVING count(*) > 1"

ORACLES.update({
    "case_id_collisions": CASE_ID_COLLISIONS_SQL,
})


def _checked_sql(value: str, label: str) -> str:
    listed = f"(SELECT code FROM code_lists WHERE field = '{label}')"
    first = f"(SELECT code FROM code_lists WHERE field = '{label}' AND position = 1)"
    return f"CASE WHEN {value} IN {listed} THEN {value} ELSE {first} END"


def _payment_start_sql(quarter_third_test: str) -> str:
    return WIDE_SQL + """,
inputs AS (
    SELECT d.delivery_id, w.file_name, w.received_at, w.line_no,
           replace(w.S61_zlbe, ' ', '0') AS zlbe_old,
           """ + _checked_sql("replace(w.SFT_voat, ' ', '0')", "FT - voat") + """ AS voat,
           """ + _checked_sql("replace(w.S61_zlzr, ' ', '0')", "61 - zahlungszeitraumZLZR") + """ AS p,
           """ + _checked_sql("replace(w.S61_zlte, ' ', '0')", "61 - zahlungsterminZLTE") + """ AS t,
           make_date(2000 + CAST(substr(d.accounting_month, 4, 2) AS INTEGER),
                     CAST(substr(d.accounting_month, 1, 2) AS INTEGER), 1) AS b
    FROM wide w JOIN deliveries d ON d.file_name = w.file_name
    WHERE w.S61_zlbe IS NOT NULL
),
shifted AS (
    SELECT *, CASE WHEN t = '0' THEN b ELSE CAST(b - INTERVAL 1 MONTH AS DATE) END AS d FROM inputs
),
parts AS (SELECT *, month(d) AS dm, year(d) AS y, month(b) AS bm FROM shifted)
SELECT delivery_id, file_name, received_at, line_no, zlbe_old,
       CASE WHEN voat IN ('70', '71', '72') OR zlbe_old = '000000' THEN zlbe_old
            WHEN p = '3' THEN CASE WHEN dm BETWEEN 2 AND 4 THEN y || '04'
                                   WHEN """ + quarter_third_test + """ BETWEEN 1 AND 7 THEN y || '07'
                                   WHEN dm BETWEEN 1 AND 10 THEN y || '10'
                                   ELSE (y + 1) || '01' END
            WHEN p = '6' THEN CASE WHEN dm BETWEEN 2 AND 7 THEN y || '07' ELSE (y + 1) || '01' END
            WHEN p = '9' THEN CASE WHEN dm BETWEEN 2 AND 7 THEN y || '07' ELSE (y + 1) || '07' END
            ELSE strftime(d, '%Y%m') END AS zlbe_new
FROM parts
"""


PAYMENT_START_SQL = _payment_start_sql("bm")
PAYMENT_START_INTENDED_SQL = _payment_start_sql("dm")
PAYMENT_START_CHANGES_SQL = "SELECT delivery_id, CAST(count(*) AS BIGINT) AS records, " \
    "CAST(count(*) FILTER (WHERE zlbe_new <> zlbe_old) AS BIGINT) AS changed, " \
    "CAST(count(*) FILTER (WHERE zlbe_old = '000000') AS BIGINT) AS kept_zero FROM (" \
    + PAYMENT_START_SQL + ") GROUP BY delivery_id"

ORACLES.update({
})


# Canonical order of target segments in a converted record.
TARGET_ORDER_SQL = "['FT', '11', '13', '14', '05', '12', '15', '16', '17', '19', '90', '95', 'B3', " \
    "'B4', 'B5', 'M1', 'M3', 'M4', 'PZ', " + ", ".join(f"'{n}'" for n in range(60, 80)) + ", '91']"


def _zero_fit_sql(v: str, w: str) -> str:
    s = f"replace({v}, ' ', '0')"
    return (f"CASE WHEN (starts_with({s}, '+') OR starts_with({s}, '-')) AND length({s}) < {w} "
            f"THEN substr({s}, 1, 1) || right(repeat('0', {w}) || substr({s}, 2), {w} - 1) "
            f"ELSE right(repeat('0', {w}) || {s}, {w}) END")


MAPPING_SQL = WIDE_SQL + """,
uv AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (file_name, received_at, line_no)) INTO NAME col VALUE v
),
slots AS (
    SELECT row_no, target_segment, 1 AS slot, src_segment AS seg, src_field AS fld FROM field_mapping
    UNION ALL SELECT row_no, target_segment, 2, src_segment_2, src_field_2 FROM field_mapping
    UNION ALL SELECT row_no, target_segment, 3, src_segment_3, src_field_3 FROM field_mapping
),
activating AS (
    SELECT col, target_segment FROM (
        SELECT 'S' || seg || '_' || fld AS col, target_segment,
               row_number() OVER (PARTITION BY 'S' || seg || '_' || fld ORDER BY slot, row_no) AS rk
        FROM slots WHERE seg IS NOT NULL AND fld IS NOT NULL
    ) WHERE rk = 1
),
present AS (
    SELECT DISTINCT u.file_name, u.received_at, u.line_no, a.target_segment
    FROM uv u JOIN activating a USING (col)
),
widths AS (SELECT target_segment, sum(width) AS w FROM field_mapping GROUP BY target_segment),
pairs AS (
    SELECT p.file_name, p.received_at, p.line_no, m.*,
           CASE WHEN m.pad_kind = 'zero' THEN repeat('0', m.width) ELSE repeat(' ', m.width) END AS dflt
    FROM present p JOIN field_mapping m ON m.target_segment = p.target_segment
    WHERE m.src_field IS NULL OR NOT starts_with(m.src_field, '#')
),
looked AS (
    SELECT p.*, u1.v AS v1, u2.v AS v2, u3.v AS v3
    FROM pairs p
    LEFT JOIN uv u1 ON u1.file_name = p.file_name AND u1.received_at = p.received_at
         AND u1.line_no = p.line_no AND u1.col = 'S' || p.src_segment || '_' || p.src_field
    LEFT JOIN uv u2 ON u2.file_name = p.file_name AND u2.received_at = p.received_at
         AND u2.line_no = p.line_no AND u2.col = 'S' || p.src_segment_2 || '_' || p.src_field_2
    LEFT JOIN uv u3 ON u3.file_name = p.file_name AND u3.received_at = p.received_at
         AND u3.line_no = p.line_no AND u3.col = 'S' || p.src_segment_3 || '_' || p.src_field_3
),
mapped AS (
    SELECT file_name, received_at, line_no, row_no, target_segment, target_field, width, pad_kind,
        CASE WHEN target_field = 'satzartbezeichnungSZAT' THEN target_segment
             WHEN src_segment IS NULL OR src_field IS NULL OR src_field = 'n.a.' THEN dflt
             ELSE coalesce(v1, CASE WHEN coalesce(starts_with(src_field_2, '#'), false) THEN dflt
                 ELSE coalesce(v2, CASE WHEN coalesce(starts_with(src_field_3, '#'), false) THEN dflt
                     ELSE coalesce(v3, dflt) END) END) END AS value
    FROM looked
),
formatted AS (
    SELECT *, CASE WHEN pad_kind = 'zero' THEN """ + _zero_fit_sql("value", "width") + """
                   ELSE rpad(value, width, ' ') END AS fvalue
    FROM mapped
),
coded AS (
    SELECT f.*, f.target_segment || ' - ' || f.target_field AS field,
           CASE WHEN f.fvalue IN (SELECT code FROM code_lists c WHERE c.field = f.target_segment || ' - ' || f.target_field)
                THEN f.fvalue
                ELSE (SELECT CASE WHEN f.pad_kind = 'zero' THEN """ + _zero_fit_sql("c.code", "f.width") + """
                                  ELSE rpad(c.code, f.width, ' ') END
                      FROM code_lists c WHERE c.field = f.target_segment || ' - ' || f.target_field
                      AND c.position = 1) END AS cvalue
    FROM formatted f
    WHERE f.target_segment || ' - ' || f.target_field IN (SELECT field FROM code_lists WHERE field <> '15 - iban')
)
"""

DETECT_SEGMENTS_SQL = MAPPING_SQL + """
SELECT file_name, received_at, line_no,
       list(target_segment ORDER BY list_position(""" + TARGET_ORDER_SQL + """, target_segment)) AS segments
FROM present GROUP BY file_name, received_at, line_no
"""

RECORD_LENGTH_SQL = MAPPING_SQL + """
SELECT p.file_name, p.received_at, p.line_no, CAST(1 + sum(w.w) AS INTEGER) AS record_length
FROM present p JOIN widths w USING (target_segment)
GROUP BY p.file_name, p.received_at, p.line_no
"""

MAP_FIELDS_SQL = MAPPING_SQL + """
SELECT file_name, received_at, line_no, CAST(row_no AS INTEGER) AS row_no, value FROM mapped
"""

FORMAT_FIELDS_SQL = MAPPING_SQL + """
SELECT file_name, received_at, line_no, CAST(row_no AS INTEGER) AS row_no, fvalue AS value FROM formatted
"""

ENFORCE_CODES_SQL = MAPPING_SQL + """
SELECT file_name, received_at, line_no, CAST(row_no AS INTEGER) AS row_no, field,
       fvalue AS value_before, cvalue AS value_after
FROM coded
"""

CODE_LIST_VIOLATIONS_SQL = MAPPING_SQL + """
SELECT field, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE fvalue <> cvalue) AS BIGINT) AS violations,
       CAST(count(DISTINCT fvalue) FILTER (WHERE fvalue <> cvalue) AS BIGINT) AS distinct_bad
FROM coded GROUP BY field
"""

UNMAPPED_FIELDS_SQL = MAPPING_SQL + """,
used AS (SELECT DISTINCT 'S' || seg || '_' || fld AS col FROM slots WHERE seg IS NOT NULL AND fld IS NOT NULL)
SELECT l.segment, l.field, CAST(count(*) AS BIGINT) AS lines
FROM uv u JOIN source_layout l ON u.col = 'S' || l.segment || '_' || l.field
WHERE u.col NOT IN (SELECT col FROM used)
GROUP BY l.segment, l.field
"""

ORACLES.update({
    "detect_segments": DETECT_SEGMENTS_SQL,
    "record_length": RECORD_LENGTH_SQL,
    "map_fields": MAP_FIELDS_SQL,
    "format_fields": FORMAT_FIELDS_SQL,
    "enforce_codes": ENFORCE_CODES_SQL,
    "code_list_violations": CODE_LIST_VIOLATIONS_SQL,
    "unmapped_fields": UNMAPPED_FIELDS_SQL,
})


GENERATE_FIELDS_SQL = MAPPING_SQL + AMOUNTS_SQL[len(WIDE_SQL):] + """,
numbered AS (
    SELECT s.delivery_id, s.file_name, s.received_at, s.line_no, d.order_date,
           row_number() OVER (PARTITION BY s.delivery_id ORDER BY s.received_at, s.line_no) AS seq,
           sum(s.amount) OVER (PARTITION BY s.delivery_id ORDER BY s.received_at, s.line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM selected_amounts s JOIN deliveries d USING (delivery_id)
),
lengths AS (
    SELECT p.file_name, p.received_at, p.line_no, 1 + sum(w.w) AS record_length
    FROM present p JOIN widths w USING (target_segment) GROUP BY p.file_name, p.received_at, p.line_no
)
SELECT n.delivery_id, n.file_name, n.received_at, n.line_no, CAST(m.row_no AS INTEGER) AS row_no,
       m.src_field AS keyword,
       CASE m.src_field
           WHEN '#laenge' THEN repeat('0', m.width)
           WHEN '#auftragsdatum' THEN CASE WHEN m.pad_kind = 'zero'
               THEN """ + _zero_fit_sql("strftime(n.order_date, '%Y%m%d')", "m.width") + """
               ELSE rpad(strftime(n.order_date, '%Y%m%d'), m.width, ' ') END
           WHEN '#laufendeNr' THEN lpad(CAST(n.seq AS VARCHAR), m.width, '0')
           WHEN '#beitragssumme' THEN lpad(CAST(CAST(n.total AS BIGINT) AS VARCHAR), m.width, '0')
           WHEN '#gesamtlaenge' THEN lpad(CAST(CAST(l.record_length AS BIGINT) AS VARCHAR), m.width, '0')
           ELSE CASE WHEN m.pad_kind = 'zero' THEN repeat('0', m.width) ELSE repeat(' ', m.width) END
       END AS value
FROM numbered n
JOIN present p ON p.file_name = n.file_name AND p.received_at = n.received_at AND p.line_no = n.line_no
JOIN field_mapping m ON m.target_segment = p.target_segment AND starts_with(m.src_field, '#')
JOIN lengths l ON l.file_name = n.file_name AND l.received_at = n.received_at AND l.line_no = n.line_no
"""

RECORD_CROSSWALK_SQL = "SELECT q.delivery_id, q.seq, s.prnr_old AS prnr_original, s.prnr_new, " \
    "r.panr_old AS panr_original, r.panr_new, '21' AS voat FROM (" + SEQUENCE_NUMBER_SQL + ") q " \
    "JOIN (" + SURROGATE_ID_SQL + ") s USING (delivery_id, file_name, received_at, line_no) " \
    "JOIN (" + REPAIR_CARRIER_CODE_SQL + ") r USING (delivery_id, file_name, received_at, line_no) " \
    "JOIN deliveries d USING (delivery_id) WHERE d.fix_ids"

ORACLES.update({
})
