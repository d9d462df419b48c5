"""Replacement values for test data: case ids, IBANs and addresses.

Draws are seeded hashes of the record key, so a rerun or a retried task
gives the same values. This is test-data production, not anonymisation:
names and birth dates are not replaced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.fixed_width import fit_zero
from tessera.functions.hashing import draw, score

# Birth date stand-in of replacement case ids.
BIRTH_STAND_IN = "19690000"
# Initial used when the surname is missing or starts with one of these.
FALLBACK_INITIAL = "A"
BAD_INITIALS = ("+", "=")


def initial(name: Column) -> Column:
    first = F.substring(name, 1, 1)
    return F.when(name.isNull() | first.isin(*BAD_INITIALS), F.lit(FALLBACK_INITIAL)).otherwise(first)


def surrogate_case_id(name: Column, has_name_segment: Column, seq: Column,
                      birth: Column | None = None, gender: Column | None = None) -> Column:
    """Birth date [8], initial [1], gender code [2], ``seq mod 1000`` [3]."""
    birth = F.lit(BIRTH_STAND_IN) if birth is None else birth
    if gender is None:
        gender = F.when(has_name_segment, F.lit("55")).otherwise(F.lit("00"))
    return F.concat(birth, initial(F.when(has_name_segment, name)), gender,
                    F.lpad(F.pmod(seq, F.lit(1000)).cast("string"), 3, "0"))


def intended_birth(birth_date: Column) -> Column:
    """The real birth date as an 8-digit field, or the stand-in without one."""
    return F.when(birth_date.isNotNull(), fit_zero(birth_date, 8)).otherwise(F.lit(BIRTH_STAND_IN))


def intended_gender(has_name_segment: Column, salutation_checked: Column) -> Column:
    return (F.when(~has_name_segment, F.lit("00"))
            .when(salutation_checked == F.lit("1"), F.lit("05"))
            .otherwise(F.lit("55")))


def masked_iban(iban_old: Column, pool: list[str], seed: int, keys: list[Column],
                width: int = 34) -> Column:
    """A pool IBAN for a non-blank value; blanks stay as they are."""
    if not pool:
        raise ValueError("the IBAN pool is empty")
    arr = F.array(*[F.lit(p) for p in pool])
    pick = F.element_at(arr, (draw(len(pool), seed, *keys, F.lit("iban")) + 1).cast("int"))
    return F.when(F.trim(iban_old) == F.lit(""), iban_old).otherwise(F.rpad(pick, width, " "))


ROLES = ("payee", "beneficiary", "notice")


def address_draw(pool: list[dict], seed: int, keys: list[Column]) -> Column:
    """Three different pool rows per record, in role order: the pool sorted
    by a seeded score of record key and pool id, first three taken."""
    if len(pool) < len(ROLES):
        raise ValueError("the address pool needs at least three rows")
    entries = F.array(*[F.struct(F.lit(p["pool_id"]).cast("int").alias("pool_id"),
                                 F.lit(p["postcode"]).alias("postcode"),
                                 F.lit(p["town"]).alias("town"),
                                 F.lit(p["street"]).alias("street")) for p in pool])
    scored = F.transform(entries, lambda e: F.struct(
        score(seed, *keys, e["pool_id"]).alias("s"), e.alias("e")))
    return F.transform(F.slice(F.array_sort(scored), 1, len(ROLES)), lambda x: x["e"])


def house_number(seed: int, keys: list[Column], role: str, width: int = 9) -> Column:
    """A house number 1-4, drawn separately per role."""
    return F.rpad((draw(4, seed, *keys, F.lit(role), F.lit("house")) + 1).cast("string"), width, " ")
