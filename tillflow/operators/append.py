"""Direct inserts into any store table, under table constraints only.

This is how seed rows and employees enter the store: no intake rules (names
may repeat, amounts may be zero), only what the table declares. Rows carry a
``seq`` and apply in that order; a rejected row reserves nothing. For sale
headers the header insert rules run first, as they guard every header
before it is stored. The first failing check wins, in this order:

header rules (sale headers only), ``NULL_VALUE``, ``TOO_LONG``,
``NOT_IN_DOMAIN``, ``DUPLICATE_KEY``, ``MISSING_PARENT``, ``OUT_OF_RANGE``.

Only the key depends on order, and one capacity-1 key needs no fixpoint: the
earliest row of a key that passes every other check is the one stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.ordering import cut_lineage, distinct_by_seq
from tillflow.operators.constraints import header_rule_code
from tillflow.operators.intake import flag_known, reason_message


@dataclass(frozen=True)
class Appended:
    outcomes: DataFrame
    table: DataFrame
    rejects: DataFrame


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def append(table: str, existing: DataFrame, rows: DataFrame, parents: dict[str, DataFrame] | None = None,
           id_length: int = S.ID_LENGTH) -> Appended:
    """Insert ``rows`` (``seq`` plus the table's columns) into ``existing``.

    ``parents`` maps each parent table named by the table's foreign keys to its
    rows. Outcomes are ``(seq, key, status, code)`` with status ``appended`` or
    ``rejected``; ``key`` is the row's primary key, or null for sale lines.
    """
    parents = parents or {}
    cols = S.STORE_TABLES[table].fieldNames()
    checked = distinct_by_seq(rows)
    header_rule = F.lit(None).cast("string")
    if table == "txn_headers":
        checked = flag_known(checked, "cust_id", parents["customers"], "cust_id", False, "_cust_known")
        checked = flag_known(checked, "employee_id", parents["employees"], "employee_id", False, "_emp_known")
        header_rule = header_rule_code(id_length)
    missing = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        if child == table:
            flag = f"_has_{col}"
            checked = flag_known(checked, col, parents[parent], pcol, False, flag)
            missing.append(F.col(col).isNotNull() & ~F.col(flag))
    nulls = _any([F.col(c).isNull() for c in S.REQUIRED[table]])
    too_long = _any([F.char_length(c) > n for c, n in S.MAX_LENGTHS[table].items()])
    domain = (F.col("gender").isNotNull() & ~F.col("gender").isin(*S.GENDERS)) if table == "customers" else F.lit(False)
    out_of_range = _any([~F.col(c).between(S.INT32_MIN, S.INT32_MAX) for c in S.INT32_COLUMNS.get(table, [])])
    no_parent = _any(missing)
    key = S.PRIMARY_KEYS.get(table)
    if key:
        checked = flag_known(checked, key, existing, key, False, "_stored")
        clean = header_rule.isNull() & ~nulls & ~too_long & ~domain & ~no_parent & ~out_of_range & ~F.col("_stored")
        first = checked.where(clean).groupBy(key).agg(F.min("seq").alias("_first"))
        checked = checked.join(first, key, "left")
        duplicate = F.col("_stored") | (F.col("_first") < F.col("seq"))
    else:
        duplicate = F.lit(False)
    code = (
        F.when(header_rule.isNotNull(), header_rule)
        .when(nulls, F.lit(S.NULL_VALUE))
        .when(too_long, F.lit(S.TOO_LONG))
        .when(domain, F.lit(S.NOT_IN_DOMAIN))
        .when(duplicate, F.lit(S.DUPLICATE_KEY))
        .when(no_parent, F.lit(S.MISSING_PARENT))
        .when(out_of_range, F.lit(S.OUT_OF_RANGE))
    )
    coded = cut_lineage(checked.withColumn("code", code))
    outcomes = coded.select(
        "seq", (F.col(key) if key else F.lit(None).cast("string")).alias("key"),
        F.when(F.col("code").isNull(), F.lit(S.APPENDED)).otherwise(F.lit(S.REJECTED)).alias("status"), "code",
    )
    grown = existing.select(*cols).unionByName(coded.where(F.col("code").isNull()).select(*cols))
    rejects = coded.where(F.col("code").isNotNull()).select(
        "seq", "code", F.coalesce(reason_message(F.col("code")), F.col("code")).alias("message")
    )
    return Appended(outcomes, grown, rejects)
