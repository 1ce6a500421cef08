"""Integrity of the store: table constraints, header rules and stored totals.

Spark's Parquet tables neither enforce ``NOT NULL`` nor keys, so each
declared constraint is a data-quality job here. Every check is one or two
aggregations per table: counts are combined map-side, and foreign keys are
checked on distinct child values after aggregation, so a hot key (the
walk-in customer, the drinking-water product) is summed before any join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.session import written
from tillflow.sources.store import Store


def _unpivot(df: DataFrame, columns: list[str], fields: dict[str, callable]) -> DataFrame:
    """One row per listed column, with ``column_name`` and the named fields, each built
    by ``fields[name](column)`` over ``df`` in a single aggregation."""
    aggs = [F.struct(F.lit(c).alias("column_name"), *[fn(c).alias(n) for n, fn in fields.items()]).alias(f"_{i}")
            for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"_{i}") for i in range(len(columns))])).alias("_r")).select("_r.*")


def check_required(store: Store) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for required columns holding nulls."""
    parts = []
    for table, cols in S.REQUIRED.items():
        counts = _unpivot(store.table(table), cols, {
            "null_rows": lambda c: F.count_if(F.col(c).isNull()),
        })
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", "null_rows"))
    return _union(parts).where(F.col("null_rows") > 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS null_rows FROM {t} WHERE {c} IS NULL HAVING COUNT(*) > 0"
    for t, cols in S.REQUIRED.items() for c in cols
)


def check_length(store: Store) -> DataFrame:
    """``(table_name, column_name, max_length, too_long_rows, longest)`` for columns with
    values longer (in characters) than declared."""
    parts = []
    for table, limits in S.MAX_LENGTHS.items():
        df = store.table(table)
        counts = _unpivot(df, list(limits), {
            "max_length": lambda c, L=limits: F.lit(L[c]).cast("int"),
            "too_long_rows": lambda c, L=limits: F.count_if(F.char_length(c) > L[c]),
            "longest": lambda c: F.max(F.char_length(c)).cast("int"),
        })
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", "max_length",
                                   "too_long_rows", "longest"))
    return _union(parts).where(F.col("too_long_rows") > 0)


CHECK_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"COUNT(*) AS too_long_rows, CAST(MAX(length({c})) AS INTEGER) AS longest "
    f"FROM {t} WHERE length({c}) > {n} HAVING COUNT(*) > 0"
    for t, lim in S.MAX_LENGTHS.items() for c, n in lim.items()
)


def check_domain(customers: DataFrame) -> DataFrame:
    """Customers whose stored gender is not exactly ``Men`` or ``Women``."""
    return customers.where(F.col("gender").isNotNull() & ~F.col("gender").isin(*S.GENDERS)).select(
        "cust_id", "gender"
    )


CHECK_DOMAIN_SQL = "SELECT cust_id, gender FROM customers WHERE gender NOT IN ('Men', 'Women')"


def check_primary_keys(store: Store) -> DataFrame:
    """``(table_name, key_value, rows)`` for non-null key values held by two or more rows."""
    parts = [
        store.table(t).where(F.col(k).isNotNull()).groupBy(F.col(k).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit(t).alias("table_name"), "key_value", "rows")
        for t, k in S.PRIMARY_KEYS.items()
    ]
    return _union(parts)


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, COUNT(*) AS rows FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in S.PRIMARY_KEYS.items()
)


def check_foreign_keys(store: Store) -> DataFrame:
    """``(child_table, column_name, missing_value, child_rows)`` for non-null references
    that match no parent row exactly."""
    parts = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        refs = store.table(child).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_value")).agg(
            F.count(F.lit(1)).alias("child_rows")
        )
        keys = store.table(parent).select(F.col(pcol).alias("missing_value"))
        parts.append(refs.join(keys, "missing_value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(col).alias("column_name"), "missing_value", "child_rows"
        ))
    return _union(parts)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS column_name, {col} AS missing_value, COUNT(*) AS child_rows "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p, pc in S.FOREIGN_KEYS
)


def check_range(store: Store) -> DataFrame:
    """``(table_name, column_name, out_of_range_rows, min_value, max_value)`` for integer
    columns holding values outside the signed 32-bit range."""
    parts = []
    for table, cols in S.INT32_COLUMNS.items():
        bad = lambda c: ~F.col(c).between(S.INT32_MIN, S.INT32_MAX)
        counts = _unpivot(store.table(table), cols, {
            "out_of_range_rows": lambda c: F.count_if(bad(c)),
            "min_value": lambda c: F.min(F.when(bad(c), F.col(c))),
            "max_value": lambda c: F.max(F.when(bad(c), F.col(c))),
        })
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", "out_of_range_rows",
                                   "min_value", "max_value"))
    return _union(parts).where(F.col("out_of_range_rows") > 0)


CHECK_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS out_of_range_rows, "
    f"MIN({c}) AS min_value, MAX({c}) AS max_value FROM {t} "
    f"WHERE {c} < {S.INT32_MIN} OR {c} > {S.INT32_MAX} HAVING COUNT(*) > 0"
    for t, cols in S.INT32_COLUMNS.items() for c in cols
)


def line_sums(lines: DataFrame) -> DataFrame:
    """``(transaction_id, line_quantity, line_payment)``: sums over each sale's stored lines."""
    return lines.groupBy("transaction_id").agg(
        F.sum("quantity").alias("line_quantity"), F.sum("total_price").alias("line_payment")
    )


def check_header_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct stored header totals that differ from the sums over their lines.

    Headers meet the per-sale line sums first and only mismatching rows are
    made distinct; that distinct reuses the join's partitioning on the sale id.
    """
    triples = headers.select("transaction_id", "total_quantity", "total_payment")
    return triples.join(line_sums(lines), "transaction_id").where(
        ~F.col("total_quantity").eqNullSafe(F.col("line_quantity"))
        | ~F.col("total_payment").eqNullSafe(F.col("line_payment"))
    ).distinct()


CHECK_HEADER_TOTALS_SQL = """
SELECT h.transaction_id, h.total_quantity, h.total_payment,
       CAST(l.line_quantity AS BIGINT) AS line_quantity, CAST(l.line_payment AS BIGINT) AS line_payment
FROM (SELECT DISTINCT transaction_id, total_quantity, total_payment FROM txn_headers) h
JOIN (SELECT transaction_id, SUM(quantity) AS line_quantity, SUM(total_price) AS line_payment
      FROM txn_details GROUP BY transaction_id) l ON l.transaction_id = h.transaction_id
WHERE h.total_quantity IS DISTINCT FROM l.line_quantity OR h.total_payment IS DISTINCT FROM l.line_payment
"""


def check_line_totals(lines: DataFrame) -> DataFrame:
    """Stored lines whose total is not price times quantity, with the expected total."""
    expected = F.col("price") * F.col("quantity")
    return lines.withColumn("expected_total", expected).where(
        ~F.col("total_price").eqNullSafe(F.col("expected_total"))
    )


CHECK_LINE_TOTALS_SQL = """
SELECT transaction_id, product_id, price, quantity, total_price, price * quantity AS expected_total
FROM txn_details WHERE total_price IS DISTINCT FROM price * quantity
"""


def flag_present(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[col]`` is among ``keys[key]``.

    The values of ``df`` are made distinct and looked up first; only those not found, as a rule
    few, then meet the rows of ``df``. So a large ``df`` need not be shuffled, nor the rows of a
    very common value sorted in one task. The missing values are written out: next to a plain
    table, adaptive execution can split the rows of a common value even where many are missing.
    """
    named = df.select(col).where(F.col(col).isNotNull()).distinct()
    missing = written(named.join(keys.select(F.col(key).alias(col)), col, "left_anti"), "missing-keys")
    flagged = df.join(missing.withColumn("_missing", F.lit(True)), col, "left")
    return flagged.withColumn(flag, F.col(col).isNotNull() & F.col("_missing").isNull()).drop("_missing")


def header_rule_code(id_length: int = S.ID_LENGTH) -> Column:
    """First failing header insert rule, given ``_cust_known`` and ``_emp_known`` flags;
    a null value passes its rule."""
    return (
        F.when(F.char_length("transaction_id") != id_length, F.lit(S.INVALID_TRANSACTION_ID))
        .when(F.col("cust_id").isNotNull() & ~F.col("_cust_known"), F.lit(S.CUSTOMER_NOT_FOUND))
        .when(F.col("employee_id").isNotNull() & ~F.col("_emp_known"), F.lit(S.EMPLOYEE_NOT_FOUND))
        .when(F.col("total_payment") < 0, F.lit(S.NEGATIVE_PAYMENT))
    )


def validate_headers(headers: DataFrame, customers: DataFrame, employees: DataFrame,
                     id_length: int = S.ID_LENGTH) -> DataFrame:
    """Distinct stored headers that break an insert rule, with the first rule broken.

    Rules are applied to every row first; only the (few) failing rows are then
    made distinct, so the whole header table is never shuffled for that.
    """
    flagged = flag_present(headers, "cust_id", customers, "cust_id", "_cust_known")
    flagged = flag_present(flagged, "employee_id", employees, "employee_id", "_emp_known")
    failing = flagged.withColumn("code", header_rule_code(id_length)).where(F.col("code").isNotNull())
    return failing.select(*headers.columns, "code").distinct().select(
        "transaction_id", "cust_id", "employee_id", "total_payment", "code"
    )


VALIDATE_HEADERS_SQL = """
SELECT transaction_id, cust_id, employee_id, total_payment,
  CASE WHEN length(transaction_id) <> 12 THEN 'INVALID_TRANSACTION_ID'
       WHEN cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM customers WHERE cust_id IS NOT NULL)
         THEN 'CUSTOMER_NOT_FOUND'
       WHEN employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
         THEN 'EMPLOYEE_NOT_FOUND'
       WHEN total_payment < 0 THEN 'NEGATIVE_PAYMENT' END AS code
FROM (SELECT DISTINCT * FROM txn_headers) h
WHERE (length(transaction_id) <> 12)
   OR (cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM customers WHERE cust_id IS NOT NULL))
   OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
   OR total_payment < 0
"""


def refresh_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers whose id has lines get totals equal to the sums over those lines; the
    others keep their stored totals. Lines are summed per sale before the join."""
    sums = line_sums(lines)
    return headers.join(sums, "transaction_id", "left").select(
        *[
            F.coalesce(F.col("line_quantity"), F.col("total_quantity")).alias(c) if c == "total_quantity"
            else F.coalesce(F.col("line_payment"), F.col("total_payment")).alias(c) if c == "total_payment"
            else F.col(c)
            for c in headers.columns
        ]
    )


REFRESH_TOTALS_SQL = """
SELECT h.transaction_id, h.cust_id, h.employee_id, h.date,
       CAST(COALESCE(l.q, h.total_quantity) AS BIGINT) AS total_quantity,
       CAST(COALESCE(l.p, h.total_payment) AS BIGINT) AS total_payment, h.payment_method
FROM txn_headers h LEFT JOIN (SELECT transaction_id, SUM(quantity) AS q, SUM(total_price) AS p
                              FROM txn_details GROUP BY transaction_id) l
  ON l.transaction_id = h.transaction_id
"""


@dataclass(frozen=True)
class AppendedLines:
    headers: DataFrame
    lines: DataFrame
    rejects: DataFrame


def append_lines(headers: DataFrame, products: DataFrame, new_lines: DataFrame,
                 existing_lines: DataFrame | None = None) -> AppendedLines:
    """Insert sale lines directly under table constraints only. Each header that
    gains a line gets totals summed over all its lines, ``existing_lines`` plus
    the accepted new ones; other headers keep theirs. Stock does not move:
    only checkout deducts it."""
    cols = [f.name for f in S.TXN_DETAILS.fields]
    flagged = flag_present(new_lines, "transaction_id", headers, "transaction_id", "_h")
    flagged = flag_present(flagged, "product_id", products, "product_id", "_p")
    too_long = F.lit(False)
    for c, n in S.MAX_LENGTHS["txn_details"].items():
        too_long = too_long | F.coalesce(F.char_length(c) > n, F.lit(False))
    out_of_range = F.lit(False)
    for c in S.INT32_COLUMNS["txn_details"]:
        out_of_range = out_of_range | F.coalesce(~F.col(c).between(S.INT32_MIN, S.INT32_MAX), F.lit(False))
    code = (
        F.when(F.greatest(*[F.col(c).isNull() for c in cols]), F.lit(S.NULL_VALUE))
        .when(too_long, F.lit(S.TOO_LONG))
        .when(~F.col("_h") | ~F.col("_p"), F.lit(S.MISSING_PARENT))
        .when(out_of_range, F.lit(S.OUT_OF_RANGE))
    )
    coded = flagged.withColumn("code", code)
    accepted = coded.where(F.col("code").isNull()).select(*cols)
    rejects = coded.where(F.col("code").isNotNull()).select(*cols, "code")
    touched = accepted.select("transaction_id").distinct()
    all_lines = accepted if existing_lines is None else existing_lines.select(*cols).unionByName(accepted)
    refreshed = refresh_totals(headers, all_lines.join(touched, "transaction_id", "left_semi"))
    return AppendedLines(refreshed, accepted, rejects)


APPEND_LINES_SQL = """
WITH ok AS (
  SELECT d.* FROM txn_details d
  WHERE d.transaction_id IS NOT NULL AND d.product_id IS NOT NULL AND d.price IS NOT NULL
    AND d.quantity IS NOT NULL AND d.total_price IS NOT NULL
    AND length(d.transaction_id) <= 12 AND length(d.product_id) <= 12
    AND d.transaction_id IN (SELECT transaction_id FROM txn_headers)
    AND d.product_id IN (SELECT product_id FROM products)
    AND d.price BETWEEN -2147483648 AND 2147483647
    AND d.quantity BETWEEN -2147483648 AND 2147483647
    AND d.total_price BETWEEN -2147483648 AND 2147483647)
SELECT h.transaction_id, h.cust_id, h.employee_id, h.date,
       CAST(COALESCE(l.q, h.total_quantity) AS BIGINT) AS total_quantity,
       CAST(COALESCE(l.p, h.total_payment) AS BIGINT) AS total_payment, h.payment_method
FROM txn_headers h LEFT JOIN (SELECT transaction_id, SUM(quantity) AS q, SUM(total_price) AS p
                              FROM ok GROUP BY transaction_id) l
  ON l.transaction_id = h.transaction_id
"""


def row_rules(store: Store, table: str) -> list[tuple[str, Column]]:
    """Per-row constraint tests of one table, as (rule label, violated?)."""
    rules: list[tuple[str, Column]] = []
    for c in S.REQUIRED.get(table, []):
        rules.append((f"{S.NULL_VALUE}:{c}", F.col(c).isNull()))
    for c, n in S.MAX_LENGTHS.get(table, {}).items():
        rules.append((f"{S.TOO_LONG}:{c}", F.coalesce(F.char_length(c) > n, F.lit(False))))
    if table == "customers":
        rules.append((f"{S.NOT_IN_DOMAIN}:gender",
                      F.coalesce(~F.col("gender").isin(*S.GENDERS), F.lit(False))))
    for c in S.INT32_COLUMNS.get(table, []):
        rules.append((f"{S.OUT_OF_RANGE}:{c}", F.coalesce(~F.col(c).between(S.INT32_MIN, S.INT32_MAX), F.lit(False))))
    return rules


@dataclass(frozen=True)
class Quarantine:
    stored: Store
    kept: dict[str, DataFrame]
    quarantined: dict[str, DataFrame]

    @property
    def summary(self) -> DataFrame:
        """Per table the rows read, dropped as repeats, kept and set aside. It counts ``kept`` and
        ``quarantined``: who writes them puts the written tables here first, so no rule runs again."""
        counts = [
            rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), F.lit(name).alias("name"), "n")
            for name, tables in (("rows_read", dict(self.stored.items())), ("kept_rows", self.kept),
                                 ("quarantined_rows", self.quarantined))
            for table, rows in tables.items()
        ]
        per_table = _union(counts).groupBy("table_name").pivot(
            "name", ["rows_read", "kept_rows", "quarantined_rows"]).agg(F.sum("n"))
        return per_table.select(
            "table_name", "rows_read",
            (F.col("rows_read") - F.col("kept_rows") - F.col("quarantined_rows")).alias("repeats_dropped"),
            "kept_rows", "quarantined_rows",
        )


def _distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df``, with ``_dup``: another of them holds the same non-null ``key``.

    Only rows whose key occurs more than once, as a rule few, are compared and written out. All
    others are distinct already and stay where they are; of them only the keys are shuffled.
    """
    often = df.groupBy(F.col(key).alias("_often")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_often")
    often = written(often, "repeated-keys")
    same = df[key].eqNullSafe(often["_often"])
    rows = df.join(often, same, "left_semi").distinct()
    shared = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    compared = rows.join(shared, key, "left").withColumn("_dup", F.col("_n").isNotNull()).drop("_n")
    return df.join(often, same, "left_anti").withColumn("_dup", F.lit(False)).unionByName(
        written(compared, "repeated-rows"))


def quarantine_invalid_rows(store: Store) -> Quarantine:
    """Split each table into rows meeting every constraint and rows set aside with the
    list of rules they fail. Exact repeats collapse first, except in sale lines."""
    kept, quarantined = {}, {}
    for table, df in store.items():
        base, checks = df, row_rules(store, table)
        if table in S.PRIMARY_KEYS:
            key = S.PRIMARY_KEYS[table]
            base = _distinct_rows(df, key)
            checks.append((f"{S.DUPLICATE_KEY}:{key}", F.col("_dup")))
        for child, col, parent, pcol in S.FOREIGN_KEYS:
            if child != table:
                continue
            flag = f"_fk_{col}"
            base = flag_present(base, col, store.table(parent), pcol, flag)
            checks.append((f"{S.MISSING_PARENT}:{col}", F.col(col).isNotNull() & ~F.col(flag)))
        fails = F.lit(False)
        for _, test in checks:
            fails = fails | test
        failed = F.array_compact(F.array(*[F.when(test, F.lit(label)) for label, test in checks]))
        kept[table] = base.where(~fails).select(*df.columns)
        quarantined[table] = base.where(fails).select(*df.columns, failed.alias("failed_rules"))
    return Quarantine(store, kept, quarantined)


def column_rule_counts(store: Store) -> DataFrame:
    """``(table_name, rule, column_name, violations)`` for every per-value rule (required,
    length, gender domain, 32-bit range), from a single aggregation per table."""
    parts = []
    for table, df in store.items():
        tests: list[tuple[str, str, Column]] = []
        for c in S.REQUIRED.get(table, []):
            tests.append((S.NULL_VALUE, c, F.col(c).isNull()))
        for c, n in S.MAX_LENGTHS.get(table, {}).items():
            tests.append((S.TOO_LONG, c, F.char_length(c) > n))
        if table == "customers":
            tests.append((S.NOT_IN_DOMAIN, "gender", F.col("gender").isNotNull() & ~F.col("gender").isin(*S.GENDERS)))
        for c in S.INT32_COLUMNS.get(table, []):
            tests.append((S.OUT_OF_RANGE, c, ~F.col(c).between(S.INT32_MIN, S.INT32_MAX)))
        counts = df.agg(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                     F.count_if(test).alias("violations")).alias(f"_{i}")
            for i, (rule, col, test) in enumerate(tests)
        ])
        parts.append(
            counts.select(F.explode(F.array(*[F.col(f"_{i}") for i in range(len(tests))])).alias("_r"))
            .select(F.lit(table).alias("table_name"), "_r.rule", "_r.column_name", "_r.violations")
        )
    return _union(parts)


def integrity_audit(store: Store) -> DataFrame:
    """Violations per table, rule and column over every constraint and the
    header-total invariant. Per-value rules share one scan per table; keys,
    references and totals are one aggregation each."""
    keys = S.PRIMARY_KEYS
    parts = [
        column_rule_counts(store),
        check_primary_keys(store).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")).select(
            "table_name", F.lit(S.DUPLICATE_KEY).alias("rule"),
            F.element_at(F.create_map(*[x for t, k in keys.items() for x in (F.lit(t), F.lit(k))]),
                         F.col("table_name")).alias("column_name"),
            "violations"),
        check_foreign_keys(store).groupBy("child_table", "column_name").agg(
            F.sum("child_rows").alias("violations")).select(
            F.col("child_table").alias("table_name"), F.lit(S.MISSING_PARENT).alias("rule"), "column_name",
            "violations"),
    ]
    totals = check_header_totals(store.txn_headers, store.txn_details)
    mismatch = totals.select(
        F.explode(F.array(
            F.when(F.col("total_payment") != F.col("line_payment"), F.lit("total_payment")),
            F.when(F.col("total_quantity") != F.col("line_quantity"), F.lit("total_quantity")),
        )).alias("column_name")
    ).where(F.col("column_name").isNotNull()).groupBy("column_name").agg(F.count(F.lit(1)).alias("violations"))
    parts.append(mismatch.select(F.lit("txn_headers").alias("table_name"), F.lit(S.TOTALS_MISMATCH).alias("rule"),
                                 "column_name", "violations"))
    return _union([p.select("table_name", "rule", "column_name", F.col("violations").cast("long")) for p in parts]) \
        .where(F.col("violations") > 0)
