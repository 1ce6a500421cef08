"""Validated intake of products, restocks and customers, and direct appends.

Each intake job takes a request log and the stored table and returns
per-request outcomes, the new table and the rejects with reasons. Requests
apply in ``seq`` order: a request sees the stored rows plus every earlier
*accepted* request, and a rejected request reserves nothing. Uniqueness of
ids, names and phones among requests is decided by
:func:`tillflow.operators.admission.admit` with one capacity-1 resource per
value; every other rule looks at the request alone.

Names compare ignoring case and accents but not blanks; ids and phones
compare exactly; a null never equals anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.ordering import cut_lineage, distinct_by_seq
from tillflow.functions.text import folded, with_fold_key
from tillflow.operators.admission import admit
from tillflow.session import written


@dataclass(frozen=True)
class IntakeResult:
    outcomes: DataFrame
    table: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class Unique:
    """A request column that must not repeat a known value."""

    column: str
    code: str
    fold: bool = False


def _key(df: DataFrame, col: str, fold: bool) -> Column:
    return folded(df[col]) if fold else df[col]


def flag_known(df: DataFrame, col: str, known: DataFrame, known_col: str, fold: bool, flag: str,
               named_by: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: ``df[col]`` equals some non-null ``known[known_col]``.

    The known values (a stored table that grows with sales) are first cut down
    to the values ``df`` names, with a semi join whose small side adaptive
    execution can broadcast, so the large column is scanned but never
    shuffled whole. What is left is written out first: next to a plain table,
    adaptive execution can split the rows of a very common (or null) value.
    ``named_by`` holds at least the values of ``df[col]``, for a ``df`` that costs much to compute.
    """
    source = df if named_by is None else named_by
    named = source.select(_key(source, col, fold).alias("_named")).where(F.col("_named").isNotNull()).distinct()
    candidates = known.select((folded(known_col) if fold else F.col(known_col)).alias("_known_value"))
    found = candidates.join(named, candidates["_known_value"] == named["_named"], "left_semi").distinct()
    values = written(found, "known-values").withColumn(flag, F.lit(True))
    joined = df.join(values, _key(df, col, fold) == values["_known_value"], "left").drop("_known_value")
    return joined.fillna(False, [flag])


def _flag_taken_earlier(df: DataFrame, winners: DataFrame, col: str, fold: bool, flag: str) -> DataFrame:
    """Add ``flag``: an accepted request with the same value came earlier."""
    taken = winners.select(
        (folded(col) if fold else F.col(col)).alias("_taken"), F.col("seq").alias("_taker")
    ).where(F.col("_taken").isNotNull())
    joined = df.join(taken, _key(df, col, fold) == taken["_taken"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_taker") < F.col("seq"), F.lit(False))).drop(
        "_taken", "_taker"
    )


def _ordered_unique_intake(
    reqs: DataFrame,
    stored: DataFrame,
    uniques: list[Unique],
    other_code: Column,
) -> DataFrame:
    """Decide every request of ``reqs`` (unique ``seq``) and return it with ``code``.

    The uniqueness rules come first, in the given order, then ``other_code``
    (null when the request passes every other rule).
    """
    checked = reqs
    for u in uniques:
        checked = flag_known(checked, u.column, stored, u.column, u.fold, f"_stored_{u.column}")
    static_ok = other_code.isNull()
    for u in uniques:
        static_ok = static_ok & ~F.col(f"_stored_{u.column}")
    checked = cut_lineage(checked.withColumn("_other", other_code).withColumn("_static_ok", static_ok))

    candidates = checked.where("_static_ok")
    claims = None
    for u in uniques:
        keyed = with_fold_key(candidates, u.column, "_claim_key") if u.fold else candidates.withColumn(
            "_claim_key", F.col(u.column)
        )
        part = keyed.where(F.col("_claim_key").isNotNull()).select(
            "seq", F.lit(u.column).alias("kind"), F.col("_claim_key").alias("key"),
            *[F.lit(1).cast("long").alias(c) for c in ("capacity", "need", "use")],
        )
        claims = part if claims is None else claims.unionByName(part)
    decisions = admit(candidates.select("seq"), claims)
    winners = cut_lineage(checked.join(decisions.where("accepted").select("seq"), "seq", "left_semi"))

    coded = checked.join(winners.select("seq").withColumn("_won", F.lit(True)), "seq", "left").fillna(
        False, ["_won"]
    )
    chain = F.when(F.col("_won"), F.lit(None))
    for u in uniques:
        coded = _flag_taken_earlier(coded, winners, u.column, u.fold, f"_earlier_{u.column}")
        chain = chain.when(F.col(f"_stored_{u.column}") | F.col(f"_earlier_{u.column}"), F.lit(u.code))
    chain = chain.otherwise(F.col("_other"))
    return coded.withColumn("code", chain)


def _too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for col, n in limits.items():
        cond = cond | F.coalesce(F.char_length(col) > n, F.lit(False))
    return cond


def _status(code: Column) -> Column:
    return F.when(code.isNull(), F.lit(S.ACCEPTED)).otherwise(F.lit(S.REJECTED))


_MESSAGES = {
    S.DUPLICATE_PRODUCT_ID: "A product with this ID already exists.",
    S.DUPLICATE_PRODUCT_NAME: "A product with this name already exists.",
    S.INVALID_STOCK: "Product stock must be positive.",
    S.INVALID_PRICE: "Product price must be positive.",
    S.DUPLICATE_CUSTOMER_ID: "This customer ID is already in use.",
    S.DUPLICATE_CUSTOMER_NAME: "This customer name is already in use.",
    S.DUPLICATE_PHONE: "This phone number is already in use.",
    S.INVALID_GENDER: "Gender must be Men or Women.",
    S.PRODUCT_NOT_FOUND: "No product with this ID was found.",
    S.INVALID_RESTOCK: "The stock to add must be positive.",
    S.NULL_VALUE: "A required value is missing.",
    S.TOO_LONG: "A value is longer than its column allows.",
    S.DUPLICATE_KEY: "A row with this key already exists.",
    S.OUT_OF_RANGE: "A number does not fit a 32-bit integer.",
}


def reason_message(code: Column) -> Column:
    """English text for an intake reason code."""
    expr = F.lit(None).cast("string")
    for c, text in _MESSAGES.items():
        expr = F.when(code == c, F.lit(text)).otherwise(expr)
    return expr


def add_products(requests: DataFrame, products: DataFrame) -> IntakeResult:
    """Register new products: id and name must be new, stock and price positive,
    no field null and no value over its length."""
    reqs = distinct_by_seq(requests)
    lim = S.MAX_LENGTHS["products"]
    fields = ["product_id", "name", "category", "price", "stock"]
    other = (
        F.when(F.col("stock") <= 0, F.lit(S.INVALID_STOCK))
        .when(F.col("price") <= 0, F.lit(S.INVALID_PRICE))
        .when(F.greatest(*[F.col(c).isNull() for c in fields]), F.lit(S.NULL_VALUE))
        .when(_too_long(lim), F.lit(S.TOO_LONG))
    )
    coded = cut_lineage(_ordered_unique_intake(
        reqs, products,
        [Unique("product_id", S.DUPLICATE_PRODUCT_ID), Unique("name", S.DUPLICATE_PRODUCT_NAME, fold=True)],
        other,
    ))
    outcomes = coded.select("seq", "product_id", _status(F.col("code")).alias("status"), "code")
    table = products.unionByName(coded.where(F.col("code").isNull()).select(*fields))
    rejects = coded.where(F.col("code").isNotNull()).select(
        "seq", "product_id", "code", reason_message(F.col("code")).alias("message")
    )
    return IntakeResult(outcomes, table, rejects)


def canonical_gender(col: str = "gender") -> Column:
    """``Men`` or ``Women`` when the value matches one ignoring case and accents, else null."""
    g = folded(col)
    return F.when(g == F.lit("Men"), F.lit("Men")).when(g == F.lit("Women"), F.lit("Women"))


def add_customers(requests: DataFrame, customers: DataFrame) -> IntakeResult:
    """Register new customers: id, name and phone must be new, gender Men or Women
    (stored in that spelling), id and gender present, lengths within limits."""
    reqs = distinct_by_seq(requests)
    lim = S.MAX_LENGTHS["customers"]
    other = (
        F.when(F.col("gender").isNotNull() & canonical_gender().isNull(), F.lit(S.INVALID_GENDER))
        .when(F.col("cust_id").isNull() | F.col("gender").isNull(), F.lit(S.NULL_VALUE))
        .when(_too_long(lim), F.lit(S.TOO_LONG))
    )
    coded = cut_lineage(_ordered_unique_intake(
        reqs, customers,
        [Unique("cust_id", S.DUPLICATE_CUSTOMER_ID), Unique("name", S.DUPLICATE_CUSTOMER_NAME, fold=True),
         Unique("phone", S.DUPLICATE_PHONE)],
        other,
    ))
    stored_gender = F.when(F.col("code").isNull(), canonical_gender())
    outcomes = coded.select("seq", "cust_id", _status(F.col("code")).alias("status"), "code",
                            stored_gender.alias("gender"))
    table = customers.unionByName(
        coded.where(F.col("code").isNull()).select(
            "cust_id", "name", "phone", canonical_gender().alias("gender"), "address"
        )
    )
    rejects = coded.where(F.col("code").isNotNull()).select(
        "seq", "cust_id", "code", reason_message(F.col("code")).alias("message")
    )
    return IntakeResult(outcomes, table, rejects)


def restock(requests: DataFrame, products: DataFrame) -> IntakeResult:
    """Add accepted restock amounts to stock; repeats of a product add up.

    No rule depends on order, so this is a join and an aggregate: amounts are
    summed per product map-side before meeting the product table.
    """
    reqs = distinct_by_seq(requests)
    checked = flag_known(reqs, "product_id", products, "product_id", False, "_known")
    code = (
        F.when(~F.col("_known"), F.lit(S.PRODUCT_NOT_FOUND))
        .when(F.col("add_stock") <= 0, F.lit(S.INVALID_RESTOCK))
        .when(F.col("add_stock").isNull(), F.lit(S.NULL_VALUE))
    )
    coded = checked.withColumn("code", code)
    outcomes = coded.select("seq", "product_id", _status(F.col("code")).alias("status"), "code")
    added = coded.where(F.col("code").isNull()).groupBy("product_id").agg(F.sum("add_stock").alias("_added"))
    table = products.join(added, "product_id", "left").select(
        *[c if c != "stock" else (F.col("stock") + F.coalesce(F.col("_added"), F.lit(0))).alias("stock")
          for c in products.columns]
    )
    rejects = coded.where(F.col("code").isNotNull()).select(
        "seq", "product_id", "code", reason_message(F.col("code")).alias("message")
    )
    return IntakeResult(outcomes, table, rejects)


def out_of_int32(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(~F.col(c).between(S.INT32_MIN, S.INT32_MAX), F.lit(False))
    return cond


def append_products(requests: DataFrame, products: DataFrame) -> IntakeResult:
    """Insert product rows under table constraints only, as seed inserts do: no field
    null, lengths within limits, a new id, numbers within 32 bits. Repeated
    names and non-positive amounts are accepted."""
    from tillflow.operators.append import append

    result = append("products", products, requests)
    outcomes = result.outcomes.select("seq", F.col("key").alias("product_id"), "status", "code")
    ids = distinct_by_seq(requests).select("seq", "product_id")
    rejects = result.rejects.join(ids, "seq").select("seq", "product_id", "code", "message")
    return IntakeResult(outcomes, result.table, rejects)


def existing_keys(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Flag new-customer requests whose id, name (folded) or phone is already stored."""
    reqs = distinct_by_seq(requests)
    flagged = flag_known(reqs, "cust_id", customers, "cust_id", False, "id_exists")
    flagged = flag_known(flagged, "name", customers, "name", True, "name_exists")
    flagged = flag_known(flagged, "phone", customers, "phone", False, "phone_exists")
    return flagged.select("seq", "id_exists", "name_exists", "phone_exists")


def missing_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Restock requests whose product id is null or not in the product table."""
    reqs = distinct_by_seq(requests)
    return reqs.join(products.select("product_id"), "product_id", "left_anti").select("seq", "product_id")


MISSING_KEYS_SQL = """
SELECT DISTINCT seq, product_id FROM restock_requests r
WHERE r.product_id IS NULL OR r.product_id NOT IN (SELECT product_id FROM products)
"""

RESTOCK_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM restock_requests ORDER BY seq),
ok AS (SELECT product_id, SUM(add_stock) AS added FROM r
       WHERE product_id IN (SELECT product_id FROM products) AND add_stock > 0 GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.price, p.stock + CAST(COALESCE(ok.added, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN ok ON ok.product_id = p.product_id
"""

EXISTING_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM customer_requests ORDER BY seq)
SELECT r.seq,
       COALESCE(r.cust_id IN (SELECT cust_id FROM customers WHERE cust_id IS NOT NULL), false) AS id_exists,
       COALESCE(lower(strip_accents(r.name)) IN (SELECT lower(strip_accents(name)) FROM customers WHERE name IS NOT NULL), false) AS name_exists,
       COALESCE(r.phone IN (SELECT phone FROM customers WHERE phone IS NOT NULL), false) AS phone_exists
FROM r
"""
