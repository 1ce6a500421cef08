"""Checkout: apply a log of checkout requests in ``seq`` order.

Each request is a whole basket. It is accepted only if every item is valid,
every product exists and has enough stock left by earlier accepted baskets,
the basket is not empty, the sale id is well formed and unused, the customer
and employee exist and a payment method is given. An accepted basket writes
one sale header, one priced line per item (repeats and zero quantities kept)
and reduces stock; a rejected one changes nothing and gets one reason code.

Reason precedence: the earliest failing item decides, where an item fails
with ``INVALID_QUANTITY``, then ``PRODUCT_NOT_FOUND``, then
``INSUFFICIENT_STOCK``; after the items come ``EMPTY_BASKET``,
``INVALID_TRANSACTION_ID``, ``CUSTOMER_NOT_FOUND``, ``EMPLOYEE_NOT_FOUND``,
``NULL_VALUE`` (no sale id or payment method) and ``DUPLICATE_KEY``.

Stock is checked against the basket's summed quantity of a product
(``stock_check="basket"``), or against each item's own quantity with the
stock as it stood before the basket (``stock_check="per_line"``), in which
case stock may go negative.

The order-dependent part is decided by :func:`tillflow.operators.admission.admit`;
everything else is a set of joins and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.ordering import (
    RANGE_ROWS, distinct_by_seq, exclusive_running_sums, range_width,
)
from tillflow.operators.admission import SLICE_CLAIMS, admit
from tillflow.operators.baskets import basket_items, price_items, timestamp_literal
from tillflow.operators.intake import flag_known
from tillflow.session import written

#: No stock is larger; a claim of this many units is refused like any larger one.
BEYOND_ANY_STOCK = 2**62

OUTCOME_COLUMNS = ["seq", "transaction_id", "status", "code", "total_quantity", "total_payment"]
HEADER_COLUMNS = [f.name for f in S.TXN_HEADERS.fields]
LINE_COLUMNS = ["transaction_id", "pos", "product_id", "price", "quantity", "total_price"]


class CheckoutRejected(RuntimeError):
    """A strict checkout met a rejected request; nothing was written.

    Carries SQL state 45000, the lowest rejected ``seq`` and its code.
    """

    sqlstate = "45000"

    def __init__(self, seq: int, code: str, message: str | None = None):
        self.seq = seq
        self.code = code
        super().__init__(f"[SQLSTATE {self.sqlstate}] request {seq} rejected: {code}"
                         + (f" ({message})" if message else ""))

    def getSqlState(self) -> str:
        return self.sqlstate


@dataclass(frozen=True)
class CheckoutResult:
    outcomes: DataFrame
    headers: DataFrame
    lines: DataFrame
    stocked: DataFrame
    rejects: DataFrame
    items: DataFrame
    shortages: DataFrame

    @property
    def products(self) -> DataFrame:
        """The products with what is left of their stock (``stocked``) after ``lines``."""
        return deduct_stock(self.stocked, self.lines)

    def with_lines(self, lines: DataFrame | None = None) -> CheckoutResult:
        """This result with its lines as they were written, by the caller or else here. Lines are
        a join of all items; who needs both them and ``products`` then runs it once."""
        return replace(self, lines=written(self.lines, "sale-lines") if lines is None else lines)

    @property
    def stock(self) -> DataFrame:
        return self.products.select("product_id", "stock")


def checkout(
    requests: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    used_ids: DataFrame,
    *,
    now: datetime,
    stock_check: str = "basket",
    id_length: int = S.ID_LENGTH,
    range_rows: int = RANGE_ROWS,
    slice_claims: int = SLICE_CLAIMS,
    restocks: DataFrame | None = None,
) -> CheckoutResult:
    """Apply ``requests`` (checkout log rows) to the store.

    ``used_ids`` holds the ``transaction_id`` values already taken, usually the
    stored sale headers. ``now`` stamps accepted requests that carry no date.
    ``range_rows`` is how many requests for one product a task takes at a time, and
    ``slice_claims`` how many claims it decides; they never change a result.

    When requests interleave with other logs, ``products`` and ``customers``
    may carry ``available_from`` (the ``seq`` that created the row; null for
    stored rows), and ``restocks`` (``product_id, seq, add_stock``) raise the
    stock that requests after them see.
    """
    if stock_check not in ("basket", "per_line"):
        raise ValueError("stock_check must be 'basket' or 'per_line'")
    reqs = distinct_by_seq(requests)

    # What several steps read is written as Parquet: it is compressed, and each step reads only its columns.
    items = written(price_items(basket_items(reqs), products), "priced-items")
    valid = items.where(F.col("quantity").isNotNull() & F.col("price").isNotNull())

    # Only a product that all baskets together ask for more than its stock can refuse one.
    # Sums per product are small, so the items of all others never leave their task.
    units = F.col("quantity").cast("decimal(38,0)")
    scarce = valid.groupBy("product_id").agg(F.sum(units).alias("_asked"), F.min("stock").alias("_least")).where(
        F.col("_asked") > F.col("_least")).select("product_id")
    # Per request and scarce product: the units used and the units that must be available.
    contested = valid.join(written(scarce, "scarce-products"), "product_id", "left_semi").groupBy("seq", "product_id").agg(
        F.sum(units).alias("use"), (F.sum(units) if stock_check == "basket" else F.max(units)).alias("need"),
        F.first("stock").alias("stock"),
        (F.min("pos") if stock_check == "basket" else F.collect_list(F.struct("pos", "quantity"))).alias("at"),
    )
    contested = written(contested, "contested-stock")
    if restocks is not None:
        contested = written(_with_restocked_stock(contested, restocks, range_rows), "restocked-stock")

    summary = items.groupBy("seq").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.min(F.when(F.col("quantity").isNull() | F.col("price").isNull(),
                     F.struct("pos", F.col("quantity").isNotNull().alias("counted"), "product_id"))).alias("_bad"),
        F.coalesce(F.try_sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.try_sum("line_total"), F.lit(0)).cast("long").alias("total_payment"),
    )
    checked = reqs.drop("product_ids", "quantities", "received_at").join(summary, "seq", "left").fillna(0, ["item_count", "total_quantity", "total_payment"])
    checked = flag_known(checked, "cust_id", customers, "cust_id", False, "_cust_ok", named_by=requests)
    if "available_from" in customers.columns:
        # Stored customers were there before any request. Only the others, as a rule few, are
        # looked up by time, so that requests of a very common customer need not meet in one task.
        stored = F.lit(-(2**63))
        since = customers.groupBy("cust_id").agg(
            F.min(F.coalesce(F.col("available_from"), stored)).alias("_cust_since")).where(F.col("_cust_since") > stored)
        checked = checked.join(written(since, "new-customers"), "cust_id", "left").withColumn(
            "_cust_ok", F.col("_cust_ok") & F.coalesce(F.col("_cust_since") < F.col("seq"), F.lit(True))
        ).drop("_cust_since")
    checked = flag_known(checked, "employee_id", employees, "employee_id", False, "_emp_ok", named_by=requests)
    checked = flag_known(checked, "transaction_id", used_ids, "transaction_id", False, "_id_used", named_by=requests)
    id_ok = F.coalesce(F.char_length("transaction_id") == id_length, F.lit(True))
    complete = F.col("transaction_id").isNotNull() & F.col("payment_method").isNotNull()
    checked = written(
        checked.withColumn("_id_ok", id_ok).withColumn("_complete", complete).withColumn(
            "_static_ok",
            F.col("_bad").isNull() & (F.col("item_count") > 0) & (F.col("total_quantity") > 0)
            & F.col("_id_ok") & F.col("_cust_ok") & F.col("_emp_ok") & F.col("_complete") & ~F.col("_id_used"),
        ),
        "checked-requests",
    )

    candidates = checked.where("_static_ok").select("seq", "transaction_id")
    stock_claims = contested.join(candidates.select("seq"), "seq", "left_semi").select(
        "seq", F.lit("stock").alias("kind"), F.col("product_id").alias("key"),
        F.col("stock").alias("capacity"),
        *[F.least(F.col(c), F.lit(BEYOND_ANY_STOCK)).cast("long").alias(c) for c in ("need", "use")],
    )
    id_claims = candidates.select(
        "seq", F.lit("txn").alias("kind"), F.col("transaction_id").alias("key"),
        F.lit(1).cast("long").alias("capacity"), F.lit(1).cast("long").alias("need"),
        F.lit(1).cast("long").alias("use"),
    )
    decisions = admit(candidates, stock_claims.unionByName(id_claims), slice_claims=slice_claims)
    # Few requests are refused as a rule, so joins with them can leave the larger side where it is.
    refused = written(decisions.where(~F.col("accepted")).select("seq"), "refused-requests")
    verdicts = written(_reason_codes(checked, contested, refused, stock_check,
                                     range_width(contested, "seq", range_rows)), "verdicts")

    outcomes = verdicts.select(
        "seq", "transaction_id",
        F.when(F.col("code").isNull(), F.lit(S.ACCEPTED)).otherwise(F.lit(S.REJECTED)).alias("status"),
        "code",
        F.when(F.col("code").isNull(), F.col("total_quantity")).alias("total_quantity"),
        F.when(F.col("code").isNull(), F.col("total_payment")).alias("total_payment"),
    )
    ok = verdicts.where(F.col("code").isNull())
    headers = ok.select(
        "transaction_id", "cust_id", "employee_id",
        F.coalesce(F.col("date"), timestamp_literal(now)).alias("date"),
        "total_quantity", "total_payment", "payment_method",
    )
    lines = items.join(ok.select("seq", "transaction_id"), "seq").select(
        "transaction_id", "pos", "product_id", "price", "quantity",
        (F.col("price") * F.col("quantity")).alias("total_price"),
    )
    stocked = products.drop("available_from") if "available_from" in products.columns else products
    if restocks is not None:
        added = restocks.groupBy("product_id").agg(F.sum("add_stock").alias("_added"))
        stocked = stocked.join(added, "product_id", "left").select(
            *[c if c != "stock" else (F.col("stock") + F.coalesce(F.col("_added"), F.lit(0))).alias("stock")
              for c in stocked.columns]
        )
    rejects = verdicts.where(F.col("code").isNotNull()).select("seq", "code", "message")
    shortages = verdicts.where(F.col("code") == S.INSUFFICIENT_STOCK).select(
        "seq", "_short.product_id", "_short.asked", "_short.available")
    return CheckoutResult(outcomes, headers, lines, stocked, rejects, items, shortages)


def _with_restocked_stock(per_product: DataFrame, restocks: DataFrame, range_rows: int) -> DataFrame:
    """Replace each claim's ``stock`` with the stock plus restocks that came before it."""
    events = per_product.withColumn("_add", F.lit(0).cast("long")).withColumn("_claim", F.lit(True)).unionByName(
        restocks.select("seq", "product_id", F.col("add_stock").alias("_add"), F.lit(False).alias("_claim")),
        allowMissingColumns=True)
    width = range_width(events, "seq", range_rows)
    summed = exclusive_running_sums(events, ["product_id"], "seq", {"_restocked": F.col("_add")}, width)
    return summed.where("_claim").select(
        "seq", "product_id", "use", "need", (F.col("stock") + F.col("_restocked")).alias("stock"), "at"
    )


def _reason_codes(
    checked: DataFrame, contested: DataFrame, refused: DataFrame, stock_check: str, width: int
) -> DataFrame:
    """Every request with its totals, ``code`` (null when accepted), ``message`` and, as
    ``_short``, its first product with too little stock, with the units asked and available."""
    # Stock left for each rejected request's products: stored stock less the
    # units of earlier accepted baskets, as one running sum per product.
    turned_away = checked.where(~F.col("_static_ok")).select("seq").unionByName(refused)
    moves = contested.join(turned_away.withColumn("accepted", F.lit(False)), "seq", "left").fillna(True, ["accepted"])
    # Where an item stands only matters in a basket that was turned away.
    moves = moves.select("seq", "product_id", "use", "stock", "accepted", F.when(~F.col("accepted"), F.col("at")).alias("at"))
    sold = F.when(F.col("accepted"), F.col("use")).otherwise(F.lit(0).cast("decimal(38,0)"))
    left = (
        exclusive_running_sums(moves, ["product_id"], "seq", {"_before": sold}, width)
        .where(~F.col("accepted"))
        .withColumn("available", (F.col("stock") - F.col("_before")).cast("long"))
    )
    if stock_check == "basket":
        short_at = F.when(F.col("use") > F.col("available"), F.col("at"))
    else:
        short_at = F.array_min(F.transform(
            F.filter("at", lambda item: item.quantity > F.col("available")), lambda item: item.pos))
    shortages = (
        left.select("seq", short_at.alias("pos"), "product_id", F.col("use").alias("asked"), "available")
        .where("pos is not null")
        .groupBy("seq").agg(F.min(F.struct("pos", "product_id", "asked", "available")).alias("_short"))
    )

    coded = checked.join(refused.withColumn("_refused", F.lit(True)), "seq", "left").join(shortages, "seq", "left").withColumn(
        "accepted", F.col("_static_ok") & F.col("_refused").isNull())
    bad_first = F.col("_bad").isNotNull() & (F.col("_short").isNull() | (F.col("_bad.pos") < F.col("_short.pos")))
    # What passes every other rule was refused for its id, taken by a stored or an earlier accepted sale.
    reasons = [
        (F.col("accepted"), None, F.lit(None)),
        (bad_first & ~F.col("_bad.counted"), S.INVALID_QUANTITY,
         F.format_string("Item %d (%s) has no usable quantity", "_bad.pos", "_bad.product_id")),
        (bad_first, S.PRODUCT_NOT_FOUND, F.format_string("No product is registered as %s", "_bad.product_id")),
        (F.col("_short").isNotNull(), S.INSUFFICIENT_STOCK,
         F.format_string("Not enough of %s left: %d in stock", "_short.product_id", "_short.available")),
        ((F.col("item_count") == 0) | (F.col("total_quantity") == 0), S.EMPTY_BASKET,
         F.lit("The basket holds nothing to sell.")),
        (~F.col("_id_ok"), S.INVALID_TRANSACTION_ID,
         F.format_string("%s is not a 12-character sale id", "transaction_id")),
        (~F.col("_cust_ok"), S.CUSTOMER_NOT_FOUND, F.format_string("No customer is registered as %s", "cust_id")),
        (~F.col("_emp_ok"), S.EMPLOYEE_NOT_FOUND, F.format_string("No employee is registered as %s", "employee_id")),
        (~F.col("_complete"), S.NULL_VALUE, F.lit("A sale needs an id and a payment method.")),
        (F.lit(True), S.DUPLICATE_KEY, F.format_string("Transaction ID already exists: %s", "transaction_id")),
    ]
    code, message = F, F
    for condition, reason, text in reasons:
        code, message = code.when(condition, F.lit(reason)), message.when(condition, text)
    return coded.select(
        "seq", "transaction_id", "cust_id", "employee_id", "payment_method", "date",
        "item_count", "total_quantity", "total_payment", code.alias("code"), message.alias("message"), "_short",
    )


def deduct_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with ``stock`` reduced by the summed ``quantity`` of their lines.

    Lines are summed per product before the join (map-side partial sums keep a
    hot product cheap); lines naming unknown products are ignored.
    """
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    cols = [c if c != "stock" else (F.col("stock") - F.coalesce(F.col("_sold"), F.lit(0))).alias("stock")
            for c in products.columns]
    return products.join(sold, "product_id", "left").select(*cols)


DEDUCT_STOCK_SQL = """
SELECT p.product_id, p.stock - CAST(COALESCE(s.q, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN (SELECT product_id, SUM(quantity) AS q FROM txn_details GROUP BY product_id) s
  ON s.product_id = p.product_id
"""


def checkout_strict(
    requests: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    used_ids: DataFrame,
    *,
    now: datetime,
    **options,
) -> CheckoutResult:
    """Like :func:`checkout`, but raise :class:`CheckoutRejected` for the lowest rejected
    ``seq`` when any request is rejected. The caller writes only on success."""
    result = checkout(requests, products, customers, employees, used_ids, now=now, **options)
    first = result.rejects.orderBy("seq").limit(1).collect()
    if first:
        row = first[0]
        raise CheckoutRejected(row["seq"], row["code"], row["message"])
    return result
