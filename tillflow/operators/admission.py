"""Ordered admission: decide, as if one at a time in ``seq`` order, which
requests succeed when they compete for limited resources.

A request is accepted when every one of its claims fits what earlier
*accepted* requests left of the resource, and a rejected request consumes
nothing. Stock of a product is a resource whose capacity is its stock; a
unique id, name or phone is a resource of capacity 1. Because one basket
spans several products, a single running sum per product is not enough: a
rejected basket must not count against later ones.

Each claim is ``(seq, kind, key, capacity, need, use)``: the request needs
``need`` units available and, if accepted, uses ``use`` of them
(``need <= use``). ``capacity`` may differ per claim, e.g. when stock was
raised by restocks between requests.

Resources whose total use fits their smallest capacity can never refuse
anyone; their claims are dropped up front. The rest is cut into slices of
consecutive requests, of about equal numbers of claims. All slices are walked at
once, in rounds, each in order of ``seq`` and over all resources together.
At every claim a walk knows the most that can be left of the resource (``best``:
only what is accepted for certain is gone) and the least (``worst``: undecided
requests take theirs, too):

- a request with a claim ``need > best`` is rejected;
- a request whose claims all have ``need <= worst`` is accepted;
- any other stays undecided.

What a round decides narrows the bounds that later slices start from. Slices that
have become small are put together, so that there are fewer places where a walk
starts from bounds instead of exact numbers: the rounds follow the number of
undecided claims, and end with one slice. The first undecided slice always starts
from exact numbers, so each round settles at least that one. A task holds one slice,
never all claims of a hot resource; what passes between slices are sums per resource
and slice. Each round is written to the shared folder, and only the slices'
counts return to the driver.
"""

from __future__ import annotations

import logging
import time
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.ordering import cut_lineage
from tillflow.session import written

CLAIM_COLUMNS = ["seq", "kind", "key", "capacity", "need", "use"]

#: Claims in a slice: what one task walks through at a time (a second or two, some 500 MB).
SLICE_CLAIMS = 1_000_000

#: Sums of claims are kept below this; nothing fits beyond it anyway.
_BEYOND = 2**62

log = logging.getLogger(__name__)


class AdmissionDidNotConverge(RuntimeError):
    """Raised instead of returning a partial answer when a round limit is hit."""


def admit(
    requests: DataFrame, claims: DataFrame, *, slice_claims: int = SLICE_CLAIMS, max_rounds: int | None = None
) -> DataFrame:
    """Return ``(seq, accepted)`` for every row of ``requests`` (column ``seq``).

    ``claims`` holds :data:`CLAIM_COLUMNS` for those requests, at most one per
    resource and request. Requests without claims are accepted. ``slice_claims``
    never changes a result.
    """
    started = time.monotonic()
    # Written out, as they are read twice: to find the contended resources, and then their claims.
    claims = written(claims.select(*CLAIM_COLUMNS), "all-claims")
    per_resource = claims.groupBy("kind", "key").agg(
        F.min("capacity").alias("_cap"), F.sum(F.col("use").cast("decimal(38,0)")).alias("_total"),
        F.count(F.lit(1)).alias("_claims"),
    )
    contended = cut_lineage(per_resource.where(F.col("_total") > F.col("_cap")).select(
        "kind", "key", "_claims", F.monotonically_increasing_id().alias("resource")))
    n = contended.agg(F.sum("_claims")).first()[0] or 0
    # A range of seq is a partition: all claims of a request lie in one slice.
    judged = written(
        claims.join(contended.drop("_claims"), ["kind", "key"])
        .select("seq", "resource", F.col("capacity").cast("long").alias("capacity"), "need", "use")
        .repartitionByRange(max(1, ceil(n / slice_claims)), "seq")
        .select("*", F.spark_partition_id().alias("slice"), F.lit(None).cast("boolean").alias("accepted"),
                F.lit(False).alias("first")),
        "claims",
    )
    rejected = judged.limit(0).select("seq")
    rounds = 0
    while sizes := judged.where("accepted is null").groupBy("slice").count().orderBy("slice").collect():
        log.info("admission round %d: %d claims undecided in %d slices after %.1fs", rounds,
                 sum(n for _, n in sizes), len(sizes), time.monotonic() - started)
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise AdmissionDidNotConverge(f"admission still undecided after {max_rounds} rounds")
        judged = _walk_slices(judged, _put_together(sizes, slice_claims))
        rejected = rejected.unionByName(judged.where("first and not accepted").select("seq"))
    return requests.select("seq").join(rejected.withColumn("accepted", F.lit(False)), "seq", "left").fillna(
        True, ["accepted"])


def _put_together(sizes: list[tuple[int, int]], slice_claims: int) -> list[tuple[int, int]]:
    """``(slice, into)``: consecutive slices go into one while that holds at most ``slice_claims``."""
    pairs, into, held = [], 0, 0
    for number, n in sizes:
        if held and held + n > slice_claims:
            into, held = into + 1, 0
        held += n
        pairs.append((number, into))
    return pairs


def _walk_slices(judged: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """One round: the undecided claims of ``judged`` with ``accepted`` (null where that stays
    open), their ``capacity`` less what is gone for certain, and the new ``slice`` that
    ``pairs`` names. Of a rejected request only the ``first`` claim is returned."""
    renumbered = F.broadcast(judged.sparkSession.createDataFrame(pairs, "slice int, into int"))
    use = F.col("use").cast("decimal(38,0)")
    sums = (
        judged.where("accepted is null or accepted").groupBy("resource", "slice")
        .agg(F.sum(F.when(F.col("accepted"), use)).alias("_gone"), F.sum(F.when(F.col("accepted").isNull(), use)).alias("_open"))
        .join(renumbered, "slice", "left")
    )
    # What was accepted is known per old slice; what is open counts from the start of the new one.
    resource = Window.partitionBy("resource")
    before = {
        "_taken": F.sum("_gone").over(resource.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)),
        "_waiting": F.sum("_open").over(resource.orderBy("into").rangeBetween(Window.unboundedPreceding, -1)),
    }
    starts = sums.select("resource", "slice", "into", "_open", *[
        F.least(F.coalesce(total, F.lit(0)), F.lit(_BEYOND)).cast("long").alias(name) for name, total in before.items()
    ]).where("_open is not null").drop("_open")
    undecided = judged.where("accepted is null").drop("accepted", "first").join(renumbered, "slice")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in judged.schema)
    starts = starts.toDF("resource", "slice", "into", "_taken", "_waiting")
    return written(undecided.groupBy("into").cogroup(starts.groupBy("into")).applyInPandas(_walk, columns), "claims")


def _walk(claims: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Decide the requests of one slice in order, as far as its bounds allow."""
    claims = claims.merge(starts.drop(columns="into"), on=["slice", "resource"]).sort_values("seq", ignore_index=True)
    claims["capacity"] -= claims.pop("_taken")
    resource = pd.factorize(claims["resource"])[0]
    accepted_use, open_use = [0] * (resource.max() + 1), [0] * (resource.max() + 1)
    rows = list(zip(resource.tolist(), *[claims[c].tolist() for c in ("capacity", "need", "use", "_waiting")]))
    seq = claims["seq"].to_numpy()
    first = np.append(True, seq[1:] != seq[:-1])  # whole numbers throughout: as floats, large neighbours are equal
    begins = np.flatnonzero(first).tolist()
    left, verdicts = [], []
    for begin, end in zip(begins, begins[1:] + [len(rows)]):
        verdict: bool | None = True
        for r, capacity, need, _, waiting in rows[begin:end]:
            best = capacity - accepted_use[r]
            left.append(best)
            if need > best:
                verdict = False
            elif verdict and need > best - waiting - open_use[r]:
                verdict = None
        if verdict is not False:
            gone = accepted_use if verdict else open_use
            for r, _, _, use, _ in rows[begin:end]:
                gone[r] += use
        verdicts += [verdict] * (end - begin)
    judged = claims.drop(columns=["slice", "_waiting"]).rename(columns={"into": "slice"}).assign(
        capacity=left, accepted=pd.array(verdicts, dtype="boolean"), first=first)
    return judged[first | judged["accepted"].fillna(True).to_numpy(dtype=bool)]
