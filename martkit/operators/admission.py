"""Requests decided in order against a stock that earlier decisions change.

Per key (a product), requests are decided in ``seq`` order. Some take from
the stock only if it suffices, others move it in any case, and some depend on
what earlier requests left with a holder (an order's lines of the product).
The result is a sequential walk per key, not a running sum.

So that a hot key doesn't end up in one task, each key's requests are cut
into chunks of ``chunk_width``, and every chunk is walked on its own from an
assumed starting state. The end of one chunk should be the start of the next;
chunks that started wrongly are walked again until none is left. A key with
one chunk is right at once. After each round at least one more chunk of every
key is final, so the loop ends with the sequential result. Usually two or
three rounds do: a stock that runs out ends a chunk alike from any start, and
for one that never runs out the chunks' changes just add up.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.ranking import position_in_group

# What a request does. From ADD on, it concerns the lines that its holder has.
WATCH = 0  # nothing; it only sees the stock
TAKE = 1  # takes its quantity if the stock suffices
MOVE = 2  # adds its quantity to the stock, below zero too
ADD = 3  # as TAKE, and gives the holder a line of that quantity
SET = 4  # sets each of the holder's lines to its quantity; the stock pays the increase
TOUCH = 5  # finds the holder's lines and leaves them
CLEAR = 6  # removes the holder's lines; the stock stays

CHUNK_WIDTH = 1 << 18
_INPUT = ["key", "seq", "op", "quantity", "holder", "stock0", "count0", "total0"]
_WALKED = (
    "key long, seq long, op long, quantity long, holder long, stock0 long, count0 long, total0 long, "
    "chunk long, stock_in long, count_in long, total_in long, stock long, done long, count long, total long"
)


def _walk(batches):
    """Decide rows sorted by key, chunk and seq; the state lives on across batches."""
    place, stock, held = None, 0, {}
    for pdf in batches:
        out = []
        columns = ["key", "chunk", "op", "quantity", "holder", "stock_in", "count_in", "total_in"]
        for key, chunk, op, quantity, holder, start, count, total in zip(*(pdf[c].tolist() for c in columns)):
            if (key, chunk) != place:
                place, stock, held = (key, chunk), start, {}
            done = 0
            if op in (TAKE, ADD) and quantity <= stock:
                stock -= quantity
                done = 1
            elif op == MOVE:
                stock += quantity
            if op >= ADD:
                count, total = held.get(holder, (count, total))
                if op == ADD:
                    count, total = count + done, total + done * quantity
                else:
                    done = count
                    if op == SET:
                        stock -= count * quantity - total
                        total = count * quantity
                    elif op == CLEAR:
                        count = total = 0
                held[holder] = (count, total)
            out.append((stock, done, count, total))
        results = pd.DataFrame(out, columns=["stock", "done", "count", "total"], dtype="int64")
        yield pd.concat([pdf.reset_index(drop=True), results], axis=1)


def _walk_chunks(rows: DataFrame) -> DataFrame:
    return rows.repartition("key", "chunk").sortWithinPartitions("key", "chunk", "seq").mapInPandas(_walk, _WALKED)


def _with_next_state(walked: DataFrame) -> DataFrame:
    """Rows of keys with several chunks, with the state that the chunks before theirs now lead to."""
    several = walked.filter(F.col("chunk") > 0).select("key").distinct()
    rows = walked.join(several, "key", "left_semi")
    refused = F.col("op").isin(TAKE, ADD) & (F.col("done") == 0)
    through = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # After a refusal a chunk's end hardly depends on its start; without one its change does not.
    stocks = (
        rows.groupBy("key", "chunk")
        .agg(F.first("stock0").alias("_first"), F.first("stock_in").alias("_in"), F.max_by("stock", "seq").alias("_out"),
             F.bool_or(refused).alias("_refused"))
        .withColumn("_moved", F.sum(F.col("_out") - F.col("_in")).over(through))
        .withColumn("_base", F.when(F.col("_refused"), F.col("_out") - F.col("_moved")))
        .select("key", "chunk", (
            F.coalesce(F.last("_base", ignorenulls=True).over(earlier), "_first")
            + F.coalesce(F.lag("_moved").over(Window.partitionBy("key").orderBy("chunk")), F.lit(0))
        ).alias("_stock"))
    )
    held = rows.filter(F.col("op") >= ADD).groupBy("key", "holder", "chunk").agg(
        F.max_by(F.struct("count", "total"), "seq").alias("_left")
    ).select("key", "holder", "chunk", F.lag("_left").over(Window.partitionBy("key", "holder").orderBy("chunk")).alias("_held"))
    return rows.join(stocks, ["key", "chunk"]).join(held, ["key", "holder", "chunk"], "left").withColumns({
        "_count": F.coalesce("_held.count", "count0"), "_total": F.coalesce("_held.total", "total0"),
    })


def decide_in_order(requests: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Decide each key's requests in ``seq`` order; see the module notes.

    ``requests`` has the integer columns key, seq (unique within a key), op,
    quantity, holder, stock0 (the key's stock at first), count0 and total0
    (how many lines the holder has at first, and their quantities' sum), none
    of them null. The result adds ``stock`` (after the request) and ``done``:
    1 or 0 for requests that take stock, and the number of lines found for
    those that look for a holder's lines.
    """
    numbered = position_in_group(requests.select(*[F.col(c).cast("bigint").alias(c) for c in _INPUT]), "key", ["seq"], out="_n")
    first = numbered.withColumns({
        "chunk": F.floor((F.col("_n") - 1) / F.lit(chunk_width)).cast("bigint"),
        "stock_in": F.col("stock0"), "count_in": F.col("count0"), "total_in": F.col("total0"),
    }).drop("_n")
    walked = _walk_chunks(first).checkpoint()
    started_wrongly = (
        (F.col("stock_in") != F.col("_stock")) | (F.col("count_in") != F.col("_count")) | (F.col("total_in") != F.col("_total"))
    )
    while True:
        expected = _with_next_state(walked)
        again = expected.filter(started_wrongly).select("key", "chunk").distinct().checkpoint()
        if again.isEmpty():
            return walked.select("key", "seq", "stock", "done")
        rows = expected.join(again, ["key", "chunk"], "left_semi").select(
            *_INPUT, "chunk", F.col("_stock").alias("stock_in"), F.col("_count").alias("count_in"), F.col("_total").alias("total_in")
        )
        walked = walked.join(again, ["key", "chunk"], "left_anti").unionByName(_walk_chunks(rows)).checkpoint()


def admit_in_order(
    events: DataFrame, key: str, order: str, qty: str, eligible: str, start: str, chunk_width: int = CHUNK_WIDTH,
    shift: str | None = None,
) -> DataFrame:
    """Decide eligible requests per ``key`` in ``order`` against available stock ``start``.

    ``events`` has one row per request with a unique ``order`` per key;
    ``eligible`` requests (quantity >= 1) compete for stock, the others only
    observe it or, with ``shift``, move it by that column's value. ``start``
    is equal on all rows of a key. Returns (key, order, accepted,
    available_after): ``accepted`` is null for ineligible rows.
    """
    competes: Column = F.coalesce(F.col(eligible), F.lit(False))
    moves = F.coalesce(F.col(shift), F.lit(0)) if shift else F.lit(0)
    none = F.lit(0)
    rows = events.select(
        F.col(key).alias("key"), F.col(order).alias("seq"), F.when(competes, TAKE).otherwise(MOVE).alias("op"),
        F.when(competes, F.col(qty)).otherwise(moves).alias("quantity"),
        none.alias("holder"), F.col(start).alias("stock0"), none.alias("count0"), none.alias("total0"),
    )
    decided = decide_in_order(rows, chunk_width)
    asked = events.select(F.col(key).alias("key"), F.col(order).alias("seq"), competes.alias("_competes"))
    return decided.join(asked, ["key", "seq"]).select(
        F.col("key").alias(key), F.col("seq").alias(order), F.when(F.col("_competes"), F.col("done") == 1).alias("accepted"),
        F.col("stock").alias("available_after"),
    )
