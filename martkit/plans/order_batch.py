"""A mixed batch of order requests applied in seq order to one evolving state.

Requests of every kind (create, insert, update, delete, get, cancel) act on
which orders exist, which lines they have and how much stock products have.
Each part is evaluated where its key lives:

1. An order exists from the start, or from the create request that made it,
   until the first cancel request after that.
2. Stock and lines are decided per product by ``decide_in_order``: inserts take
   stock only if it suffices, updates move it in any case, deletes and cancels
   don't give it back. A request on an order that doesn't exist at its seq
   finds nothing.
3. Get and cancel requests count the order's lines at their seq with a running
   sum over the line changes.

The state after the batch follows from the decisions: each pair of order and
product keeps the last values that updates gave it and loses the lines that are
older than its last delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.text import norm
from martkit.operators.admission import ADD, CHUNK_WIDTH, CLEAR, SET, TOUCH, WATCH, decide_in_order
from martkit.operators.rows import lines_of, unique_lines_by_order
from martkit.plans.maintenance import accepted_lines, create_orders, line_total, new_headers, restocked_products
from martkit.session import checkpoint_dir, fresh_path, output_dir
from martkit.sources.sinks import write_snapshot
from martkit.sources.tables import Tables

OUTCOME_COLUMNS = ["seq", "action", "order_id", "product_id", "status", "new_order_id", "lines_affected", "stock_after"]
PAIR = ["order_id", "product_id"]


def with_target_order(requests: DataFrame, created: DataFrame) -> DataFrame:
    """Requests with a normalised action, and the order that ``create_seq`` stands for where order_id is null."""
    reqs = requests.withColumn("action", norm("action"))
    if "create_seq" not in reqs.columns:
        return reqs
    made = created.filter(F.col("new_order_id").isNotNull()).select(F.col("seq").alias("create_seq"), F.col("new_order_id").alias("_made"))
    return reqs.join(made, "create_seq", "left").withColumn("order_id", F.coalesce("order_id", "_made")).drop("create_seq", "_made")


def order_lives(reqs: DataFrame, orders: DataFrame, created: DataFrame) -> DataFrame:
    """Per requested order that ever exists: the seq it appears at (null: from the start) and is cancelled at (null: never)."""
    asked = reqs.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    stored = lines_of(orders, asked).select("order_id").distinct().withColumn("born", F.lit(None).cast("bigint"))
    made = created.filter(F.col("new_order_id").isNotNull()).select(F.col("new_order_id").alias("order_id"), F.col("seq").alias("born"))
    births = stored.unionByName(made)
    cancels = reqs.filter(F.col("action") == "cancel").select("order_id", F.col("seq").alias("_cancel"))
    ends = births.join(cancels, "order_id").filter(F.col("born").isNull() | (F.col("_cancel") > F.col("born")))
    return births.join(ends.groupBy("order_id").agg(F.min("_cancel").alias("died")), "order_id", "left").withColumn("_exists", F.lit(True))


def order_maintenance(
    requests: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, created: DataFrame, chunk_width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Every request with its outcome: ``OUTCOME_COLUMNS`` and the values it asked for.

    ``created`` holds the outcomes of the create requests, see ``create_orders``.
    """
    checkpoint_dir(requests.sparkSession)
    reqs = with_target_order(requests, created)
    reqs = reqs.join(order_lives(reqs, orders, created), "order_id", "left").withColumn(
        "_alive",
        F.col("_exists").isNotNull()
        & (F.col("born").isNull() | (F.col("born") < F.col("seq")))
        & (F.col("died").isNull() | (F.col("seq") <= F.col("died"))),
    ).checkpoint()
    asked = reqs.filter("_alive").select("order_id").distinct()
    held = unique_lines_by_order(lines_of(lines, asked)).groupBy(*PAIR).agg(
        F.count("*").alias("_count"), F.sum("order_qty").alias("_total")
    ).checkpoint()

    catalogue = products.select(
        "product_id", (F.col("safety_stock_level") - F.col("reorder_point")).alias("_free"), F.col("reorder_point").alias("_reserve")
    )
    action = F.col("action")
    refusal = (
        F.when(~F.col("_alive"), "unknown_order")
        .when(F.col("_free").isNull(), "unknown_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity")
    )
    op = (
        F.when((action == "insert") & refusal.isNull(), ADD)
        .when(~F.col("_alive") | (action == "insert"), WATCH)
        .when(action == "delete", CLEAR)
        .when(F.col("quantity").isNotNull(), SET)
        .otherwise(TOUCH)
    )
    staged = reqs.filter(action.isin("insert", "update", "delete")).join(catalogue, "product_id", "left").withColumn("_refusal", refusal)
    zero = F.lit(0)
    decided = decide_in_order(
        staged.filter(F.col("product_id").isNotNull()).join(held, PAIR, "left").select(
            F.col("product_id").alias("key"), "seq", op.alias("op"), F.coalesce("quantity", zero).alias("quantity"),
            F.coalesce("order_id", zero).alias("holder"), F.coalesce("_free", zero).alias("stock0"),
            F.coalesce("_count", zero).alias("count0"), F.coalesce("_total", zero).alias("total0"),
        ),
        chunk_width,
    ).drop("key")
    found = F.coalesce("done", zero)
    changes = staged.join(decided, "seq", "left").select(
        "seq", "order_id", "action", found.cast("int").alias("_found"), (F.col("stock") + F.col("_reserve")).cast("int").alias("stock_after"),
        F.when(action == "insert", F.coalesce("_refusal", F.when(found > 0, "ok").otherwise("insufficient_stock")))
        .otherwise(F.when(found > 0, "ok").otherwise("not_found")).alias("_status"),
    ).checkpoint()

    # Lines that an order has when a get or cancel request looks at it.
    looks = reqs.filter(action.isin("get", "cancel") & F.col("_alive")).select("order_id", "seq", zero.alias("_change"), F.lit(True).alias("_look"))
    moved = F.when(action == "insert", F.col("_found")).when(action == "delete", -F.col("_found"))
    steps = changes.filter(moved != 0).select("order_id", "seq", moved.alias("_change"), F.lit(False).alias("_look"))
    at_first = held.select("order_id", F.lit(None).cast("bigint").alias("seq"), F.col("_count").alias("_change"), F.lit(False).alias("_look"))
    so_far = Window.partitionBy("order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    seen = (
        looks.unionByName(steps).unionByName(at_first)
        .withColumn("_lines", F.sum("_change").over(so_far)).filter("_look").select("seq", "_lines")
    )
    lines_seen = F.coalesce("_lines", zero)
    status = (
        F.when(action == "create", F.when(F.col("new_order_id").isNotNull(), "ok").otherwise("unknown_customer"))
        .when(action.isin("get", "cancel") & ~F.col("_alive"), "unknown_order")
        .when((action == "cancel") | ((action == "get") & (lines_seen > 0)), "ok")
        .when(action == "get", "no_lines")
        .otherwise(F.coalesce("_status", F.lit("unknown_action")))
    )
    return (
        reqs.join(changes.drop("order_id", "action"), "seq", "left").join(seen, "seq", "left")
        .join(created.select("seq", "new_order_id"), "seq", "left")
        .select(
            "seq", "action", "order_id", "product_id", status.alias("status"), "new_order_id",
            F.coalesce("_found", lines_seen).cast("int").alias("lines_affected"), "stock_after",
            "quantity", "unit_price", "discount", "special_offer_id", "requested_at",
        )
    )


def state_after(
    decisions: DataFrame, created: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(order headers, order lines, products) as the batch leaves them, new orders and lines included."""
    ok = decisions.filter(F.col("status") == "ok")
    cancelled = ok.filter(F.col("action") == "cancel").select("order_id").distinct()
    headers = orders.unionByName(new_headers(created, orders)).join(cancelled, "order_id", "left_anti").select(*orders.columns)

    def last(field: str):
        """The last value that an update gave the field, with its seq."""
        given = (F.col("action") == "update") & F.col(field).isNotNull()
        return F.max(F.when(given, F.struct("seq", F.col(field).alias("value")))).alias(f"_{field}")

    patches = ok.filter(F.col("action").isin("update", "delete")).groupBy(*PAIR).agg(
        last("quantity"), last("unit_price"), last("discount"),
        F.max(F.when(F.col("action") == "update", F.col("seq"))).alias("_updated"),
        F.max(F.when(F.col("action") == "delete", F.col("seq"))).alias("_cleared"),
    )
    offers = products.select("product_id", "list_price", "special_offer_ids")

    def later(field: str, own):
        """The patched value if it came after the inserted line did, else the line's own."""
        return F.when(F.col(f"_{field}.seq") > F.col("seq"), F.col(f"_{field}.value")).otherwise(own)

    added = (
        ok.filter(F.col("action") == "insert").join(offers, "product_id").join(patches, PAIR, "left")
        .filter(F.col("_cleared").isNull() | (F.col("_cleared") < F.col("seq")))
        .select(
            "seq", *PAIR, "status", "requested_at", later("quantity", F.col("quantity")).alias("quantity"),
            later("unit_price", F.coalesce("unit_price", "list_price")).alias("unit_price"),
            later("discount", F.coalesce("discount", F.lit(0).cast("decimal(19,4)"))).alias("discount"),
            F.coalesce("special_offer_id", F.array_min("special_offer_ids"), F.lit(1)).alias("special_offer_id"),
        )
    )
    patched = unique_lines_by_order(lines).join(patches, PAIR, "left").filter(F.col("_cleared").isNull())
    values = {
        "order_qty": F.coalesce("_quantity.value", "order_qty"),
        "unit_price": F.coalesce("_unit_price.value", "unit_price"),
        "unit_price_discount": F.coalesce("_discount.value", "unit_price_discount"),
    }
    total = line_total(values["unit_price"], values["unit_price_discount"], values["order_qty"])
    values["line_total"] = F.when(F.col("_updated").isNotNull(), total).otherwise(F.col("line_total"))
    stored = patched.select(*[values.get(c, F.col(c)).alias(c) for c in lines.columns])
    remaining = stored.unionByName(accepted_lines(added, lines)).join(cancelled, "order_id", "left_anti").select(*lines.columns)

    stock = decisions.filter(F.col("stock_after").isNotNull()).groupBy("product_id").agg(F.max_by("stock_after", "seq").alias("_stock"))
    return headers, remaining, restocked_products(products, stock)


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units and value of every order; zero for an order without lines."""
    sums = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("order_qty").alias("units"), F.sum("line_total").cast("decimal(38,6)").alias("line_value")
    )
    return orders.select("order_id", "customer_id").join(sums, "order_id", "left").na.fill(0, ["line_count", "units"]).withColumn(
        "line_value", F.coalesce("line_value", F.lit(0).cast("decimal(38,6)"))
    )


def apply_batch(spark: SparkSession, root: str, requests: DataFrame, target: str) -> dict[str, DataFrame]:
    """Decide ``requests`` on the tables under ``root`` and write the outcomes and the new tables under ``target``."""
    t = Tables(spark, root)
    created = write_snapshot(create_orders(requests, t.order_headers, t.customer_accounts, t.addresses), f"{target}/created")
    decisions = write_snapshot(order_maintenance(requests, t.order_headers, t.order_lines, t.products, created), f"{target}/outcomes")
    headers, lines, products = state_after(decisions, created, t.order_headers, t.order_lines, t.products)
    return {
        "outcomes": decisions.select(*OUTCOME_COLUMNS),
        "order_headers": write_snapshot(headers, f"{target}/order_headers"),
        "order_lines": write_snapshot(lines, f"{target}/order_lines"),
        "products": write_snapshot(products, f"{target}/products"),
    }


def run_order_maintenance_batch(spark: SparkSession, root: str) -> DataFrame:
    target = fresh_path(output_dir(spark), "order_maintenance_batch")
    return apply_batch(spark, root, Tables(spark, root).order_requests, target)["outcomes"]


def run_orders_after_maintenance(spark: SparkSession, root: str) -> DataFrame:
    target = fresh_path(output_dir(spark), "orders_after_maintenance")
    state = apply_batch(spark, root, Tables(spark, root).order_batch, target)
    return order_totals(state["order_headers"], state["order_lines"])
