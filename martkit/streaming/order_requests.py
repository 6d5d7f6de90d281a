"""Stock admission for insert requests arriving as a stream.

Stock is decided per product in seq order, but requests may arrive late. The
job keeps, for each product, its stock after some of the requests decided so
far: dense marks near the end, and ever fewer further back. A micro-batch

1. appends its requests to a log, divided by ranges of seq;
2. starts each product it touches from the last mark before the product's
   first new request. Normally that is the end of what was decided, so the
   log isn't read. After a late request, the logged ones behind the mark are
   decided again with it, exactly as the batch job would;
3. writes the outcomes, and the marks for the next batch.

Everything is written under the batch's id, so a repeated batch replaces its
own files. The current outcome of a request is that of the last batch that decided it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.maintenance import ORDER_LINE_INSERT_BATCH_SQL, order_line_insert_outcomes, requests_of, restocked_products
from martkit.session import checkpoint_dir, fresh_path, output_dir
from martkit.sources.schemas import SCHEMAS
from martkit.sources.sinks import read_if_written
from martkit.sources.tables import Tables, read_stream
from martkit.streaming.deltas import latest_per_key, write_batch

STREAM_OUTCOME_COLUMNS = ["seq", "order_id", "product_id", "quantity", "status", "stock_after"]
OUTCOMES = "seq bigint, order_id bigint, product_id bigint, quantity int, status string, stock_after int"
MARKS = "product_id bigint, marks array<struct<n: bigint, seq: bigint, stock: int>>"
LOG_RANGE = 1 << 20  # seq numbers that share a folder of the log

# Once every request has arrived, the outcomes are those of the batch insert rule.
ORDER_REQUESTS_STREAM_SQL = (
    "SELECT seq, order_id, product_id, quantity, status, stock_after FROM ("
    + ORDER_LINE_INSERT_BATCH_SQL
    + ")"
)


def starting_points(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Per requested product: its ``marks``, its ``start`` (the last mark before its first request) and whether one is ``late``."""
    first = requests.filter("product_id IS NOT NULL").groupBy("product_id").agg(F.min("seq").alias("first"))
    known = first.join(stock, "product_id", "left").withColumn("marks", F.coalesce("marks", F.array().cast("array<struct<n: bigint, seq: bigint, stock: int>>")))
    return known.select(
        "product_id", "first", "marks",
        F.get(F.filter("marks", lambda m: m["seq"] < F.col("first")), F.size(F.filter("marks", lambda m: m["seq"] < F.col("first"))) - 1).alias("start"),
        F.exists("marks", lambda m: m["seq"] > F.col("first")).alias("late"),
    )


def thinned(marks: Column) -> Column:
    """Marks in order of n, of which older ones are kept at doubling distances: about eight for each doubling."""
    newest = F.try_element_at(marks, F.lit(-1))["n"]
    return F.filter(marks, lambda m: newest - m["n"] < 8 * m["n"].bitwiseAND(-m["n"]))


def next_marks(stock: DataFrame, points: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The stock marks after a batch: old ones behind a late request get their new stock, and each product's end is added."""
    decided = outcomes.filter("stock_after IS NOT NULL").select("product_id", "seq", F.col("stock_after").alias("stock"))
    old = points.select("product_id", "first", F.inline("marks"))
    kept = old.filter("seq < first").select("product_id", "n", "seq", "stock")
    moved = old.filter("seq > first").drop("stock").join(decided, ["product_id", "seq"]).select("product_id", "n", "seq", "stock")
    last = decided.groupBy("product_id").agg(F.max("seq").alias("seq"), F.max_by("stock", "seq").alias("stock"))
    before = points.select("product_id", F.try_element_at("marks", F.lit(-1)).alias("end"))
    ends = last.join(before, "product_id").filter("end IS NULL OR seq > end.seq").select(
        "product_id", (F.coalesce("end.n", F.lit(0)) + 1).alias("n"), "seq", "stock"
    )
    marks = F.sort_array(F.collect_list(F.struct("n", "seq", "stock")))
    touched = kept.unionByName(moved).unionByName(ends).groupBy("product_id").agg(marks.alias("marks"))
    untouched = stock.join(points.select("product_id"), "product_id", "left_anti")
    return untouched.unionByName(touched.select("product_id", thinned(F.col("marks")).alias("marks")))


def logged_behind(spark: SparkSession, log: str, points: DataFrame, upto: int) -> DataFrame:
    """Logged requests of products with a late one, from behind their starting points on."""
    late = points.filter("late").select("product_id", F.coalesce("start.seq", F.lit(-(1 << 63))).alias("_from"))
    least = late.agg(F.min("_from")).first()[0]
    logged = spark.read.schema(SCHEMAS["order_requests"] + ", seq_range bigint, batch_id bigint").parquet(log)
    recent = logged.filter((F.col("seq_range") >= least // LOG_RANGE) & (F.col("seq") > least) & (F.col("batch_id") <= upto))
    return recent.join(late, "product_id").filter("seq > _from").drop("_from", "seq_range", "batch_id")


def admit_batches(spark: SparkSession, orders: DataFrame, products: DataFrame, target: str):
    """foreachBatch function: log insert requests, decide them, and keep the stock they leave."""
    checkpoint_dir(spark)

    def admit(batch: DataFrame, batch_id: int) -> None:
        requests = requests_of(batch, "insert").withColumn("seq_range", F.floor(F.col("seq") / LOG_RANGE))
        write_batch(requests, f"{target}/log", batch_id, ["seq_range"])
        new = spark.read.schema(SCHEMAS["order_requests"]).parquet(f"{target}/log/batch_id={batch_id}").drop("seq_range")
        stock = read_if_written(spark, f"{target}/stock/batch_id={batch_id - 1}", MARKS)
        stock = spark.createDataFrame([], MARKS) if stock is None else stock
        points = starting_points(new, stock).checkpoint()
        if not points.filter("late").isEmpty():
            on_time = new.join(points.filter("late"), "product_id", "left_anti")
            new = on_time.unionByName(logged_behind(spark, f"{target}/log", points, batch_id).select(*on_time.columns))
        started = restocked_products(products, points.select("product_id", F.col("start.stock").alias("_stock")))
        write_batch(order_line_insert_outcomes(new, orders, started).select(*STREAM_OUTCOME_COLUMNS), f"{target}/outcomes", batch_id)
        outcomes = spark.read.schema(OUTCOMES).parquet(f"{target}/outcomes/batch_id={batch_id}")
        write_batch(next_marks(stock, points, outcomes), f"{target}/stock", batch_id)

    return admit


def read_stock(spark: SparkSession, target: str) -> DataFrame:
    """Per-product stock after the last finished batch: (product_id, stock, last_seq)."""
    marks = read_if_written(spark, f"{target}/stock", MARKS + ", batch_id bigint")
    marks = spark.createDataFrame([], MARKS + ", batch_id bigint") if marks is None else marks
    newest = marks.filter(F.col("batch_id") == marks.select(F.max("batch_id")).scalar())
    return newest.select("product_id", F.try_element_at("marks", F.lit(-1)).alias("end")).select(
        "product_id", F.col("end.stock").alias("stock"), F.col("end.seq").alias("last_seq")
    )


def read_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """The current outcome of every request; none before the first batch."""
    outcomes = read_if_written(spark, f"{target}/outcomes", OUTCOMES + ", batch_id bigint")
    return spark.createDataFrame([], OUTCOMES) if outcomes is None else latest_per_key(outcomes, "seq").select(*STREAM_OUTCOME_COLUMNS)


def admit_stream(
    spark: SparkSession, request_stream: DataFrame, orders: DataFrame, products: DataFrame, target: str, checkpoint: str,
    available_now: bool = True,
):
    writer = request_stream.writeStream.foreachBatch(admit_batches(spark, orders, products, target)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_order_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = fresh_path(output_dir(spark), "order_requests_stream")
    checkpoint = fresh_path(checkpoint_dir(spark), "order_requests_stream")
    query = admit_stream(spark, read_stream(spark, root, "order_requests"), t.order_headers, t.products, target, checkpoint)
    query.awaitTermination()
    return read_outcomes(spark, target)
