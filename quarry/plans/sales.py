"""Worked queries over the orders star schema (orders, lineitem, customer, nation,
region, part) and the embeddings, events and documents tables.

They show the scan, projection, filter, join, aggregation, window, sort, set,
function, file round-trip and partitioned-write patterns on Spark, each in its
cheapest plan: filters and projections reach the Parquet scan, lookups of
small fixed dimensions are broadcast, and aggregations are combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timefn import ntz
from quarry.operators.ranking import ntile_of, positions, ranks
from quarry.operators.scan import bucketed_running_sum
from quarry.operators.reshape import unpivot_table
from quarry.session import work_dir
from quarry.sources.files import partitioned_writer
from quarry.sources.schemas import ORDERS
from pyspark.sql.types import IntegerType, StructField, StructType
from quarry.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- flagship

def revenue_by_region_year_df(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                              region: DataFrame) -> DataFrame:
    """Finished orders per customer region and order year, revenue summed exactly.

    nation and region are fixed-size dimensions, so they are joined to the
    customers first (broadcast); the orders then meet one (custkey, region)
    lookup in a single join that Spark broadcasts or shuffles by size.
    """
    geo = nation.join(F.broadcast(region), nation.n_regionkey == region.r_regionkey) \
        .select("n_nationkey", "r_name")
    cust = customer.join(F.broadcast(geo), customer.c_nationkey == geo.n_nationkey) \
        .select("c_custkey", "r_name")
    fin = orders.filter(F.col("o_orderstatus") == "F") \
        .select("o_custkey", F.year("o_orderdate").alias("order_year"),
                F.round("o_totalprice", 2).cast("decimal(18,2)").alias("_price"))
    return fin.join(cust, fin.o_custkey == cust.c_custkey) \
        .groupBy("r_name", "order_year") \
        .agg(F.count(F.lit(1)).alias("order_count"),
             F.sum("_price").cast("decimal(38,2)").alias("revenue"))


def revenue_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Count and exact revenue of finished orders per customer region and order year."""
    return revenue_by_region_year_df(_t(spark, root, "orders"), _t(spark, root, "customer"),
                                     _t(spark, root, "nation"), _t(spark, root, "region"))


REVENUE_BY_REGION_YEAR_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS order_count,
       CAST(sum(CAST(round(o_totalprice, 2) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey
     JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE o_orderstatus = 'F'
GROUP BY r_name, year(o_orderdate)
"""


# ---------------------------------------------------------------- scan, projection, filter

def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Line items of 1996 with 5-7% discount and quantity under 24 (all pushed to the scan)."""
    li = _t(spark, root, "lineitem")
    return li.filter((F.col("l_shipdate") >= ntz("1996-01-01"))
                     & (F.col("l_shipdate") < ntz("1997-01-01"))
                     & F.col("l_discount").between(0.05, 0.07)
                     & (F.col("l_quantity") < 24)) \
        .select("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount")


SCAN_PARQUET_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount FROM lineitem
WHERE l_shipdate >= TIMESTAMP '1996-01-01' AND l_shipdate < TIMESTAMP '1997-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
"""


def project_case(spark: SparkSession, root: str) -> DataFrame:
    """Net price and a low/mid/high band per line item."""
    li = _t(spark, root, "lineitem")
    net = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    band = (F.when(net < 1000, "low").when(net < 10000, "mid").when(net >= 10000, "high"))
    return li.select("l_orderkey", "l_linenumber", net.alias("net_price"), band.alias("band"))


PROJECT_CASE_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS net_price,
       CASE WHEN l_extendedprice * (1 - l_discount) < 1000 THEN 'low'
            WHEN l_extendedprice * (1 - l_discount) < 10000 THEN 'mid'
            WHEN l_extendedprice * (1 - l_discount) >= 10000 THEN 'high' END AS band
FROM lineitem
"""


def filter_predicates(spark: SparkSession, root: str) -> DataFrame:
    """Parts by range, list and pattern tests, or with an unknown price."""
    p = _t(spark, root, "part")
    keep = ((F.col("p_size").between(10, 20) & F.col("p_brand").isin("Brand#12", "Brand#2")
             & (F.col("p_type").startswith("S") | F.col("p_name").endswith("bolt")))
            | F.col("p_retailprice").isNull())
    return p.filter(keep).select("p_partkey", "p_name", "p_brand", "p_size")


FILTER_PREDICATES_SQL = """
SELECT p_partkey, p_name, p_brand, p_size FROM part
WHERE (p_size BETWEEN 10 AND 20 AND p_brand IN ('Brand#12', 'Brand#2')
       AND (starts_with(p_type, 'S') OR ends_with(p_name, 'bolt')))
   OR p_retailprice IS NULL
"""


def filter_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Orders priced above their customer's average.

    The correlated subquery is decorrelated into a per-customer average (partial
    aggregation) joined back on the customer key; unlike a window, the join can
    be split by adaptive execution when one customer is very large.
    """
    o = _t(spark, root, "orders")
    o.createOrReplaceTempView("_orders_for_subquery")
    return spark.sql("""
        SELECT o.o_orderkey, o.o_custkey, o.o_totalprice, a.cust_avg
        FROM _orders_for_subquery o
        JOIN (SELECT o_custkey, avg(o_totalprice) AS cust_avg
              FROM _orders_for_subquery WHERE o_custkey IS NOT NULL GROUP BY o_custkey) a
          ON o.o_custkey = a.o_custkey
        WHERE o.o_totalprice > a.cust_avg""")


FILTER_SUBQUERY_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice,
       (SELECT avg(i.o_totalprice) FROM orders i WHERE i.o_custkey = o.o_custkey) AS cust_avg
FROM orders o
WHERE o_totalprice > (SELECT avg(i.o_totalprice) FROM orders i WHERE i.o_custkey = o.o_custkey)
"""


# ---------------------------------------------------------------- joins

def join_outer(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its line count; lines are counted per order before the join."""
    o = _t(spark, root, "orders")
    counts = _t(spark, root, "lineitem").groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("_n"))
    return o.join(counts, o.o_orderkey == counts.l_orderkey, "left") \
        .select("o_orderkey", F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_count"))


JOIN_OUTER_SQL = """
SELECT o_orderkey, count(l_orderkey) AS line_count
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey
"""


def join_semi_anti(spark: SparkSession, root: str) -> DataFrame:
    """Orders flagged by whether any line item exists (semi and anti join in one pass).

    The distinct line keys are reduced map-side, then one left join marks the
    orders; the true rows are the semi join and the false rows the anti join.
    """
    o = _t(spark, root, "orders")
    keys = _t(spark, root, "lineitem").select(F.col("l_orderkey").alias("_k")).distinct()
    return o.join(keys, o.o_orderkey == keys._k, "left") \
        .select("o_orderkey", F.col("_k").isNotNull().alias("has_lines"))


JOIN_SEMI_ANTI_SQL = """
SELECT o_orderkey, EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey) AS has_lines
FROM orders
"""

PRICE_BANDS = [("small", 0.0, 50000.0), ("medium", 50000.0, 200000.0), ("large", 200000.0, None)]


def join_range_df(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Match each order to the band with lo <= price < hi (a null hi is unbounded).

    The band table is a handful of rows, so the non-equi join is a broadcast
    nested-loop join that streams the orders once.
    """
    cond = (orders.o_totalprice >= bands.lo) & (bands.hi.isNull() | (orders.o_totalprice < bands.hi))
    return orders.join(F.broadcast(bands), cond, "left").select("o_orderkey", "band")


def join_range(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its price band from the fixed band table (small, medium, large)."""
    bands = spark.createDataFrame(PRICE_BANDS, "band string, lo double, hi double")
    return join_range_df(_t(spark, root, "orders"), bands)


JOIN_RANGE_SQL = """
WITH bands(band, lo, hi) AS (VALUES ('small', 0.0, 50000.0), ('medium', 50000.0, 200000.0),
                                    ('large', 200000.0, NULL))
SELECT o_orderkey, band FROM orders
LEFT JOIN bands ON o_totalprice >= lo AND (hi IS NULL OR o_totalprice < hi)
"""


# ---------------------------------------------------------------- aggregation, window, sort, set

def agg_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Orders and distinct customers per order priority (null priority is its own group)."""
    o = _t(spark, root, "orders")
    return o.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("orders"),
                                            F.count_distinct("o_custkey").alias("customers"))


AGG_DISTINCT_SQL = """
SELECT o_orderpriority, count(*) AS orders, count(DISTINCT o_custkey) AS customers
FROM orders GROUP BY o_orderpriority
"""


def window_rank(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by balance within their segment (row number, rank, dense rank, quartile).

    There are only a handful of segments, so a window partitioned by segment
    would rank each segment in one task.  ``ranks`` sorts globally instead
    (range partitioning splits every segment across tasks) and derives the
    same row numbers, competition ranks, dense ranks and quartiles exactly.
    """
    c = _t(spark, root, "customer").select("c_custkey", "c_mktsegment", "c_acctbal")
    r = ranks(c, ["c_mktsegment"], "c_acctbal", descending=True, tiebreak="c_custkey")
    return r.select("c_custkey", "c_mktsegment", F.col("row_num").cast("int"), F.col("rnk").cast("int"),
                    F.col("dense_rnk").cast("int"), ntile_of(F.col("row_num"), F.col("_n"), 4).alias("quartile"))


WINDOW_RANK_SQL = """
SELECT c_custkey, c_mktsegment,
  CAST(row_number() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC NULLS LAST) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC NULLS LAST) AS INTEGER) AS dense_rnk,
  CAST(ntile(4) OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS INTEGER) AS quartile
FROM customer
"""

SORT_PAGE = 3
SORT_PAGE_SIZE = 50


def sort_page_df(orders: DataFrame, page: int = SORT_PAGE, page_size: int = SORT_PAGE_SIZE) -> DataFrame:
    """One page under (o_orderdate desc nulls last, o_orderkey): a top-k with offset.

    Spark plans ``orderBy().offset().limit()`` as TakeOrderedAndProject, which
    keeps only the first page * page_size rows per partition; the positions
    are numbered over the page alone.
    """
    order = [F.col("o_orderdate").desc_nulls_last(), F.col("o_orderkey").asc()]
    skip = (page - 1) * page_size
    rows = orders.select("o_orderkey", "o_orderdate").orderBy(*order).offset(skip).limit(page_size)
    return rows.select((F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint")
                       .alias("position"), "o_orderkey", "o_orderdate")


def sort_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 3 (50 rows) of orders by date descending, then order key."""
    return sort_page_df(_t(spark, root, "orders"))


SORT_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY o_orderdate DESC NULLS LAST, o_orderkey) AS position,
         o_orderkey, o_orderdate FROM orders)
WHERE position BETWEEN 101 AND 150
"""


def set_ops(spark: SparkSession, root: str) -> DataFrame:
    """Customers of 1996 and 1997 orders compared as sets and bags in one aggregation.

    Counting each side per key gives every set and bag operation at once:
    intersect (both > 0), except (only A), intersect all (min), except all
    (A - B floored at 0).
    """
    o = _t(spark, root, "orders").filter(
        (F.col("o_orderdate") >= F.lit("1996-01-01").cast("timestamp_ntz")) & (F.col("o_orderdate") < F.lit("1998-01-01").cast("timestamp_ntz"))) \
        .select("o_custkey", F.year("o_orderdate").alias("_y"))
    n = o.groupBy("o_custkey").agg(F.count_if(F.col("_y") == 1996).alias("n_1996"),
                                   F.count_if(F.col("_y") == 1997).alias("n_1997"))
    return n.select("o_custkey", "n_1996", "n_1997",
                    ((F.col("n_1996") > 0) & (F.col("n_1997") > 0)).alias("in_both"),
                    ((F.col("n_1996") > 0) & (F.col("n_1997") == 0)).alias("only_1996"),
                    F.least("n_1996", "n_1997").alias("common_bag"),
                    F.greatest(F.col("n_1996") - F.col("n_1997"), F.lit(0)).alias("excess_1996"))


SET_OPS_SQL = """
SELECT o_custkey, n_1996, n_1997, n_1996 > 0 AND n_1997 > 0 AS in_both,
       n_1996 > 0 AND n_1997 = 0 AS only_1996, least(n_1996, n_1997) AS common_bag,
       greatest(n_1996 - n_1997, 0) AS excess_1996
FROM (SELECT o_custkey, count(*) FILTER (WHERE year(o_orderdate) = 1996) AS n_1996,
             count(*) FILTER (WHERE year(o_orderdate) = 1997) AS n_1997
      FROM orders WHERE year(o_orderdate) IN (1996, 1997) GROUP BY o_custkey)
"""


# ---------------------------------------------------------------- functions

def fn_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes and offsets of each order date."""
    o = _t(spark, root, "orders")
    d = F.to_date("o_orderdate")
    return o.select("o_orderkey", d.alias("order_date"), F.trunc(d, "month").alias("month_start"),
                    F.last_day(d).alias("month_end"), (F.weekday(d) + 1).alias("iso_weekday"),
                    F.add_months(d, 1).alias("plus_one_month"),
                    F.datediff(F.last_day(d), d).alias("days_to_month_end"),
                    F.quarter(d).alias("quarter"))


FN_DATE_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date,
       CAST(date_trunc('month', o_orderdate) AS DATE) AS month_start,
       last_day(CAST(o_orderdate AS DATE)) AS month_end,
       CAST(isodow(o_orderdate) AS INTEGER) AS iso_weekday,
       CAST(CAST(o_orderdate AS DATE) + INTERVAL 1 MONTH AS DATE) AS plus_one_month,
       CAST(last_day(CAST(o_orderdate AS DATE)) - CAST(o_orderdate AS DATE) AS INTEGER) AS days_to_month_end,
       CAST(quarter(o_orderdate) AS INTEGER) AS quarter
FROM orders
"""


def fn_math(spark: SparkSession, root: str) -> DataFrame:
    """Rounded values and null-safe ratios of line item amounts."""
    li = _t(spark, root, "lineitem")
    return li.select("l_orderkey", "l_linenumber",
                     F.round("l_extendedprice", 0).alias("price_rounded"),
                     F.floor("l_extendedprice").cast("double").alias("price_floor"),
                     F.pow("l_quantity", 2).alias("qty_squared"),
                     F.when(F.col("l_discount") != 0, F.col("l_tax") / F.col("l_discount"))
                     .alias("tax_per_discount"),
                     F.abs(F.col("l_discount") - F.col("l_tax")).alias("discount_gap"))


FN_MATH_SQL = """
SELECT l_orderkey, l_linenumber, round(l_extendedprice, 0) AS price_rounded,
       CAST(floor(l_extendedprice) AS DOUBLE) AS price_floor, l_quantity * l_quantity AS qty_squared,
       l_tax / nullif(l_discount, 0) AS tax_per_discount, abs(l_discount - l_tax) AS discount_gap
FROM lineitem
"""


def fn_array(spark: SparkSession, root: str) -> DataFrame:
    """Length, maximum and L2 norm of each vector, computed with higher-order functions."""
    e = _t(spark, root, "embeddings")
    arr = F.col("embedding")
    present = F.filter(arr, lambda x: x.isNotNull())
    sq = F.aggregate(present, F.lit(0.0).cast("double"),
                     lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return e.select("vec_id", F.when(arr.isNotNull(), F.size(arr)).alias("dims"),
                    F.array_max(arr).alias("max_value"),
                    F.when(arr.isNotNull(), F.sqrt(sq)).alias("l2_norm"))


FN_ARRAY_SQL = """
SELECT vec_id, CAST(len(embedding) AS INTEGER) AS dims, list_max(embedding) AS max_value,
       CASE WHEN embedding IS NOT NULL THEN
         sqrt(coalesce(list_sum(list_transform(list_filter(embedding, lambda x: x IS NOT NULL),
                                               lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))), 0)) END AS l2_norm
FROM embeddings
"""


def unpivot_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """The four numeric measures of each line item as rows (nulls kept)."""
    li = _t(spark, root, "lineitem")
    return unpivot_table(li, ["l_orderkey", "l_linenumber"],
                         ["l_quantity", "l_extendedprice", "l_discount", "l_tax"])


UNPIVOT_LINEITEM_SQL = """
SELECT l_orderkey, l_linenumber, 'l_quantity' AS measure, l_quantity AS value FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'l_extendedprice', l_extendedprice FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'l_discount', l_discount FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'l_tax', l_tax FROM lineitem
"""


# ---------------------------------------------------------------- files

def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities.

    Rows are tagged +1 and -1 and summed per distinct row (nulls group
    together): one aggregation, combined map-side, instead of two
    ``exceptAll`` passes.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_w")).unionByName(b.select(*cols, F.lit(-1).alias("_w")))
    return tagged.groupBy(*cols).agg(F.sum("_w").alias("_d")).filter(F.col("_d") != 0).isEmpty()


def roundtrip_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write orders as CSV, JSON and ORC, read each back with the declared schema, compare.

    Equality is an exact multiset comparison done by Spark (``same_multiset``),
    so nothing is collected; timestamps use a microsecond pattern in the text
    formats so no precision is lost.
    """
    out_dir = out_dir or work_dir(spark, "roundtrip")
    orders = _t(spark, root, "orders")
    ts_fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    results = []
    for fmt in ("csv", "json", "orc"):
        path = f"{out_dir}/{fmt}"
        w = orders.write.mode("error").format(fmt)
        r = spark.read.schema(ORDERS).format(fmt)
        if fmt == "csv":
            # Blanks at the ends and line breaks inside a value are part of it.
            text = {"header": True, "timestampNTZFormat": ts_fmt, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
            w, r = w.options(**text), r.options(**text, multiLine=True)
        elif fmt == "json":
            w = w.option("timestampNTZFormat", ts_fmt)
            r = r.option("timestampNTZFormat", ts_fmt)
        w.save(path)
        back = r.load(path)
        results.append((fmt, back.count(), same_multiset(orders, back)))
    return spark.createDataFrame(results, "format string, row_count bigint, same_rows boolean")


def write_partitioned(spark: SparkSession, root: str, year: int = 1997,
                      out_dir: str | None = None) -> DataFrame:
    """Write orders partitioned by order year, read back only ``year`` (partition pruning)."""
    out_dir = out_dir or work_dir(spark, "orders_by_year")
    orders = _t(spark, root, "orders")
    partitioned_writer(orders.withColumn("order_year", F.year("o_orderdate")), ["order_year"],
                       dynamic=False).parquet(out_dir)
    back = spark.read.schema(StructType(ORDERS.fields + [StructField("order_year", IntegerType())])) \
        .parquet(out_dir)
    return back.filter(F.col("order_year") == year).select(*ORDERS.fieldNames())


def write_partitioned_sql(year: int = 1997) -> str:
    return f"SELECT * FROM orders WHERE year(o_orderdate) = {year}"


WRITE_PARTITIONED_SQL = write_partitioned_sql()


# ---------------------------------------------------------------- more aggregation and window patterns

def agg_group_having(spark: SparkSession, root: str, min_lines: int = 100) -> DataFrame:
    """Count, sum, average, min and max per return flag, keeping flags with enough lines."""
    li = _t(spark, root, "lineitem")
    return li.groupBy("l_returnflag").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("l_quantity").alias("sum_qty"),
        F.avg("l_extendedprice").alias("avg_price"), F.min("l_discount").alias("min_discount"),
        F.max("l_discount").alias("max_discount")).filter(F.col("line_count") > min_lines)


AGG_GROUP_HAVING_SQL = """
SELECT l_returnflag, count(*) AS line_count, sum(l_quantity) AS sum_qty, avg(l_extendedprice) AS avg_price,
       min(l_discount) AS min_discount, max(l_discount) AS max_discount
FROM lineitem GROUP BY l_returnflag HAVING count(*) > 100
"""


def agg_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Order revenue by status and priority with every subtotal (CUBE) and its grouping id."""
    o = _t(spark, root, "orders").withColumn("_price", F.round("o_totalprice", 2).cast("decimal(18,2)"))
    return o.cube("o_orderstatus", "o_orderpriority").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("order_count"),
        F.sum("_price").cast("decimal(38,2)").alias("revenue"))


AGG_SUBTOTALS_SQL = """
SELECT o_orderstatus, o_orderpriority, CAST(grouping(o_orderstatus, o_orderpriority) AS INTEGER) AS grouping_id,
       count(*) AS order_count, CAST(sum(CAST(round(o_totalprice, 2) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM orders GROUP BY CUBE (o_orderstatus, o_orderpriority)
"""


def top_k_per_group(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` largest orders of each customer (a per-partition group limit runs before the shuffle)."""
    o = _t(spark, root, "orders").filter(F.col("o_custkey").isNotNull())
    w = Window.partitionBy("o_custkey").orderBy(F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey"))
    return o.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("o_custkey", "rank", "o_orderkey", "o_totalprice")


TOP_K_PER_GROUP_SQL = """
SELECT o_custkey, rank, o_orderkey, o_totalprice FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS rank
  FROM orders WHERE o_custkey IS NOT NULL) WHERE rank <= 3
"""


def window_offset(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next order of each customer, in (order date, order key) order.

    Positions within each customer come from the distributed ranking, and the
    neighbours are equi-joins on (customer, position -/+ 1), so a customer
    with a huge order history is not scanned by a single task.
    """
    o = _t(spark, root, "orders").filter(F.col("o_custkey").isNotNull()) \
        .select("o_orderkey", "o_custkey", "o_orderdate")
    pos = positions(o, ["o_custkey"], [F.col("o_orderdate").asc_nulls_first(), F.col("o_orderkey").asc()]) \
        .select("o_orderkey", "o_custkey", "o_orderdate", "_pos")
    prev = pos.select("o_custkey", (F.col("_pos") + 1).alias("_pos"), F.col("o_orderkey").alias("prev_orderkey"),
                      F.col("o_orderdate").alias("_prev_date"))
    nxt = pos.select("o_custkey", (F.col("_pos") - 1).alias("_pos"), F.col("o_orderkey").alias("next_orderkey"))
    out = pos.join(prev, ["o_custkey", "_pos"], "left").join(nxt, ["o_custkey", "_pos"], "left")
    return out.select("o_orderkey", "o_custkey", "prev_orderkey", "next_orderkey",
                      F.datediff(F.to_date("o_orderdate"), F.to_date("_prev_date")).alias("days_since_prev"))


WINDOW_OFFSET_SQL = """
SELECT o_orderkey, o_custkey,
  lag(o_orderkey) OVER w AS prev_orderkey, lead(o_orderkey) OVER w AS next_orderkey,
  CAST(CAST(o_orderdate AS DATE) - CAST(lag(o_orderdate) OVER w AS DATE) AS INTEGER) AS days_since_prev
FROM orders WHERE o_custkey IS NOT NULL
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey)
"""


def window_frames(spark: SparkSession, root: str) -> DataFrame:
    """Running total and trailing 30-day total of each customer's order prices.

    The running total is a month-bucketed scan; the trailing total is a range
    frame over per-(customer, day) sums, which hold at most one row per day.
    """
    o = _t(spark, root, "orders").filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()) \
        .select("o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("_day"),
                F.coalesce("o_totalprice", F.lit(0.0)).alias("_p"))
    o = o.withColumn("_month", (F.year("_day") * 12 + F.month("_day")).cast("bigint"))
    running = bucketed_running_sum(o, ["o_custkey"], "_month", ["_day", "o_orderkey"], "_p", out="running_total")
    daily = o.groupBy("o_custkey", "_day").agg(F.sum("_p").alias("_dp"))
    w = Window.partitionBy("o_custkey").orderBy(F.unix_date("_day")).rangeBetween(-29, 0)
    daily = daily.select("o_custkey", "_day", F.sum("_dp").over(w).alias("trailing_30d"))
    return running.join(daily, ["o_custkey", "_day"]).select("o_orderkey", "o_custkey", "running_total",
                                                            "trailing_30d")


WINDOW_FRAMES_SQL = """
WITH o AS (SELECT o_orderkey, o_custkey, CAST(o_orderdate AS DATE) AS d, coalesce(o_totalprice, 0.0) AS p
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL)
SELECT o_orderkey, o_custkey,
  sum(p) OVER (PARTITION BY o_custkey ORDER BY d, o_orderkey ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
  sum(p) OVER (PARTITION BY o_custkey ORDER BY d RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS trailing_30d
FROM o
"""


def fn_string(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and reformatted customer names and segments with built-in string functions."""
    c = _t(spark, root, "customer")
    name = F.trim("c_name")
    return c.select("c_custkey", F.upper(name).alias("name_upper"),
                    F.substring(name, 1, 8).alias("name_prefix"),
                    F.lpad(F.regexp_extract(name, r"([0-9]+)$", 1), 12, "0").alias("number_padded"),
                    F.regexp_replace(name, r"[^A-Za-z0-9]+", "_").alias("name_slug"),
                    F.concat_ws("/", F.lower("c_mktsegment"), F.col("c_nationkey").cast("string")).alias("segment_path"),
                    F.length(name).alias("name_length"))


FN_STRING_SQL = """
SELECT c_custkey, upper(trim(c_name)) AS name_upper, substring(trim(c_name), 1, 8) AS name_prefix,
       lpad(regexp_extract(trim(c_name), '([0-9]+)$', 1), 12, '0') AS number_padded,
       regexp_replace(trim(c_name), '[^A-Za-z0-9]+', '_', 'g') AS name_slug,
       concat_ws('/', lower(c_mktsegment), CAST(c_nationkey AS VARCHAR)) AS segment_path,
       CAST(length(trim(c_name)) AS INTEGER) AS name_length
FROM customer
"""


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month.

    Orders are reduced to one row per customer and month before anything else; months in
    which nobody of a cohort ordered have a row too.
    """
    months = read_table(spark, root, "orders").filter("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL") \
        .select("o_custkey", F.trunc(F.to_date("o_orderdate"), "month").alias("month")).distinct()
    first = months.groupBy("o_custkey").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.join(first, "o_custkey").groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.filter("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    span = F.months_between(months.agg(F.max("month")).scalar(), "cohort_month").cast("int")
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("months_since"))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS month FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT o_custkey, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS k, count(*) AS n FROM m JOIN f USING (o_custkey) GROUP BY 1, 2),
g AS (SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS k FROM s)
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS months_since, g.cohort_size, coalesce(a.n, 0) AS active_customers, coalesce(a.n, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.k = g.k
"""
