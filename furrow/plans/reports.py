"""Gold business reports over silver tables.

Inputs: ``a`` addresses, ``o`` orders, ``c`` customers, ``od`` order details,
``i`` items, ``mc`` metropolitan cities, ``cap`` state capitals. Joins are
inner on the natural keys unless stated, and a join is kept even when it
adds no column because it drops orphans. Aggregations are partial before the
shuffle; per-group totals are joined back from a group-by rather than taken
with a window over a possibly hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.dates import delivery_days, week_start
from furrow.operators.lists import sorted_id_lists


def _orders_at(a: DataFrame, o: DataFrame) -> DataFrame:
    """Orders joined to their delivery address (columns of both, address prefixed a_).

    Orders from :func:`place_orders` are joined already.
    """
    if "a_city" in o.columns:
        return o
    addr = a.select(F.col("id").alias("a_id"), F.col("city").alias("a_city"),
                    F.col("state").alias("a_state"), F.col("country").alias("a_country"),
                    F.col("addressline").alias("a_addressline"),
                    F.col("created_on").alias("a_created_on"))
    return o.join(addr, o["address_id"] == addr["a_id"])


def place_orders(a: DataFrame, o: DataFrame) -> DataFrame:
    """Orders with the city and state of their address, to be stored and given to several reports as ``o``.

    They lack the address line, so :func:`orders_by_address` and the order details take plain orders.
    """
    return _orders_at(a, o).select("id", "customer_id", "created_on", "delivered_on", "a_city", "a_state")


def _with_customer(df: DataFrame, c: DataFrame) -> DataFrame:
    cust = c.select(F.col("id").alias("c_id"), F.col("type").alias("c_type"),
                    F.col("status").alias("c_status"), F.col("created_on").alias("c_created_on"))
    return df.join(cust, df["customer_id"] == cust["c_id"])


def vip_customers_by_city(a: DataFrame, o: DataFrame, c: DataFrame,
                          by_state: bool = False) -> DataFrame:
    """city, total_vip_customers: distinct customers with status exactly VIP who
    ordered to each city name (same-named cities of different states merge).
    With ``by_state`` the groups are (state, city) and a state column leads."""
    vip = c.filter(F.col("status") == "VIP")
    rows = _with_customer(_orders_at(a, o), vip)
    keys = [F.col("a_state").alias("state")] if by_state else []
    return (rows.groupBy(*keys, F.col("a_city").alias("city"))
            .agg(F.count_distinct("c_id").alias("total_vip_customers")))


def approx_vip_customers_by_city(a: DataFrame, o: DataFrame, c: DataFrame,
                                 rsd: float = 0.01) -> DataFrame:
    """city, approx_vip_customers: HyperLogLog++ estimate of the distinct VIP
    customers per city, for order volumes where exact distinct counting is
    too costly. Relative standard error ``rsd``."""
    vip = c.filter(F.col("status") == "VIP")
    rows = _with_customer(_orders_at(a, o), vip)
    return (rows.groupBy(F.col("a_city").alias("city"))
            .agg(F.approx_count_distinct("c_id", rsd).alias("approx_vip_customers")))


def top_vip_cities(vip_by_city: DataFrame, k: int = 5) -> DataFrame:
    """Rows of the VIP count with dense rank <= k (highest first); ties can add rows.

    The rank filter lets Spark keep only the top ranks per partition before the
    final ranking (window group limit), so the single ranking task sees few rows.
    """
    w = Window.orderBy(F.col("total_vip_customers").desc())
    return (vip_by_city.withColumn("rank", F.dense_rank().over(w))
            .filter(F.col("rank") <= k)
            .select("city", "total_vip_customers", F.col("rank").cast("int").alias("rank")))


def dashboard_top_cities(vip_by_city: DataFrame, k: int = 5) -> DataFrame:
    """Exactly the first k cities by VIP count desc, then city ascending (binary)."""
    return (vip_by_city.orderBy(F.col("total_vip_customers").desc(), F.col("city").asc())
            .limit(k))


def orders_by_address(a: DataFrame, o: DataFrame) -> DataFrame:
    """addressline, total_orders: distinct orders per exact line text."""
    return (_orders_at(a, o).groupBy(F.col("a_addressline").alias("addressline"))
            .agg(F.count_distinct("id").alias("total_orders")))


def customers_by_type(c: DataFrame) -> DataFrame:
    """type, Regulars, Vips, Total with a grand-total row labelled Total."""
    return (c.rollup("type")
            .agg(F.count_if(F.col("status") == "Regular").alias("Regulars"),
                 F.count_if(F.col("status") == "VIP").alias("Vips"),
                 F.count("id").alias("Total"))
            .select(F.coalesce(F.col("type"), F.lit("Total")).alias("type"),
                    "Regulars", "Vips", "Total"))


def customers_rollup(c: DataFrame) -> DataFrame:
    """type, status, total with per-type subtotals (status NULL) and a grand total."""
    return c.rollup("type", "status").agg(F.count(F.lit(1)).alias("total"))


def customer_ids_by_segment(c: DataFrame) -> DataFrame:
    """type, status, ids ascending. A group's list is one value and must fit in a task."""
    return sorted_id_lists(c, ["type", "status"], "id", "ids")


def low_activity_affiliates(a: DataFrame, o: DataFrame, c: DataFrame,
                            threshold: int = 5) -> DataFrame:
    """customer_id, customer_status of Affiliates with orders but no Monday-based
    week of ``threshold`` or more orders."""
    # Orders are counted before the join, so a customer with many orders joins as one row.
    peaks = (_orders_at(a, o).groupBy("customer_id", week_start("created_on").alias("week"))
             .agg(F.count(F.lit(1)).alias("orders"))
             .groupBy("customer_id").agg(F.max("orders").alias("peak")).filter(F.col("peak") < threshold))
    return (_with_customer(peaks, c.filter(F.col("type") == "Affiliate"))
            .select("customer_id", F.col("c_status").alias("customer_status")))


def vip_coupons(a: DataFrame, o: DataFrame, c: DataFrame, mc: DataFrame,
                amount: int = 5) -> DataFrame:
    """customer_id, total_coupon_amount = amount x distinct orders of VIP
    customers delivered to a metropolitan (city, state)."""
    vip = c.filter(F.col("status") == "VIP")
    metro = mc.select(F.col("city").alias("a_city"), F.col("state").alias("a_state")).distinct()
    coupons = (_orders_at(a, o).join(metro, ["a_city", "a_state"], "left_semi").groupBy("customer_id")
               .agg((F.count_distinct("id") * F.lit(amount)).cast("long").alias("total_coupon_amount")))
    return _with_customer(coupons, vip).select("customer_id", "total_coupon_amount")


def city_delivery_stats(a: DataFrame, o: DataFrame) -> DataFrame:
    """state, city, avg_delivery_day (order-weighted), avg_orders_per_day (over
    days with orders); both rounded half up to 2 places."""
    rows = _orders_at(a, o).withColumn("days", delivery_days("created_on", "delivered_on"))
    daily = (rows.groupBy(F.col("a_state").alias("state"), F.col("a_city").alias("city"),
                          F.to_date("created_on").alias("day"))
             .agg(F.sum("days").alias("days"), F.count(F.lit(1)).alias("orders")))
    return (daily.groupBy("state", "city")
            .agg(F.round(F.sum("days") / F.sum("orders"), 2).alias("avg_delivery_day"),
                 F.round(F.avg("orders"), 2).alias("avg_orders_per_day")))


def avg_delivery_by_city(a: DataFrame, o: DataFrame) -> DataFrame:
    """city, avg_delivery_day (unrounded mean calendar days, states merged)."""
    rows = _orders_at(a, o).withColumn("days", delivery_days("created_on", "delivered_on"))
    return rows.groupBy(F.col("a_city").alias("city")).agg(
        F.avg("days").cast("double").alias("avg_delivery_day"))


def _delay_measures(days_over: int):
    delayed = F.count_if(F.col("days") > days_over)
    total = F.count(F.lit(1))
    return delayed, total


def delays_by_order_type(a: DataFrame, o: DataFrame, mc: DataFrame, days: int = 7) -> DataFrame:
    """order_type (Metropolitan/Regional), total_delayed_orders, total_orders,
    delayed_percentage. Left join to the lookup: an order whose city is listed
    twice counts twice, as the joined rows do."""
    metro = mc.select(F.col("city").alias("a_city"), F.col("state").alias("a_state"),
                      F.lit(True).alias("is_metro"))
    rows = (_orders_at(a, o).join(metro, ["a_state", "a_city"], "left")
            .withColumn("days", delivery_days("created_on", "delivered_on"))
            .withColumn("order_type", F.when(F.col("is_metro").isNotNull(), "Metropolitan")
                        .otherwise("Regional")))
    delayed, total = _delay_measures(days)
    return (rows.groupBy("order_type")
            .agg(delayed.alias("total_delayed_orders"), total.alias("total_orders"))
            .withColumn("delayed_percentage",
                        F.round(F.lit(100.0) * F.col("total_delayed_orders") / F.col("total_orders"), 2)))


def delays_by_customer_type(o: DataFrame, c: DataFrame, days: int = 7) -> DataFrame:
    """type, 7days_cnt, cnt, perc: delayed orders per customer type."""
    rows = _with_customer(o, c).withColumn("days", delivery_days("created_on", "delivered_on"))
    delayed, total = _delay_measures(days)
    return (rows.groupBy(F.col("c_type").alias("type"))
            .agg(delayed.alias("7days_cnt"), total.alias("cnt"))
            .withColumn("perc", F.round(F.lit(100.0) * F.col("7days_cnt") / F.col("cnt"), 2)))


def capital_vs_state_orders(a: DataFrame, o: DataFrame, cap: DataFrame) -> DataFrame:
    """state, city, total_orders, total_orders_by_state for state capitals; the
    state total is taken over all cities before keeping capitals."""
    per_city = (_orders_at(a, o).groupBy(F.col("a_state").alias("state"), F.col("a_city").alias("city"))
                .agg(F.count(F.lit(1)).alias("total_orders")))
    per_state = per_city.groupBy("state").agg(F.sum("total_orders").alias("total_orders_by_state"))
    capitals = cap.select("state", "city")
    return (per_city.join(capitals, ["state", "city"], "left_semi")
            .join(per_state, "state")
            .select("state", "city", "total_orders", F.col("total_orders_by_state").cast("long")))


def order_lines_full(o: DataFrame, od: DataFrame, i: DataFrame, c: DataFrame, a: DataFrame,
                     mc: DataFrame, cap: DataFrame) -> DataFrame:
    """Every order line with item, customer and delivery details, the line
    total, the order total over the order's output rows, and metropolitan and
    capital flags (left joins; repeated lookup rows repeat lines)."""
    lines = od.select("order_id", "item_id", "quantity")
    items = i.select(F.col("id").alias("i_id"), "descriptions", "price")
    metro = mc.select(F.col("city").alias("a_city"), F.col("state").alias("a_state"),
                      F.lit(True).alias("__mc"))
    capitals = cap.select(F.col("city").alias("a_city"), F.col("state").alias("a_state"),
                          F.lit(True).alias("__cap"))
    rows = (_with_customer(_orders_at(a, o), c)
            .join(lines, F.col("id") == F.col("order_id"))
            .join(items, F.col("item_id") == F.col("i_id"))
            .join(metro, ["a_state", "a_city"], "left")
            .join(capitals, ["a_state", "a_city"], "left")
            .withColumn("total_item_price", F.col("price") * F.col("quantity")))
    # The order total over the order's own output rows: one pass, each window
    # partition holds the lines of one order.
    rows = rows.withColumn("total_order_price",
                           F.sum("total_item_price").over(Window.partitionBy("order_id")))
    return rows.select(
        "order_id", F.col("created_on").alias("order_created_on"),
        F.col("descriptions").alias("item_description"), F.col("price").alias("item_price"),
        F.col("quantity").alias("item_quantity"), "total_item_price", "total_order_price",
        "customer_id", F.col("c_type").alias("customer_type"),
        F.col("c_status").alias("customer_status"),
        F.col("a_addressline").alias("delivery_addressline"), F.col("a_city").alias("delivery_city"),
        F.col("a_state").alias("delivery_state"), F.col("a_country").alias("delivery_country"),
        F.col("__mc").isNotNull().alias("is_city_metropolitan"),
        F.col("__cap").isNotNull().alias("is_city_state_capital"))


def _first_order_with_lines(o: DataFrame, od: DataFrame, i: DataFrame, c: DataFrame, a: DataFrame,
                            width: int = 1000) -> int | None:
    """The smallest order id with joined lines, or None.

    Looked for in ever wider ranges of ids, so lines are read and summed only
    as far as the first such order.
    """
    ids = o.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    start = ids["low"]
    while start is not None and start <= ids["high"]:
        end = min(start + width - 1, ids["high"])
        orders, lines = o.filter(F.col("id").between(start, end)), od.filter(F.col("order_id").between(start, end))
        found = (orders.join(lines, orders["id"] == lines["order_id"]).join(i, lines["item_id"] == i["id"])
                 .join(c, orders["customer_id"] == c["id"]).join(a, orders["address_id"] == a["id"])
                 .agg(F.min(orders["id"]).alias("m")).first()["m"])
        if found is not None:
            return found
        start, width = end + 1, width * 10
    return None


def order_detail(o: DataFrame, od: DataFrame, i: DataFrame, c: DataFrame, a: DataFrame,
                 mc: DataFrame, cap: DataFrame, order_id: int | None = None) -> DataFrame:
    """The full lines of one order; by default the smallest order id with lines.

    The id filter is applied to the inputs, so it reaches the Parquet scans of
    orders and order lines.
    """
    if order_id is None:
        order_id = _first_order_with_lines(o, od, i, c, a)
    if order_id is None:
        return order_lines_full(o, od, i, c, a, mc, cap).limit(0)
    return order_lines_full(o.filter(F.col("id") == order_id),
                            od.filter(F.col("order_id") == order_id), i, c, a, mc, cap)


def order_header(o: DataFrame, a: DataFrame, c: DataFrame, order_id: int | None = None) -> DataFrame:
    """One order with its order, address and customer columns prefixed o_, a_, c_;
    by default the lowest joined order id."""
    rows = _with_customer(_orders_at(a, o), c)
    cols = [F.col("id").alias("o_id"), F.col("customer_id").alias("o_customer_id"),
            F.col("created_on").alias("o_created_on"), F.col("address_id").alias("o_address_id"),
            F.col("delivery_date").alias("o_delivery_date"),
            F.col("delivered_on").alias("o_delivered_on"),
            "a_created_on", "a_city", "a_state", "a_country", "a_addressline",
            "c_type", "c_status", "c_created_on"]
    if order_id is not None:
        return rows.filter(F.col("id") == order_id).select(*cols)
    return rows.select(*cols).orderBy("o_id").limit(1)


def _monthly(a: DataFrame, o: DataFrame) -> DataFrame:
    return _orders_at(a, o).select(
        F.col("a_state").alias("state"), F.year("created_on").alias("order_year"),
        F.month("created_on").alias("order_month"), "id")


def monthly_order_ids_by_state(a: DataFrame, o: DataFrame) -> DataFrame:
    """state, order_year, order_month, order_ids ascending (each order once)."""
    return sorted_id_lists(_monthly(a, o), ["state", "order_year", "order_month"], "id",
                           "order_ids")


def monthly_order_counts_by_state(a: DataFrame, o: DataFrame) -> DataFrame:
    """state, order_year, order_month, total_orders."""
    return (_monthly(a, o).groupBy("state", "order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("total_orders")))


def affiliate_order_counts(o: DataFrame, c: DataFrame) -> DataFrame:
    """customer_id, total_order for Affiliates with at least one order."""
    aff = c.filter(F.col("type") == "Affiliate")
    counts = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_order"))
    return _with_customer(counts, aff).select("customer_id", "total_order")


def _daily_with_totals(daily: DataFrame, key: str) -> DataFrame:
    """Add total_orders (number of delivery days) and all_time_orders per key.

    ``daily`` has one row per key and day, so a key's window stays small.
    """
    whole = Window.partitionBy(key)
    return daily.filter(F.col(key).isNotNull()).select(
        "*", F.count(F.lit(1)).over(whole).alias("total_orders"),
        F.sum("daily_total_orders").over(whole).alias("all_time_orders"))


def customer_deliveries(o: DataFrame, c: DataFrame) -> DataFrame:
    """id, delivered_on, daily_total_orders, total_orders (delivery days),
    all_time_orders per customer."""
    daily = o.groupBy("customer_id", "delivered_on").agg(F.count(F.lit(1)).alias("daily_total_orders"))
    daily = _with_customer(daily, c).select(F.col("c_id").alias("id"), "delivered_on", "daily_total_orders")
    return _daily_with_totals(daily, "id").select(
        "id", "delivered_on", "daily_total_orders", "total_orders",
        F.col("all_time_orders").cast("long"))


def daily_orders_by_city(a: DataFrame, o: DataFrame) -> DataFrame:
    """city, delivered_on, daily_total_orders (states merged)."""
    return (_orders_at(a, o).groupBy(F.col("a_city").alias("city"), "delivered_on")
            .agg(F.count(F.lit(1)).alias("daily_total_orders")))


def daily_orders_by_city_totals(a: DataFrame, o: DataFrame) -> DataFrame:
    """daily_orders_by_city plus total_orders (delivery days) and all_time_orders per city."""
    return _daily_with_totals(daily_orders_by_city(a, o), "city").select(
        "city", "delivered_on", "daily_total_orders", "total_orders",
        F.col("all_time_orders").cast("long"))


def delivery_days_quantiles(a: DataFrame, o: DataFrame, accuracy: int = 10000) -> DataFrame:
    """state, orders, p50_days, p90_days: approximate percentiles of delivery
    days (rank error at most 1/accuracy of the state's orders)."""
    rows = _orders_at(a, o).withColumn("days", delivery_days("created_on", "delivered_on"))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (rows.groupBy(F.col("a_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("state", "orders", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))


def customer_order_lists(o: DataFrame, c: DataFrame, period: tuple[dt.date, dt.date]) -> DataFrame:
    """customer_id, customer_type, total_orders, order_ids, period_orders and
    period_order_ids: each customer's orders, and those delivered in ``period``
    (both days included). Lists ascend; customers without orders are left out."""
    lists = sorted_id_lists(o, ["customer_id"], "id", "order_ids",
                            only={"period_order_ids": F.col("delivered_on").between(*period)})
    return _with_customer(lists, c).select(
        "customer_id", F.col("c_type").alias("customer_type"),
        F.size("order_ids").cast("long").alias("total_orders"), "order_ids",
        F.size("period_order_ids").cast("long").alias("period_orders"), "period_order_ids")


def city_day_order_lists(a: DataFrame, o: DataFrame) -> DataFrame:
    """city, delivered_on, total_orders, order_ids ascending (states merged)."""
    rows = _orders_at(a, o).select(F.col("a_city").alias("city"), "delivered_on", "id")
    return (sorted_id_lists(rows, ["city", "delivered_on"], "id", "order_ids")
            .select("city", "delivered_on", F.size("order_ids").cast("long").alias("total_orders"),
                    "order_ids"))


def delivery_promises(a: DataFrame, snapshot: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How promised delivery days from ``first`` to ``last`` were kept, per state and month.

    Takes the shop's order ``snapshot``, since silver lacks undelivered orders.
    Output: state (NULL without a silver address), promised_month,
    promised_orders, on_time, late, overdue (not delivered), on_time_share and
    avg_days_late over the late orders. Orders are summed per address before
    the join, so an address with many orders joins as a few rows.
    """
    days_late = F.datediff("deliveredOn", "deliveryDate")
    sums = ["promised_orders", "on_time", "late", "overdue", "days_late"]
    per_address = (snapshot.filter(F.col("deliveryDate").between(first, last))
                   .groupBy("addressId", F.trunc("deliveryDate", "month").alias("promised_month"))
                   .agg(F.count(F.lit(1)).alias("promised_orders"), F.count_if(days_late <= 0).alias("on_time"),
                        F.count_if(days_late > 0).alias("late"),
                        F.count_if(F.col("deliveredOn").isNull()).alias("overdue"),
                        F.sum(F.greatest(days_late, F.lit(0))).alias("days_late")))
    states = a.select(F.col("id").alias("addressId"), "state")
    return (per_address.join(states, "addressId", "left").groupBy("state", "promised_month")
            .agg(*[F.sum(c).alias(c) for c in sums])
            .select("state", "promised_month", *sums[:4],
                    (F.col("on_time") / F.col("promised_orders")).alias("on_time_share"),
                    F.try_divide("days_late", "late").alias("avg_days_late")))
