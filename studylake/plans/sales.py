"""Course sales: carts joined to courses and payments, plus order and revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.ratios import sum_money
from studylake.operators.joins import Join, lookup_join, plain_join
from studylake.sources.logs import RecordSource

COURSE_KEY = ["courseid", "dt", "dn"]
ORDER_KEY = ["orderid", "dt", "dn"]
DETAIL_COLUMNS = """
    courseid coursename status pointlistid majorid chapterid chaptername edusubjectid edusubjectname teacherid
    teachername coursemanager money orderid cart_discount sellmoney cart_createtime pay_discount paymoney
    pay_createtime dt dn
""".split()
NUM_TOP_TEACHERS = 3


def carts_with_payments(
    carts: DataFrame, payments: DataFrame, join: Join = plain_join
) -> DataFrame:
    """Left join carts with a non-null ``dt`` to payments on order, day and site."""
    cart_details = carts.filter("dt IS NOT NULL").selectExpr(
        *ORDER_KEY,
        "courseid",
        "discount AS cart_discount",
        "sellmoney",
        "createtime AS cart_createtime",
    )
    payment_details = payments.selectExpr(
        *ORDER_KEY,
        "discount AS pay_discount",
        "paymoney",
        "createtime AS pay_createtime",
    )
    return join(cart_details, payment_details, ORDER_KEY, "left")


def with_courses(
    orders: DataFrame, courses: DataFrame, join: Join = plain_join
) -> DataFrame:
    """Build the sales detail by left joining :func:`carts_with_payments` output to courses on course, day and site."""
    course_details = courses.select(
        *[name for name in courses.columns if name in DETAIL_COLUMNS]
    )
    return join(orders, course_details, COURSE_KEY, "left").selectExpr(*DETAIL_COLUMNS)


def _course_orders(source: RecordSource) -> DataFrame:
    """Return each day's distinct course and order pairs, with the sum of distinct same-day payments as ``paid``.

    Revenue counts duplicate records once, so both logs are deduplicated before the join, which avoids fan-out.
    """
    carts = (
        source.records("cart", "courseid", *ORDER_KEY)
        .filter("dt IS NOT NULL")
        .distinct()
    )
    payments = source.records(
        "course_pay", *ORDER_KEY, "paymoney", "createtime"
    ).filter("paymoney IS NOT NULL")
    payment_totals = (
        payments.distinct().groupBy(*ORDER_KEY).agg(F.sum("paymoney").alias("paid"))
    )
    return carts.join(payment_totals, ORDER_KEY, "left")


def revenue_per_course(source: RecordSource) -> DataFrame:
    """Compute order counts, same-day payment rate and revenue per course and day."""
    orders_by_course = _course_orders(source).groupBy(*COURSE_KEY)
    totals = orders_by_course.agg(
        F.count("orderid").alias("orders"),
        F.count("paid").alias("paid_orders"),
        F.try_divide(F.count("paid"), F.count("orderid")).alias("pay_rate"),
        sum_money("paid").alias("revenue"),
    )
    courses = source.records("sale_course", *COURSE_KEY, "coursename")
    course_names = courses.groupBy(*COURSE_KEY).agg(
        F.max("coursename").alias("coursename")
    )
    return totals.join(course_names, COURSE_KEY, "left").selectExpr(
        "courseid",
        "coursename",
        "orders",
        "paid_orders",
        "pay_rate",
        "revenue",
        "dt",
        "dn",
    )


def top_teachers(source: RecordSource, limit: int = NUM_TOP_TEACHERS) -> DataFrame:
    """Return the top teachers by revenue per site and subject, including ties, with their revenue share."""
    teacher_key = ["dn", "edusubjectid", "teacherid"]
    course_teachers = (
        source.records("sale_course", "courseid", "dt", *teacher_key)
        .dropna()
        .distinct()
    )
    paid_orders = lookup_join(
        _course_orders(source).filter("paid IS NOT NULL"), course_teachers, COURSE_KEY
    )
    revenues = (
        paid_orders.select(*teacher_key, "dt", "orderid", "paid")
        .distinct()
        .groupBy(*teacher_key)
        .agg(
            F.count_distinct("orderid").alias("paid_orders"),
            sum_money("paid").alias("revenue"),
        )
    )
    subject_window = Window.partitionBy("dn", "edusubjectid")
    return revenues.withColumns(
        {
            "revenue_share": F.try_divide(
                F.col("revenue").cast("double"), F.sum("revenue").over(subject_window)
            ),
            "rk": F.dense_rank().over(subject_window.orderBy(F.desc("revenue"))),
        }
    ).filter(F.col("rk") <= limit)


def reconcile_orders(source: RecordSource) -> DataFrame:
    """Reconcile each order against its payments across all days, after dropping exact duplicate records."""
    carts = source.records("cart").withColumn("is_cart", F.lit(True))
    payments = source.records("course_pay").withColumn("is_cart", F.lit(False))
    records = (
        carts.unionByName(payments, allowMissingColumns=True)
        .dropna(subset=["orderid", "dn"])
        .distinct()
    )
    orders = records.groupBy("orderid", "dn").agg(
        F.expr("count_if(is_cart) AS carts"),
        F.expr("count_if(NOT is_cart) AS payments"),
        F.expr(
            "CAST(min(sellmoney - coalesce(discount, 0)) AS DECIMAL(20,4)) AS amount_due"
        ),
        F.expr("CAST(sum(paymoney) AS DECIMAL(20,4)) AS amount_paid"),
        F.expr("collect_set(if(is_cart, dt, NULL)) AS cart_days"),
        F.expr("max(if(is_cart, NULL, dt)) AS payment_day"),
    )
    outcome_expr = """CASE WHEN carts = 0 THEN 'no_cart'
                      WHEN payments = 0 THEN 'unpaid'
                      WHEN payments > 1 THEN 'paid_twice'
                      WHEN (amount_due = amount_paid) IS NOT TRUE THEN 'amount_differs'
                      WHEN array_contains(cart_days, payment_day) THEN 'ok'
                      ELSE 'other_day' END AS outcome"""
    return orders.selectExpr(
        "orderid", "dn", "carts", "payments", "amount_due", "amount_paid", outcome_expr
    )
