"""Match streaming cart events to their payment events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.sources.lines import parse_valid_json
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import LOGS
from studylake.storage.versioned import UpsertTable
from studylake.streaming.job import ConsumerGroup, ResultQuery, TableJob

PAYMENT_WAIT_SECONDS = 30 * 60
_SLOT_SECONDS = 4 * PAYMENT_WAIT_SECONDS
_ORDER_KEY = ("orderid", "dn")


class CartStatus(TableJob):
    """Match each cart to its first payment within 30 minutes and mark unmatched carts as abandoned.

    State holds two sets of epoch seconds per order and two-hour time bucket, which bounds the state size per key.
    A payment is also assigned to the previous bucket if it could match carts there. Events may arrive in either order
    and arbitrarily late, which a watermarked stream-stream join wouldn't allow.
    """

    name = "cart_status"
    state = "large"

    def __init__(
        self, logs: RawLogs, group: ConsumerGroup, files_per_batch: int | None = None
    ):
        super().__init__(group)
        self.logs = logs
        self.files_per_batch = files_per_batch
        self.status = UpsertTable(
            group / self.name,
            "orderid string, dn string, cart_time timestamp",
            "pay_time timestamp, abandoned boolean",
        )

    def _seconds(self, log_name: str, output_column: str) -> DataFrame:
        lines_df = self.logs.line_stream(log_name, self.files_per_batch)
        events_df = parse_valid_json(
            lines_df, "raw_line", LOGS[log_name], [*_ORDER_KEY, "createtime"]
        ).dropna()
        return events_df.selectExpr(
            *_ORDER_KEY, f"unix_seconds(createtime) AS {output_column}"
        )

    def rows(self) -> DataFrame:
        carts_df = self._seconds("cart", "carted").withColumn(
            "slot", F.expr(f"floor(carted / {_SLOT_SECONDS})")
        )
        time_buckets = f"sequence(floor((paid - {PAYMENT_WAIT_SECONDS}) / {_SLOT_SECONDS}), floor(paid / {_SLOT_SECONDS}))"
        payments_df = self._seconds("course_pay", "paid").withColumn(
            "slot", F.explode(F.expr(time_buckets))
        )
        state_df = (
            carts_df.unionByName(payments_df, allowMissingColumns=True)
            .groupBy(*_ORDER_KEY, "slot")
            .agg(
                F.collect_set("carted").alias("carts"),
                F.collect_set("paid").alias("payments"),
            )
        )
        payments_in_window = f"filter(payments, paid -> paid >= carted AND paid <= carted + {PAYMENT_WAIT_SECONDS})"
        status_df = state_df.withColumn("carted", F.explode("carts")).selectExpr(
            *_ORDER_KEY,
            "timestamp_seconds(carted) AS cart_time",
            f"timestamp_seconds(array_min({payments_in_window})) AS pay_time",
        )
        return status_df.withColumn("abandoned", F.isnull("pay_time"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.status.update(batch_df, batch_id)

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {status}", {"status": self.status}
