"""Serve a stream of recommendation requests from the stored rankings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.values import finite_or_null, metric
from adrank.operators.events import dated, filter_by_dates
from adrank.operators.lookups import (
    RECOMMENDATION_COLUMNS,
    response_status,
    resolve_recommendation_requests,
)
from adrank.schemas import MODEL_LIST_KEYS
from adrank.sources.parquet import collect_distinct_dates
from adrank.streaming.runner import BatchPartitionedTable, run_foreach_batch

_RESPONSE_SCHEMA = (
    "request_id bigint, status int, advertiser_id string, model string, product_id string, "
    "ctr double, views bigint, date date"
)


@dataclass(frozen=True)
class RequestResponder:
    """Writes each response exactly once: the ranking rows, or one row with an error status."""

    rankings: DataFrame
    path: str

    def consume(self, requests: DataFrame) -> None:
        """Process the requests that have arrived since the last call."""
        run_foreach_batch(
            resolve_recommendation_requests(requests),
            self._answer,
            f"{self.path}/checkpoint",
        )

    def responses(self) -> DataFrame:
        """Return all response rows written so far."""
        return self._responses.read().drop("batch")

    def summary(self) -> DataFrame:
        """Return the status, row count and top-ranked product for each request."""
        is_rankable = (
            F.col("product_id").isNotNull() & finite_or_null(metric()).isNotNull()
        )
        # Bitwise NOT sorts views in descending order without risking overflow.
        sort_key = F.expr(
            "struct(-ctr AS ctr_order, ~views AS views_order, product_id)"
        )
        best_product = F.min(F.when(is_rankable, sort_key))["product_id"].alias(
            "best_product_id"
        )
        by_request = self.responses().groupBy("request_id", "status")
        return by_request.agg(
            F.expr("count_if(status = 200) AS row_count"), best_product
        )

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        """Write the responses for one batch, reading only the requested dates."""
        rankings = dated(
            filter_by_dates(self.rankings, collect_distinct_dates(requests) - {None})
        )
        status = response_status(F.col("model").isNull(), F.col("found"))
        responses = (
            requests.join(
                rankings.withColumn("found", F.lit(True)), MODEL_LIST_KEYS, "left"
            )
            .withColumns({"status": status, "model": F.col("spelling")})
            .select("request_id", "status", *RECOMMENDATION_COLUMNS)
        )
        self._responses.write(batch_id, responses)

    @property
    def _responses(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.rankings.sparkSession, f"{self.path}/responses", _RESPONSE_SCHEMA
        )
