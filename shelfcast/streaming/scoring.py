"""Score streaming forecast requests with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.jobs.forecast import FinalModel
from shelfcast.storage.batched import BatchedTables, TableLayout
from shelfcast.streaming.maintained import IncrementalTables

REQUEST_DAY = "unix_seconds(requested_at) DIV 86400"
DAYS_PER_PARTITION = 30


class ResponseStore(IncrementalTables):
    """Stores responses to scored and rejected requests, using a model pinned at initialization.

    A retried request keeps its `requested_at`, so deduplication only checks responses for that day.
    """

    layouts = {
        "answers": TableLayout(
            "request_id bigint, status string, forecast_date date, predicted_demand_kg double,"
            " requested_at timestamp, model_version string, request_day bigint",
            partition=f"request_day DIV {DAYS_PER_PARTITION}",
            day="request_day",
        )
    }

    def __init__(self, model: FinalModel, folder: str):
        super().__init__(model.experiment.spark, folder)
        self.model = model

    def update(self, tables: BatchedTables, batch_df: DataFrame, batch_id: int) -> None:
        day_column = {"request_day": F.expr(REQUEST_DAY)}
        new_requests_df = tables.unseen(
            "answers", batch_df.distinct().withColumns(day_column), ["request_id"]
        )
        tables.append(
            "answers", self.model.answer(new_requests_df).withColumns(day_column)
        )

    def answers(self) -> DataFrame:
        return self.tables().read("answers").drop("request_day")
