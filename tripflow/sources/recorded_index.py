"""A search index stub that replays recorded responses without contacting a live index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import TEXT
from tripflow.sources.layouts import record_layout
from tripflow.sources.search_index import (
    MAX_ATTEMPTS,
    document_id,
    is_accepted,
    is_retryable,
)
from tripflow.sources.tables import AppendTable
from tripflow.workspace import materialize


class RecordedIndex:
    """Replays ``schemas.INDEX_RESPONSE`` rows and stores accepted documents in ``content``."""

    def __init__(
        self, responses_df: DataFrame, path: str, attempts: int = MAX_ATTEMPTS
    ):
        self.content = AppendTable(
            responses_df.sparkSession, path, record_layout(document=TEXT)
        )
        self._responses = responses_df
        self._attempts = attempts

    def send(self, documents_df: DataFrame) -> DataFrame:
        """Apply each document's first non-retryable response. Missing responses are retryable."""
        is_terminal = F.col("attempt").between(1, self._attempts) & ~is_retryable(
            F.col("status")
        )
        first_response = F.min(F.struct("attempt", "status", "error_type")).alias(
            "reply"
        )
        responses_df = (
            self._responses.filter(is_terminal)
            .groupBy(document_id())
            .agg(first_response)
        )
        status = F.col("reply.status")
        rejection_reason = F.when(
            status.isNull(), f"not accepted in {self._attempts} attempts"
        ).when(~is_accepted(status), F.concat_ws(" ", status, "reply.error_type"))
        joined_df = documents_df.join(responses_df, "document_id", "left")
        results_df = materialize(
            joined_df.withColumn("refusal", rejection_reason).drop("reply")
        )
        self.content.append_new(results_df.filter(F.col("refusal").isNull()))
        return results_df
