"""Delivering documents to an outside search index in the common ``_bulk`` format.

A destination takes rows with a ``document_id`` and a JSON ``document``, and returns them with a
``refusal`` that is null for the accepted ones. Ids make every retry replace, never duplicate.
"""

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import RECORD_KEY, TEXT, struct

# Tasks carry this module's classes with them, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_INDEX = "taxi_rides"
MAX_ATTEMPTS = 4

Transport = Callable[[urllib.request.Request], tuple[int, bytes]]


class SearchIndex(Protocol):
    """A destination for documents."""

    def send(self, documents: DataFrame) -> DataFrame:
        """``documents`` with their ``refusal``; all are sent by the time that is computed."""


class IndexUnavailableError(RuntimeError):
    """The index failed for a reason other than a document's content."""


def http_transport(request: urllib.request.Request) -> tuple[int, bytes]:
    """The status and body of the response to a request. A broken connection counts as a 503."""
    try:
        with urllib.request.urlopen(request, timeout=120) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()
    except OSError as error:
        return HTTPStatus.SERVICE_UNAVAILABLE, str(error).encode()


def document_id() -> Column:
    """The id of a record's document in the index."""
    return F.concat_ws("-", *RECORD_KEY).alias("document_id")


def is_accepted(status: int | Column) -> bool | Column:
    """Whether an HTTP status says that a document was stored."""
    return (status >= 200) & (status < 300)


def is_retryable(status: int | Column) -> bool | Column:
    """Whether an HTTP status says that the index was busy or failed, so a retry may help."""
    return (status == 429) | (status >= 500)


@dataclass(frozen=True)
class HttpIndex:
    """An index behind a bulk API, which every task calls for its own documents.

    A document that the index is too busy for is sent again after a growing pause, and refused when
    the attempts run out. Any other error refuses it at once. An index that answers for no single
    document, because it is down or locked, raises ``IndexUnavailableError`` instead.
    """

    url: str
    name: str = DEFAULT_INDEX
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    bulk_size: int = 1_000
    attempts: int = MAX_ATTEMPTS
    first_pause_seconds: float = 1.0
    transport: Transport = http_transport

    def send(self, documents: DataFrame) -> DataFrame:
        self.create_if_absent()
        return documents.mapInPandas(
            self._send_batches, struct(documents.schema, refusal=TEXT)
        )

    def create_if_absent(self) -> None:
        """Create the index, with the two locations declared as points so that maps can use them."""
        if self._call("HEAD")[0] == HTTPStatus.OK:
            return
        points = dict.fromkeys(
            ("client_location", "driver_location"), {"type": "geo_point"}
        )
        status, body = self._call(
            "PUT", json.dumps({"mappings": {"properties": points}})
        )
        if status != HTTPStatus.OK and b"already_exists" not in body:
            raise IndexUnavailableError(
                f"cannot create index {self.name}: {status} {body!r}"
            )

    def send_bulk(self, documents: Mapping[str, str]) -> dict[str, str]:
        """Deliver documents by id, and return the reason for each one that is refused."""
        refusals, answers = {}, None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            if (answers := self._post(documents)) is None:
                continue
            for key, answer in answers.items():
                refusals[key] = f"{answer['status']} {json.dumps(answer.get('error'))}"
                if is_accepted(answer["status"]):
                    del refusals[key]
            postponed = (
                key for key, answer in answers.items() if is_retryable(answer["status"])
            )
            if not (documents := {key: documents[key] for key in postponed}):
                break
        if answers is None:
            raise IndexUnavailableError(
                f"index {self.name} is down after {self.attempts} attempts"
            )
        return refusals

    def _send_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), self.bulk_size):
                bulk = batch.iloc[start : start + self.bulk_size]
                refusals = self.send_bulk(
                    dict(zip(bulk["document_id"], bulk["document"]))
                )
                yield bulk.assign(
                    refusal=[refusals.get(key) for key in bulk["document_id"]]
                )

    def _post(self, documents: Mapping[str, str]) -> dict[str, dict] | None:
        lines = (
            f"{json.dumps({'index': {'_id': document_id}})}\n{document}\n"
            for document_id, document in documents.items()
        )
        status, body = self._call("POST", "".join(lines), "/_bulk")
        if is_retryable(status):
            return None
        if status != HTTPStatus.OK:
            raise IndexUnavailableError(f"index {self.name} answered {status} {body!r}")
        answers = (item["index"] for item in json.loads(body)["items"])
        return dict(zip(documents, answers, strict=True))

    def _call(self, method: str, body: str = "", action: str = "") -> tuple[int, bytes]:
        address = f"{self.url.rstrip('/')}/{self.name}{action}"
        content_type = "application/x-ndjson" if action else "application/json"
        headers = {"Content-Type": content_type, **self.headers}
        request = urllib.request.Request(
            address, body.encode() or None, headers, method=method
        )
        return self.transport(request)


@dataclass(frozen=True)
class BulkFileIndex:
    """A folder of bulk files, for an index that the cluster cannot reach and that loads them."""

    path: str
    name: str = DEFAULT_INDEX

    def send(self, documents: DataFrame) -> DataFrame:
        target = F.struct(
            F.lit(self.name).alias("_index"), F.col("document_id").alias("_id")
        )
        action = F.to_json(F.struct(target.alias("index")))
        documents.select(F.concat_ws("\n", action, "document")).write.mode(
            "append"
        ).text(self.path)
        return documents.withColumn("refusal", F.lit(None).cast(TEXT))
