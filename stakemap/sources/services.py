"""Clients for remote services, such as geocoders, that map a DataFrame of requests to responses."""

import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stakemap.operators.joins import null_safe_join
from stakemap.operators.ranking import last_by
from stakemap.sources.shipping import ship_package

# A service returns the request rows with RESPONSE_COLUMNS appended.
Service = Callable[[DataFrame], DataFrame]
RESPONSE_COLUMNS = ("requested_at", "http_status", "body")

# Sentinel status for a timeout or connection failure.
STATUS_UNREACHABLE = 599
# Sentinel status for a request whose task failed. It may have been sent, so it is not retried.
STATUS_LOST = 999


def send_request(
    request: urllib.request.Request, timeout: float
) -> tuple[int, str | None]:
    """Send a request and return the status and body. Failures return a status instead of raising."""
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return STATUS_UNREACHABLE, None


@dataclass(frozen=True)
class HttpService:
    """Calls a web service from the executors, once per request row.

    ``parameters`` maps the service's parameter names to request columns, ``constants`` are sent
    with every call, and ``headers`` carry the credentials. ``calls_per_second`` is the rate limit
    across all tasks. Materialize the result before using it, or recomputation repeats the calls.
    """

    url: str
    parameters: Mapping[str, str]
    constants: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    post: bool = False
    tasks: int = 4
    calls_per_second: float = 10.0
    timeout: float = 30.0
    send: Callable[[urllib.request.Request, float], tuple[int, str | None]] = (
        send_request
    )

    def __call__(self, requests: DataFrame) -> DataFrame:
        ship_package(requests.sparkSession)
        response_schema = StructType.fromDDL(
            "requested_at timestamp, http_status int, body string"
        )
        schema = StructType([*requests.schema, *response_schema])
        return requests.repartition(self.tasks).mapInPandas(self.call_in_task, schema)

    def call_in_task(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add responses to one partition's requests. On a task retry, all get ``STATUS_LOST``."""
        for batch in batches:
            responses = [self._call(request) for request in batch.to_dict("records")]
            yield batch.join(
                pd.DataFrame(responses, columns=RESPONSE_COLUMNS, index=batch.index)
            )

    def _call(
        self, request: Mapping[str, object]
    ) -> tuple[pd.Timestamp, int, str | None]:
        if TaskContext.get().attemptNumber():
            return pd.Timestamp.now("UTC"), STATUS_LOST, None
        time.sleep(self.tasks / self.calls_per_second)
        params = {name: request[column] for name, column in self.parameters.items()}
        query = urlencode({**self.constants, **params})
        url, form_data = (
            (self.url, query.encode()) if self.post else (f"{self.url}?{query}", None)
        )
        http_request = urllib.request.Request(url, form_data)
        for name, value in self.headers.items():
            http_request.add_unredirected_header(name, value)
        return pd.Timestamp.now("UTC"), *self.send(http_request, self.timeout)


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses for dry runs. Unmatched requests get an empty JSON object."""

    replies: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def __call__(self, requests: DataFrame) -> DataFrame:
        matched_responses = null_safe_join(
            self.replies, requests, self.keys, "left_semi"
        )
        latest = last_by(matched_responses, self.keys, self.order).select(
            *self.keys, "http_status", "body"
        )
        return null_safe_join(requests, latest, self.keys, "left").selectExpr(
            *requests.columns,
            "current_timestamp() AS requested_at",
            "nvl(http_status, 200) AS http_status",
            "nvl2(http_status, body, '{}') AS body",
        )
