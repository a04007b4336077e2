"""A Spark data source that paginates through a wiki's recent-changes API over HTTP.

It returns every response unparsed, including failed attempts, in the schema of saved pages::

    register(spark)
    spark.read.format("recent_changes").load(endpoint=URL, hours="2026-01-05T09,2026-01-05T10")

Options, besides ``endpoint`` and ``hours`` (UTC, comma-separated):

- ``max_pages``: page limit per hour; by default, paginate until the cursors end or repeat
- ``connections``: number of hours fetched concurrently, 4 by default
- ``pause``: seconds between pages, 0.5 by default
- ``retries`` and ``retry_wait``: retries per failed request, 2 by default, and the initial backoff
  in seconds, 5 by default and doubling with each retry
- ``timeout``: seconds to wait for a response, 60 by default
- ``user_agent``: the User-Agent header; public services expect contact details here
- ``clock``: the ``ingested_at`` of the responses, by default the query planning time

``response_id`` is sequential within each fetch. A retried task calls the API again and may get
different responses, so write the rows out before using them.
"""

import http.client
import itertools
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime, timedelta

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from editlens.operators.hours import EDIT_TYPES
from editlens.schemas import PAGE

PAGE_SIZE = 500

# Fixed query parameters for the API's recent-changes list: newest first, as JSON.
LIST_PARAMETERS = {
    "action": "query",
    "list": "recentchanges",
    "rcprop": "title|ids|sizes|flags|user|userid|comment|timestamp|type",
    "rclimit": PAGE_SIZE,
    "rctype": "|".join(EDIT_TYPES),
    "rcdir": "older",
    "format": "json",
}

# The API reports some errors in the body of an HTTP 200 response. These would be mistaken for an
# hour's empty last page, so they are saved with this status instead.
_HTTP_UNAVAILABLE = 503

Response = tuple[int | None, str | None]


class RecentChangesService(DataSource):
    """The ``recent_changes`` format. Override ``send`` to add a proxy or authentication."""

    @classmethod
    def name(cls) -> str:
        return "recent_changes"

    def schema(self) -> StructType:
        return PAGE

    def reader(self, schema: StructType) -> DataSourceReader:
        return HourReader(self.options, self.send)

    def send(self, url: str) -> Response:
        """Request ``url`` and return the status and body, both ``None`` on a transport error."""
        user_agent = self.options.get("user_agent", "editlens")
        request = urllib.request.Request(url, headers={"User-Agent": user_agent})
        timeout = float(self.options.get("timeout", 60))
        try:
            try:
                response = urllib.request.urlopen(request, timeout=timeout)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


class HourReader(DataSourceReader):
    """Partitions the hours across a few tasks so that a large cluster cannot overload the API."""

    def __init__(self, options: Mapping[str, str], send: Callable[[str], Response]):
        self.send = send
        self.endpoint = options["endpoint"]
        timestamps = map(_parse_utc, filter(None, options["hours"].split(",")))
        self.hours = sorted(
            {timestamp.replace(minute=0, second=0) for timestamp in timestamps}
        )
        self.clock = _parse_utc(options.get("clock") or datetime.now(UTC).isoformat())
        self.max_pages = int(limit) if (limit := options.get("max_pages")) else None
        self.connections = int(options.get("connections", 4))
        self.pause = float(options.get("pause", 0.5))
        retry_wait = float(options.get("retry_wait", 5))
        retries = int(options.get("retries", 2))
        self.retry_waits = [retry_wait * 2**retry for retry in range(retries)]

    def partitions(self) -> list[InputPartition]:
        num_partitions = max(1, min(self.connections, len(self.hours)))
        return [
            InputPartition(self.hours[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for hour in partition.value:
            yield from self.fetch(hour, _make_fetch_id(hour, self.clock))

    def fetch(self, hour: datetime, fetch_id: int) -> Iterator[tuple]:
        """Paginate through one hour and yield every response as a row."""
        run_metadata = (f"scheduled__{hour.isoformat()}+00:00", hour, self.clock)
        response_ids = itertools.count(1)
        cursor, seen_cursors = None, set()
        while cursor not in seen_cursors and len(seen_cursors) != self.max_pages:
            attempts, next_cursor = self._request(
                hour, cursor, self.pause if seen_cursors else 0
            )
            for response in attempts:
                yield next(response_ids), fetch_id, *run_metadata, cursor, *response
            seen_cursors.add(cursor)
            cursor = next_cursor or None

    def _request(
        self, hour: datetime, cursor: str | None, initial_delay: float
    ) -> tuple[list[Response], str | None]:
        """Request one page with retries. Return every attempt's response and the next cursor."""
        parameters = {
            **LIST_PARAMETERS,
            "rcstart": f"{(hour + timedelta(hours=1)).isoformat()}Z",
            "rcend": f"{hour.isoformat()}Z",
            **({"rccontinue": cursor} if cursor else {}),
        }
        url = f"{self.endpoint}?{urllib.parse.urlencode(parameters)}"
        attempts = []
        for delay in (initial_delay, *self.retry_waits):
            time.sleep(delay)
            status, body = self.send(url)
            match _parse_response_body(status, body):
                case {"error": _}:
                    attempts.append((_HTTP_UNAVAILABLE, body))
                case {"continue": {"rccontinue": str(next_cursor)}}:
                    return [*attempts, (status, body)], next_cursor
                case dict():
                    return [*attempts, (status, body)], None
                case _:
                    attempts.append((status, body))
        return attempts, None


def register(
    spark: SparkSession, source: type[DataSource] = RecentChangesService
) -> str:
    """Register the data source and return its name for ``spark.read.format``."""
    # Pickle by value so that the source runs on executors without this package installed.
    for module in {__name__, source.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    spark.dataSource.register(source)
    return source.name()


def _make_fetch_id(hour: datetime, ingested_at: datetime) -> int:
    """Build a per-attempt id: the epoch hour, then ``ingested_at`` as ten-digit epoch seconds."""
    epoch = datetime(1970, 1, 1)
    return (hour - epoch) // timedelta(hours=1) * 10**10 + (
        ingested_at - epoch
    ) // timedelta(seconds=1)


def _parse_utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text.strip())
    return timestamp.replace(tzinfo=None, microsecond=0) - (
        timestamp.utcoffset() or timedelta()
    )


def _parse_response_body(status: int | None, body: str | None) -> object:
    try:
        return json.loads(body) if status == 200 and body else None
    except ValueError:
        return None
