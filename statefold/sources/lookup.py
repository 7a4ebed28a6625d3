"""Calling remote services for a table of requests.

``call_each`` runs one call per row inside ``mapInArrow``: the request table
is first reduced to distinct requests, spread over ``partitions`` tasks, and
each task paces its own calls (at most ``partitions / min_interval`` calls
per second overall). Every outcome becomes data: the HTTP status, a failure
kind (``connection``, ``timeout``, ``request``) and the raw body. Calls are
side effects, so results should be written out (or checkpointed) before they
are used twice; a retried task repeats its calls (at-least-once delivery).
``call_into_ledger`` stores every response as it comes, so it repeats none.

A transport is any picklable callable ``(url, params, timeout) ->
(http_status, failure_kind, body_bytes)``. :class:`HttpTransport` uses the
standard library; tests pass an in-process fake.
"""

from __future__ import annotations

import hashlib
import http.client
import itertools
import json
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.tables import path_exists

Transport = Callable[[str, Mapping[str, str], float], tuple]

RESPONSE_COLUMNS = "http_status int, failure_kind string, body binary, fetched_at timestamp"

# Parameter names whose values never leave the executor in any output.
SECRET_PARAMS = ("key",)


class HttpTransport:
    """GET ``url`` with query ``params`` (plus the API key, added here on the executor)."""

    def __init__(self, api_key: str | None = None, user_agent: str = "statefold/1"):
        self.api_key = api_key
        self.user_agent = user_agent

    def __call__(self, url: str, params: Mapping[str, str], timeout: float):
        """Outcome as (http_status, failure_kind, body); errors never carry the URL (or key) out."""
        query = dict(params)
        if self.api_key:
            query["key"] = self.api_key
        full = f"{url}?{urllib.parse.urlencode(query)}" if query else url
        try:
            req = urllib.request.Request(full, headers={"User-Agent": self.user_agent})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, None, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, None, err.read()
        except (socket.timeout, TimeoutError):
            return None, "timeout", None
        except urllib.error.URLError as err:
            kind = "timeout" if isinstance(err.reason, (socket.timeout, TimeoutError)) else "connection"
            return None, kind, None
        except (ValueError, OSError, http.client.HTTPException):
            return None, "request", None


# Responses are handed on once their bodies reach this many bytes, so a task holds few large downloads at once.
FLUSH_BYTES = 32 << 20


def _runner(url_col: str | None, url: str | None, param_col: str | None, keep: Sequence[str],
            transport: Transport, timeout: float, min_interval: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = 0.0
        for batch in batches:
            schema = pa.schema([batch.schema.field(c) for c in keep] + [
                pa.field("http_status", pa.int32()), pa.field("failure_kind", pa.string()),
                pa.field("body", pa.binary()), pa.field("fetched_at", pa.timestamp("us", tz="UTC")),
            ])
            out, held = [], 0
            for row in batch.to_pylist():
                wait = min_interval - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                target = row[url_col] if url_col else url
                pairs = (p.partition("=") for p in (row[param_col] or [])) if param_col else ()
                params = {k: v for k, _, v in pairs if k not in SECRET_PARAMS}
                status, kind, body = transport(target, params, timeout) if target else (None, "request", None)
                last = time.monotonic()
                out.append({c: row[c] for c in keep} | {
                    "http_status": status, "failure_kind": kind, "body": body, "fetched_at": int(time.time() * 1_000_000),
                })
                held += len(body or b"")
                if held >= FLUSH_BYTES:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
    return run


def call_each(
    requests: DataFrame,
    transport: Transport,
    *,
    url: str | None = None,
    url_col: str | None = None,
    params_col: str | None = None,
    partitions: int = 8,
    min_interval: float = 0.0,
    timeout: float = 30.0,
) -> DataFrame:
    """One call per distinct request row; returns the request columns plus the response.

    Either ``url`` (one endpoint for all rows) or ``url_col`` names the
    target; ``params_col`` is an array of 'name=value' query parameters.
    Parameters named in :data:`SECRET_PARAMS` are dropped; a transport adds
    its own credentials on the executor, so none reach any output.
    """
    import statefold.sources.lookup as this

    cloudpickle.register_pickle_by_value(this)
    distinct = requests.dropDuplicates()
    keep = list(distinct.columns)
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema.fields)
    out_schema = f"{schema_ddl}, {RESPONSE_COLUMNS}"
    spread = distinct.repartition(partitions, F.xxhash64(*[F.col(c) for c in keep]))
    return spread.mapInArrow(
        _runner(url_col, url, params_col, keep, transport, timeout, min_interval), out_schema
    )


# ------------------------------------------------------- calls with a ledger

CALLS = (
    "request string, call int, response_id bigint, fetched_at timestamp, http_status int, failure_kind string, body string"
)
_CALLS = pa.schema([
    ("request", pa.string()), ("call", pa.int32()), ("response_id", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
    ("http_status", pa.int32()), ("failure_kind", pa.string()), ("body", pa.string()),
])
# Requests whose calls are stored together. A task that is run again repeats no more than these.
REQUESTS_PER_FILE = 20
SPENT = "OVER_QUERY_LIMIT"


def _outcome(status: int | None, failure: str | None, body: bytes | None) -> str:
    """'spent' if the quota is used up, 'failed' if the call is worth repeating, else 'answered'."""
    if failure or status is None or status >= 400:
        return "failed"
    try:
        parsed = json.loads(body or b"")
    except ValueError:
        return "failed"
    if not isinstance(parsed, dict):
        return "failed"
    return "spent" if parsed.get("status") == SPENT else "answered"


class _Caller:
    """Calls one request after another, again after failures, and none once the quota is spent."""

    def __init__(self, transport: Transport, url: str, min_interval: float, attempts: int, backoff: float, timeout: float):
        self.transport, self.url, self.timeout = transport, url, timeout
        self.min_interval, self.attempts, self.backoff = min_interval, attempts, backoff
        self.spent = False

    def calls(self, row: dict) -> Iterator[dict]:
        pairs = (p.partition("=") for p in row["params"])
        params = {k: v for k, _, v in pairs if k not in SECRET_PARAMS}
        for call in range(1, self.attempts + 1):
            if self.spent:
                return
            status, failure, body = self.transport(self.url, params, self.timeout)
            at = time.time_ns() // 1000
            digest = hashlib.blake2b(f"{row['request']} {call} {at}".encode(), digest_size=8).digest()
            yield {
                "request": row["request"], "call": call, "response_id": int.from_bytes(digest, "big") >> 1, "fetched_at": at,
                "http_status": status, "failure_kind": failure, "body": None if body is None else body.decode("utf-8", "replace"),
            }
            outcome = _outcome(status, failure, body)
            self.spent = outcome == "spent"
            # Each failure of a request doubles the pause before its next call.
            time.sleep(self.min_interval if outcome != "failed" or call == self.attempts else max(self.min_interval, self.backoff * 2 ** (call - 1)))
            if outcome == "answered":
                return


def call_into_ledger(
    requests: DataFrame,
    transport: Transport,
    url: str,
    ledger: str,
    *,
    partitions: int = 8,
    min_interval: float = 0.1,
    attempts: int = 4,
    backoff: float = 1.0,
    timeout: float = 30.0,
) -> int:
    """Send every row of ``requests`` (request, params) and store each response in the folder ``ledger``; returns the calls made.

    ``requests`` must be checkpointed, with one row per request. Failed calls are
    repeated up to ``attempts`` times, each after a longer pause. Once a response says that the
    quota is spent, the task sends nothing more, and its other requests stay without
    calls. Tasks write to ``ledger`` themselves, a file for every few requests, so a task that is
    run again goes on where it stopped. Read the folder with :func:`read_ledger`.
    """
    import statefold.sources.lookup as this

    cloudpickle.register_pickle_by_value(this)
    run = uuid.uuid4().hex

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(ledger)
        files.create_dir(folder, recursive=True)
        caller = _Caller(transport, url, min_interval, attempts, backoff, timeout)
        rows = (row for batch in batches for row in batch.to_pylist())
        task, made = TaskContext.get().partitionId(), 0
        for number in itertools.count():
            group = list(itertools.islice(rows, REQUESTS_PER_FILE))
            if not group or caller.spent:
                break
            name = f"{run}-{task:06d}-{number:06d}.parquet"
            if files.get_file_info(f"{folder}/{name}").type == fs.FileType.File:
                stored = pq.read_table(f"{folder}/{name}", schema=_CALLS, filesystem=files).to_pylist()
                caller.spent = any(SPENT in (c["body"] or "") for c in stored[-1:])
                continue
            calls = [call for row in group for call in caller.calls(row)]
            # Files whose name begins with _ are not read, so an unfinished one does no harm.
            draft = f"{folder}/_{uuid.uuid4().hex}"
            pq.write_table(pa.Table.from_pylist(calls, _CALLS), draft, filesystem=files)
            files.move(draft, f"{folder}/{name}")
            made += len(calls)
        yield pa.RecordBatch.from_pydict({"made": [made]})

    ordered = requests.select("request", "params").repartition(partitions, "request").sortWithinPartitions("request")
    return sum(row.made for row in ordered.mapInArrow(send, "made bigint").collect())


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All calls stored in the folder ``ledger``; empty if it does not exist."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], CALLS)
    return spark.read.schema(CALLS).option("recursiveFileLookup", True).parquet(ledger)
