"""Executor-side lookup logic: send requests, classify responses and retry failures."""

from __future__ import annotations

import heapq
import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

from pyspark import cloudpickle

from tripleloom.functions.replies import (
    FAILED,
    MAX_NAME_LENGTH,
    NOT_FOUND,
    NOT_FOUND_MARKERS,
    OK,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_PART = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^][{}"]++|.', re.DOTALL)


class Request(NamedTuple):
    """A single attempt for a key, to be sent no earlier than ``not_before`` (epoch seconds).

    ``context`` is the key's value in the service's context table, if any.
    """

    inchikey: str
    url: str
    try_no: int
    context: Any = None
    not_before: float = 0.0


class Reply(NamedTuple):
    """The result of a request. ``http_status`` is None if no response was received."""

    http_status: int | None
    error_text: str | None = None
    body: str | None = None


# A client returns None to leave the key pending: no request was sent and no attempt is counted.
Client = Callable[[Request], Reply | None]


def http_get(request: Request, timeout_seconds: float = 60.0) -> Reply:
    """Send the request to the service as an HTTP GET."""
    http_request = urllib.request.Request(
        request.url, headers={"Accept": "application/json"}
    )
    try:
        with urllib.request.urlopen(http_request, timeout=timeout_seconds) as response:
            return Reply(
                response.status, None, response.read().decode("utf-8", "replace")
            )
    except urllib.error.HTTPError as error:
        with error:
            return Reply(
                error.code, str(error), error.read().decode("utf-8", "replace")
            )


def recorded_reply(request: Request) -> Reply | None:
    """Replay the n-th response in the request's context for a key's n-th attempt."""
    recorded = request.context or []
    if request.try_no > len(recorded):
        return None
    reply = recorded[request.try_no - 1]
    return Reply(reply["http_status"], reply["error_text"], reply["body"])


def classify_reply(reply: Reply) -> str:
    """Classify a single response, mirroring `tripleloom.functions.replies.classify_response`."""
    if 200 <= (reply.http_status or 0) <= 299 and _is_json(reply.body or ""):
        return OK
    error_text = reply.error_text or ""
    if reply.http_status == 404 or any(
        marker in error_text for marker in NOT_FOUND_MARKERS
    ):
        return NOT_FOUND
    return FAILED


def ask(
    requests: Iterable[Request],
    client: Client,
    last_try: int,
    pause_seconds: float,
    wait_for_retries: bool = True,
) -> Iterator[dict[str, Any]]:
    """Send requests sequentially with retries, yielding one record per attempt.

    Other keys are processed while a failed key backs off. If all remaining keys are in backoff and
    ``wait_for_retries`` is False, they are deferred to a later call. A client exception counts as
    an attempt with no response.
    """
    queue = sorted(
        (request.not_before, index, request) for index, request in enumerate(requests)
    )
    while queue:
        ready_at, index, request = heapq.heappop(queue)
        if (wait_seconds := min(ready_at - time.time(), pause_seconds)) > 0:
            if not wait_for_retries:
                return
            time.sleep(wait_seconds)
        requested_at = time.time_ns() // 1000
        start_time = time.monotonic()
        try:
            reply = client(request)
        except Exception as error:
            reply = Reply(None, str(error) or type(error).__name__)
        if reply is None:
            continue
        end_time = time.monotonic()
        kind = classify_reply(reply)
        yield {
            "inchikey": request.inchikey,
            "try_no": request.try_no,
            "request_url": request.url,
            "requested_at": requested_at,
            "latency_ms": int((end_time - start_time) * 1000),
            "kind": kind,
            **reply._asdict(),
        }
        if kind == FAILED and request.try_no < last_try:
            ready_at = time.time() + pause_seconds
            heapq.heappush(
                queue, (ready_at, index, request._replace(try_no=request.try_no + 1))
            )


def _is_json(text: str) -> bool:
    try:
        try:
            _check_json(text)
        except RecursionError:
            _check_deep_json(text)
    except ValueError:
        return False
    return True


def _check_json(text: str) -> None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def check_name_lengths(pairs: list[tuple[str, Any]]) -> None:
        for name, _ in pairs:
            if len(name.encode("utf-16-le", "surrogatepass")) > 2 * MAX_NAME_LENGTH:
                raise ValueError("a name is too long")

    pairs_hook = check_name_lengths if 2 * len(text) > MAX_NAME_LENGTH else None
    json.loads(
        text,
        parse_int=str,
        parse_constant=reject_constant,
        object_pairs_hook=pairs_hook,
    )


def _check_deep_json(text: str) -> None:
    """Validate deeply nested JSON one array or object at a time, replacing inner ones with null."""
    stack: list[list[str]] = [[]]
    for token in _JSON_PART.findall(text):
        if token in ("[", "{"):
            stack[-1].append(" null ")
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            _check_json("".join(stack.pop()))
    _check_json("".join(stack[-1]))
