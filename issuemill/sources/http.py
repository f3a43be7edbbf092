"""HTTP calls from inside a task, with retries."""

import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

NO_RESPONSE = 0


class Response(NamedTuple):
    status: int
    body: str
    retry_after: str | None = None


# Sends a request, waiting at most so many seconds.
Send = Callable[[Request, float], Response]


class ServiceError(Exception):
    """A service cannot be used at all, whatever it is asked: it is set up wrongly, refuses the caller, or is down."""


class _SameOriginAuthRedirectHandler(HTTPRedirectHandler):
    """Follows redirects, such as that of a renamed repository, but shows the token to no other site."""

    def redirect_request(self, request, stream, code, message, headers, url):
        redirected = super().redirect_request(
            request, stream, code, message, headers, url
        )
        if urlsplit(url)[:2] != urlsplit(request.full_url)[:2]:
            redirected.remove_header("Authorization")
        return redirected


def send_over_network(request: Request, timeout_seconds: float) -> Response:
    try:
        reply = build_opener(_SameOriginAuthRedirectHandler).open(
            request, timeout=timeout_seconds
        )
    except HTTPError as refusal:
        reply = refusal
    with reply:
        return Response(
            reply.status,
            reply.read().decode(errors="replace"),
            reply.headers.get("Retry-After"),
        )


@dataclass(frozen=True)
class HttpClient:
    """Repeats a call that got no answer, a 429 or a server error, doubling the pause each time.

    A refusal that says when to come back is waited out, unless that takes over ``longest_pause_seconds``.
    ``token_variable`` names the environment variable that holds the bearer token on the executors, so that the token
    itself is never part of a task, a plan or a log.
    """

    token_variable: str | None = None
    timeout_seconds: float = 30
    attempts: int = 6
    first_pause_seconds: float = 1
    longest_pause_seconds: float = 3600
    send: Send = send_over_network

    def call(self, url: str, json_body: str | None = None) -> Response:
        """GET ``url``, or POST ``json_body`` to it. A failure comes as a response; only a missing token raises."""
        request = Request(url, headers={"Accept": "application/json"})
        if json_body is not None:
            request.data = json_body.encode()
            request.add_header("Content-Type", "application/json")
        if self.token_variable:
            if not os.environ.get(self.token_variable):
                raise ServiceError(
                    f"The environment variable {self.token_variable} is not set on the executors."
                )
            request.add_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        response = self._attempt(request)
        for retry in range(self.attempts - 1):
            pause = max(
                self.first_pause_seconds * 2**retry,
                _parse_retry_after(response.retry_after),
            )
            if not is_transient_failure(response) or pause > self.longest_pause_seconds:
                break
            time.sleep(pause)
            response = self._attempt(request)
        return response

    def _attempt(self, request: Request) -> Response:
        try:
            return self.send(request, self.timeout_seconds)
        except (OSError, HTTPException) as error:
            return Response(NO_RESPONSE, repr(error))


def is_transient_failure(response: Response) -> bool:
    asks_to_wait = response.status >= 400 and response.retry_after is not None
    return (
        asks_to_wait
        or response.status in (NO_RESPONSE, HTTPStatus.TOO_MANY_REQUESTS)
        or response.status >= 500
    )


def _parse_retry_after(retry_after: str | None) -> float:
    """The header holds either a number of seconds or a date."""
    if retry_after and retry_after.strip().isdecimal():
        return float(retry_after)
    moment = parsedate_tz(retry_after)
    return mktime_tz(moment) - time.time() if moment else 0
