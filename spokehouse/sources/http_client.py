"""HTTP client that sends a single feed request with retries.

This module is pickled by value and runs on executors, so its classes and functions use only the standard library.
"""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException

from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Retryable HTTP status codes and the retry limit. Timeouts are also retried.
RETRY_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 3

Transport = Callable[[str, float], tuple[int | None, str | None]]


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body, or `(None, None)` on a timeout or connection failure."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpClient:
    """Sends requests and retries transient failures with exponential backoff.

    `url_template` takes a `{placeholder}` for `key` and for any request field. The API key is redacted
    from response bodies and error messages.
    """

    url_template: str
    key: str = field(repr=False)
    transport: Transport = http_get
    timeout_s: float = 10.0
    retries: int = MAX_RETRIES
    backoff_s: float = 1.0

    def attempts(self, request: dict) -> Iterator[dict]:
        """Send `request` and yield one record per attempt with the request fields and the response."""
        url_params = {
            name: _url_encode(value)
            for name, value in {**request, "key": self.key}.items()
        }
        url = self.url_template.format(**url_params)
        for retry in range(self.retries + 1):
            try:
                status, body = self.transport(url, self.timeout_s)
            except Exception as error:
                raise RuntimeError(self._redacted(repr(error))) from None
            is_last = retry == self.retries or status not in (None, *RETRY_STATUSES)
            yield request | {
                "attempt": retry + 1,
                "is_last": is_last,
                "responded_at": datetime.now(UTC).replace(tzinfo=None),
                "http_status": status,
                "body": body and self._redacted(body),
            }
            if is_last:
                return
            time.sleep(self.backoff_s * 2**retry)

    def _redacted(self, text: str) -> str:
        return (
            text.replace(_url_encode(self.key), "***").replace(self.key, "***")
            if self.key
            else text
        )


def _url_encode(value: object) -> str:
    return urllib.parse.quote(str(value), safe="")
