"""HTTP requests made from inside tasks."""

import time
from collections.abc import Callable, Mapping
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

TIMEOUT_SECONDS = 30

# Takes a URL and its query parameters; gives the status and body, both None if nothing came back.
HttpGetter = Callable[[str, Mapping[str, object]], tuple[int | None, str | None]]


def get_once(
    url: str, parameters: Mapping[str, object]
) -> tuple[int | None, str | None]:
    """One GET request. Failures are returned, not raised, so that they can become rows."""
    address = f"{url}?{urlencode(parameters)}" if parameters else url
    try:
        with urlopen(address, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def with_retries(
    get: HttpGetter = get_once,
    attempts: int = 5,
    first_pause: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
) -> HttpGetter:
    """A getter that tries again, pausing ever longer, after timeouts, throttling and 5xx."""

    def patient(
        url: str, parameters: Mapping[str, object]
    ) -> tuple[int | None, str | None]:
        for attempt in range(attempts - 1):
            status, body = get(url, parameters)
            if status is not None and status != 429 and status < 500:
                return status, body
            sleep(first_pause * 2**attempt)
        return get(url, parameters)

    return patient


class WebFolder:
    """Files served below a base URL. They can only be read from start to end."""

    def __init__(self, url: str):
        self._url = url.rstrip("/")

    def open(self, path: str) -> BinaryIO:
        """Start downloading a file."""
        return urlopen(f"{self._url}/{quote(path)}", timeout=TIMEOUT_SECONDS)
