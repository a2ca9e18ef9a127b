"""Client for chat-completions endpoints, the HTTP API that most model servers expose."""

import json
import os
import random
import time
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class ChatModelClient:
    """Client for the model ``name`` at ``url``. Retries HTTP 429, 5xx and network errors with exponential backoff.

    ``key_variable`` names the environment variable that holds the API key. It is read on the executors, so the key
    never appears in a query plan or an event log.
    """

    url: str
    name: str
    key_variable: str | None = None
    timeout_seconds: float = 120
    retries: int = 3

    def __call__(
        self, prompt: str, *, temperature: float, top_p: float, max_output_tokens: int
    ) -> str | None:
        """Return the content of the first choice, or None if the response has none."""
        payload = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": temperature,
            "top_p": top_p,
            "max_tokens": max_output_tokens,
        }
        request = Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        choices = self._send(request).get("choices")
        return choices[0]["message"].get("content") if choices else None

    def _send(self, request: Request, attempt: int = 0) -> dict:
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return json.load(response)
        except OSError as error:
            if attempt >= self.retries or not _is_retryable(error):
                raise
        time.sleep(2**attempt * random.uniform(1, 2))
        return self._send(request, attempt + 1)


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
