"""Tests for the chat-completions client with mocked HTTP calls. The URL, API key and responses are fake."""

import io
import json
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest

from logscope import chat_model

URL = "https://model.invalid/v1/chat/completions"
SAMPLING_PARAMS = {"temperature": 0.2, "top_p": 0.8, "max_output_tokens": 2048}


@pytest.fixture
def endpoint(monkeypatch):
    monkeypatch.setattr(chat_model, "urlopen", mock.Mock())
    monkeypatch.setattr(chat_model, "time", mock.Mock())
    return chat_model.urlopen


def make_chat_response(*completions: str) -> io.StringIO:
    return io.StringIO(
        json.dumps(
            {"choices": [{"message": {"content": text}} for text in completions]}
        )
    )


def make_http_error(status: int) -> HTTPError:
    return HTTPError(URL, status, "refused", None, None)


def test_request_includes_prompt_sampling_params_and_api_key(endpoint, monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "not-a-key")
    endpoint.side_effect = [make_chat_response("first", "second"), make_chat_response()]
    client = chat_model.ChatModelClient(URL, "small", key_variable="MODEL_KEY")
    assert [client("Why?", **SAMPLING_PARAMS) for _ in range(2)] == ["first", None]
    (request,) = endpoint.call_args.args
    assert request.get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(request.data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "Why?"}],
        "temperature": 0.2,
        "top_p": 0.8,
        "max_tokens": 2048,
    }


def test_transient_failures_are_retried(endpoint):
    endpoint.side_effect = [
        make_http_error(429),
        make_http_error(503),
        URLError("reset"),
        make_chat_response("at last"),
    ]
    assert (
        chat_model.ChatModelClient(URL, "small")("Why?", **SAMPLING_PARAMS) == "at last"
    )


@pytest.mark.parametrize(("status", "calls"), [(401, 1), (500, 4)])
def test_persistent_failures_are_raised(endpoint, status, calls):
    endpoint.side_effect = make_http_error(status)
    with pytest.raises(HTTPError):
        chat_model.ChatModelClient(URL, "small")("Why?", **SAMPLING_PARAMS)
    assert endpoint.call_count == calls
