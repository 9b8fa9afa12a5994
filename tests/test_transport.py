"""The HTTP transport turns connection failures into a landed status instead of raising."""

import json

from fxspark.sources.api import HttpTransport


def test_unreachable_service_gives_status_599():
    # Port 9 on the loopback address has no listener here, so the connection is refused.
    transport = HttpTransport("http://127.0.0.1:9/", apikey="made-up-key-for-the-test", timeout=2, retries=1, backoff=0)
    status, body = transport.get("2024-09-01?symbols=EUR&base=USD")
    assert status == 599
    assert "error" in json.loads(body) and "made-up-key" not in body
