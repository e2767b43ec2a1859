from __future__ import annotations

import io
import json
import sys
from dataclasses import dataclass, field, replace
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle
from roadrisk.sources.remote import PagedService, http_get
from roadrisk.sources.tables import read_table

# Dummy token for tests; not valid for any real service.
TOKEN = "not-a-real-token"

RECORDS = [
    {"crash_date": f"2021-01-0{day}T00:00:00", "id": str(day)} for day in range(1, 8)
]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeService:
    """Serve `RECORDS` from memory, first injecting the failures in ``hiccups`` for each page."""

    claimed: int | None = None
    most_per_page: int = 100
    hiccups: tuple = ()
    asked: dict = field(default_factory=dict)

    def __call__(self, url, parameters, headers, timeout):
        if (url, headers, timeout) != (
            "fake:/v1/abcd.json",
            {"X-App-Token": TOKEN},
            90,
        ):
            return 403, ""
        start_date = parameters.get("$where", "''").split("'")[1]
        matching_records = [
            record for record in RECORDS if record["crash_date"] >= start_date
        ]
        if "$select" in parameters:
            return 200, json.dumps(
                [{"total": str(self.claimed or len(matching_records))}]
            )
        if parameters["$order"] != "crash_date ASC, :id ASC":
            return 400, ""
        offset = int(parameters["$offset"])
        attempt = self.asked[offset] = self.asked.get(offset, -1) + 1
        if attempt < len(self.hiccups):
            if self.hiccups[attempt] is None:
                raise TimeoutError
            return self.hiccups[attempt]
        page_size = min(int(parameters["$limit"]), self.most_per_page)
        return 200, json.dumps(matching_records[offset : offset + page_size])


def make_service(transport: FakeService, token: str | None = TOKEN) -> PagedService:
    resources = {"crashes": "abcd"}
    return PagedService(
        "fake:/v1/", resources, token, pause_seconds=0, transport=transport
    )


def test_http_get_returns_status_and_body(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.full_url == "https://example.invalid/abcd.json?%24limit=5"
        assert (request.get_header("X-app-token"), timeout) == (TOKEN, 90)
        if (status := next(statuses)) != 200:
            raise HTTPError(request.full_url, status, "busy", Message(), None)
        return addinfourl(
            io.BytesIO('["é"]'.encode()), Message(), request.full_url, status
        )

    statuses = iter([200, 503])
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    args = (
        "https://example.invalid/abcd.json",
        {"$limit": "5"},
        {"X-App-Token": TOKEN},
        90,
    )
    assert [http_get(*args), http_get(*args)] == [(200, '["é"]'), (503, "")]
