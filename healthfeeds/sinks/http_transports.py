"""HTTP transports for a search service's bulk API and for a FHIR server."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from itertools import groupby
from urllib import request
from urllib.parse import quote

from healthfeeds.functions.patches import splice
from healthfeeds.sinks.delivery import Reply
from healthfeeds.sinks.remote_store import Change


@dataclass(frozen=True)
class _HttpClient:
    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120

    def _post(self, path: str, body: str, content_type: str) -> dict:
        headers = {**self.headers, "Content-Type": content_type}
        http_request = request.Request(
            f"{self.url.rstrip('/')}/{path}", body.encode(), headers
        )
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)


class HttpSearchIndex(_HttpClient):
    """Transport that posts to ``<url>/_bulk``. Pass credentials in ``headers``."""

    def bulk(self, body: str) -> list[Reply]:
        """Send one bulk request. If any item is throttled, raise so the request is retried whole."""
        items = [
            item["index"]
            for item in self._post("_bulk", body, "application/x-ndjson")["items"]
        ]
        if any(item.get("status") == HTTPStatus.TOO_MANY_REQUESTS for item in items):
            raise ConnectionError("the search service is overloaded")
        return [
            (
                Reply(reason=item["error"]["type"])
                if "error" in item
                else Reply(item["_id"])
            )
            for item in items
        ]


@dataclass(frozen=True)
class HttpResourceStore(_HttpClient):
    """Transport that posts batch bundles to ``<url>/<tenant>``. Pass credentials in ``headers``.

    By default, a create is a PUT with the client-assigned ID. With ``assigns_ids``, it is a
    conditional POST that records the client ID in ``meta.source``, and the server skips it if that
    source already exists. Workspaces that share a server must each use a unique ``source``.
    """

    assigns_ids: bool = False
    source: str = "urn:healthfeeds"

    def send(self, changes: Sequence[Change]) -> list[Reply]:
        """Send one bundle per tenant. Documents are embedded as raw JSON to avoid data loss."""
        replies = {}
        sorted_changes = sorted(changes, key=lambda change: change.tenant)
        for tenant, group in groupby(sorted_changes, key=lambda change: change.tenant):
            tenant_changes = list(group)
            entries = ",".join(map(self._entry, tenant_changes))
            bundle = f'{{"resourceType":"Bundle","type":"batch","entry":[{entries}]}}'
            response_bundle = self._post(
                quote(tenant, safe=""), bundle, "application/fhir+json"
            )
            for change, entry in zip(
                tenant_changes, response_bundle["entry"], strict=True
            ):
                replies[change] = self._reply(change, entry["response"])
        return [replies[change] for change in changes]

    def _is_post(self, change: Change) -> bool:
        return self.assigns_ids and change.method == "create"

    def _entry(self, change: Change) -> str:
        url = f"{change.resource_type}/{change.id}"
        document = change.document
        if change.method == "delete":
            return json.dumps({"request": {"method": "DELETE", "url": url}})
        entry_request = {"method": "PUT", "url": url}
        if self._is_post(change):
            source = f"{self.source}:{url}"
            query = f"_source={quote(source, safe='')}"
            entry_request = {
                "method": "POST",
                "url": change.resource_type,
                "ifNoneExist": query,
            }
            document = splice(document, ["meta", "source"], json.dumps(source))
        return f'{{"request":{json.dumps(entry_request)},"resource":{document}}}'

    def _reply(self, change: Change, response: Mapping[str, str]) -> Reply:
        status = response["status"]
        if not status.startswith("2"):
            return Reply(reason=status)
        if not self._is_post(change):
            return Reply(change.id)
        return Reply(response["location"].partition("/_history")[0].rpartition("/")[2])
