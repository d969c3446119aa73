"""Clients of the remote name lookup services."""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen

#: What the disease service is asked, with the IDs as its variable.
DISEASE_QUERY = "query names($ids: [String!]!) { diseases(efoIds: $ids) { id name } }"


@dataclass(frozen=True)
class NameServices:
    """Sends lookup requests as JSON: genes as a list of IDs, diseases as a GraphQL query.

    An instance is the ``send`` of ``rankmart.operators.resolve.resolve_batches``. A service that cannot
    be reached counts as one that answers 503.
    """

    gene_url: str
    disease_url: str
    disease_query: str = DISEASE_QUERY
    timeout_seconds: float = 30.0

    def __call__(self, request: dict) -> tuple[int, str | None]:
        if request["kind"] == "target":
            url, payload = self.gene_url, {"ids": request["ids"]}
        else:
            url, payload = self.disease_url, {"query": self.disease_query, "variables": {"ids": request["ids"]}}
        post = Request(url, json.dumps(payload).encode(), {"Content-Type": "application/json", "Accept": "application/json"})
        try:
            with urlopen(post, timeout=self.timeout_seconds) as reply:
                return reply.status, reply.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (URLError, TimeoutError) as error:
            return 503, str(error)
