from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents, make_edge_case_documents, stored


@pytest.fixture(params=["usual", "odd", "empty"])
def any_documents(request, datasets) -> pa.Table:
    if request.param == "usual":
        return stored(datasets["usual"], "documents")
    return make_edge_case_documents() if request.param == "odd" else make_documents([])
