"""Both vector searches leave out part of the pairs and still find what they should, on made-up clusters."""

import numpy as np
import pytest

from airgrid.llm.exact_search import largest_products
from airgrid.llm.neighbours import nearest


@pytest.mark.parametrize("search,k,recall,most", [(largest_products, 5, 1.0, 0.5), (nearest, 20, 0.9, 0.8)])
def test_searches_skip_pairs(monkeypatch, search, k, recall, most):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((80, 32)), 50, axis=0) + 0.3 * rng.standard_normal((4_000, 32))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    ids, queries = np.arange(4_000), np.arange(0, 4_000, 40)
    scored, einsum = [], np.einsum

    def counted(*args):
        out = einsum(*args)
        scored.append(out.size)
        return out

    monkeypatch.setattr(np, "einsum", counted)
    query, match, score = search(ids[queries], vectors[queries], ids, vectors, k)

    products = vectors[queries] @ vectors.T
    products[np.arange(len(queries)), queries] = -np.inf
    enough = np.sort(products, axis=1)[:, -k]
    assert len(query) == k * len(queries)
    assert (score == products[query // 40, match]).all()
    assert (score >= enough[query // 40]).mean() >= recall
    assert 0 < sum(scored) < most * products.size, sum(scored) / products.size
