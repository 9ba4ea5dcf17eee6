"""Recall of near vectors in tables much larger than a block, on random vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fxflows.llm import embeddings


def test_isolated_pairs_meet_among_many_blocks(monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng, pairs, dim = np.random.default_rng(5), 1000, 32
    rows = rng.standard_normal((20_000, dim))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    side = rng.standard_normal((pairs, dim))
    side -= (side * rows[:pairs]).sum(axis=1, keepdims=True) * rows[:pairs]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    rows[pairs : 2 * pairs] = 0.901 * rows[:pairs] + np.sqrt(1 - 0.901**2) * side
    near = {(i, j) for at in range(0, len(rows), 2000) for i, j in np.argwhere(rows[at : at + 2000] @ rows.T >= 0.9) + [at, 0] if i < j}
    assert len(near) >= pairs
    table = pa.RecordBatch.from_pydict({"node": pa.array(np.arange(len(rows))), "vec": pa.array(list(rows))})
    met = set()
    for turn in embeddings._signs(embeddings.passes_for(len(rows), 0.9))([table]):
        ordered = pa.Table.from_batches([turn]).sort_by([("sign", "ascending"), ("node", "ascending")])
        for links in embeddings._neighbours(0.9)(ordered.combine_chunks().to_batches()):
            met |= {(min(x), max(x)) for x in zip(links["a"].to_pylist(), links["b"].to_pylist())}
    assert len(near & met) >= 0.98 * len(near)
