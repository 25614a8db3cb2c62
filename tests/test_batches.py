"""Tests for scoring multiple held-out batches together."""

import numpy as np
import pyarrow as pa

from chartcoder.models import batches


def test_score_batches_reduces_time_steps_and_returns_logits_per_batch():
    lengths = np.where(np.arange(500) % 32 == 7, 1000, 100 - np.arange(500) % 11)
    examples = pa.record_batch(
        {
            "example_id": np.arange(500),
            "token_ids": [[1] * length for length in lengths],
        }
    )
    held_out_batches = [examples.slice(start, 32) for start in range(0, 500, 32)]
    time_steps = []

    def compute_logits(chunk):
        time_steps.append(batches.list_lengths(chunk["token_ids"]).max())
        return chunk["example_id"].to_numpy()[:, None]

    batch_logits = batches.score_batches(held_out_batches, compute_logits)
    assert [logits[:, 0].tolist() for logits in batch_logits] == [
        batch["example_id"].to_pylist() for batch in held_out_batches
    ]
    assert sum(time_steps) < 1000 * len(held_out_batches) / 4
