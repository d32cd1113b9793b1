import numpy as np
import pytest

from feedmart.llm.batches import stable_argsort


@pytest.mark.parametrize("count", [0, 1, 1_024, 5_000])
@pytest.mark.parametrize("highest", [1, 2**40, 2**64 - 8])
def test_stable_argsort_matches_numpy(count, highest):
    rng = np.random.default_rng(count)
    values = rng.choice(rng.integers(highest, size=50, dtype=np.uint64), count)
    values += rng.integers(8, size=count, dtype=np.uint64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
