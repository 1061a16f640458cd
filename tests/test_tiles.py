"""The vectorised small-group kernel gives exactly what the per-group matrix kernel gives."""

from __future__ import annotations

import numpy as np
import pytest

from lofkit.operators.tiles import shared_buckets, _pairs_topk, pairwise_distances, select_topk


def _one_by_one(groups, ids, feats, ks, keys, k, ties):
    rows = []
    for idx in groups:
        sid = ids[idx]
        x = np.stack([np.asarray(f, dtype=np.float64) for f in feats[idx]])
        valid = sid[:, None] != sid[None, :]
        if keys is not None and keys[idx[0]] is not None:
            kx = np.stack([np.asarray(v) for v in keys[idx]]).astype(np.int64)
            valid &= shared_buckets(kx, kx)
        kk = int(ks[idx[0]]) if ks is not None else k
        a, b, d = select_topk(pairwise_distances(x, x), sid, sid, kk, ties, valid)
        rows += list(zip(a.tolist(), b.tolist(), d.tolist()))
    return sorted(rows)


def _vectorised(groups, ids, feats, ks, keys, k, ties):
    rows = []
    for _, a, b, d in _pairs_topk(groups, ids, feats, ks, keys, k, ties):
        rows += list(zip(a.tolist(), b.tolist(), d.tolist()))
    return sorted(rows)


@pytest.mark.parametrize("ties", ["row", "rank"])
@pytest.mark.parametrize("with_keys", [False, True])
def test_small_groups_match_matrix_kernel(ties, with_keys):
    rng = np.random.default_rng(7)
    sizes = [1, 2, 3, 5, 8, 13, 40, 2, 1, 30]
    dims = [2, 2, 3, 3, 2, 4, 2, 1, 2, 3]
    groups, feats, ids, ks, keys = [], [], [], [], []
    pos = 0
    for g, (n, dim) in enumerate(zip(sizes, dims)):
        groups.append(np.arange(pos, pos + n))
        pos += n
        perm = rng.permutation(n)
        # integer grid coordinates, so many distances tie exactly
        for i in range(n):
            feats.append(rng.integers(0, 3, dim).astype(float))
            ids.append(1000 * g + int(perm[i]) if g % 2 else 1000 * g + i)
            ks.append(1 + g % 4)
            if with_keys and g % 3:
                keys.append(rng.integers(0, 2, 6))
            else:
                keys.append(None)
    feats_arr = np.empty(len(feats), dtype=object)
    feats_arr[:] = feats
    keys_arr = np.empty(len(keys), dtype=object)
    keys_arr[:] = keys
    ids_arr = np.array(ids, dtype=np.int64)
    ks_arr = np.array(ks)
    for per_group_k in (None, ks_arr):
        want = _one_by_one(groups, ids_arr, feats_arr, per_group_k, keys_arr, 3, ties)
        got = _vectorised(groups, ids_arr, feats_arr, per_group_k, keys_arr, 3, ties)
        assert got == want


def test_shared_buckets_equal_pairwise_key_comparison():
    rng = np.random.default_rng(11)
    for values in (2, 3, 50):
        k1 = rng.integers(0, values, (60, 8))
        k2 = rng.integers(0, values, (45, 8))
        want = np.zeros((60, 45), dtype=bool)
        for i in range(60):
            for j in range(45):
                want[i, j] = any(k1[i, t] == k2[j, t] and k1[i, 4 + t] == k2[j, 4 + t]
                                 for t in range(4))
        assert np.array_equal(shared_buckets(k1, k2), want)
