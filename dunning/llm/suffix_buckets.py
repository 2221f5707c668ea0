"""Sort suffixes by bucket-pointer refinement, down to a fixed depth.

A suffix's bucket is the place in the suffix array where all suffixes that agree
with it so far begin.  Eight-byte buckets come first.  Each refinement sorts only
the suffixes that still share a bucket, by the buckets of the suffixes further
on, which doubles the depth: refined buckets sort the next ones (after Schuermann
and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction", 2007).
"""

from __future__ import annotations

import numpy as np


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number; zeros follow the end."""
    runs = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        runs = (runs[:-width] << np.uint64(8 * width)) | runs[width:]
    return runs


def _first_of_run(changes: np.ndarray) -> np.ndarray:
    """For each place, the last place at or before it where a run starts."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """A number for each place of ``data``: equal where the next ``depth`` (8 or more) bytes are, in their order."""
    first = packed(data)
    order = np.argsort(first, kind="stable")
    sorted_runs = first[order]
    bucket = np.empty(len(data), np.int64)
    bucket[order] = _first_of_run(np.concatenate([[True], sorted_runs[1:] != sorted_runs[:-1]]))
    known = 8
    while known < depth:
        step = min(known, depth - known)
        shared = np.flatnonzero(np.bincount(bucket, minlength=len(bucket))[bucket] > 1)
        if not len(shared):
            break
        ahead = np.where(shared + step < len(bucket), bucket[np.minimum(shared + step, len(bucket) - 1)], -1)
        order = np.argsort((bucket[shared] << 32) | (ahead + 1))  # one key of both; places fit in 32 bits
        own, ahead = bucket[shared][order], ahead[order]
        new_own = np.concatenate([[True], own[1:] != own[:-1]])
        start = _first_of_run(new_own | np.concatenate([[True], ahead[1:] != ahead[:-1]]))
        bucket[shared[order]] = own + start - _first_of_run(new_own)
        known += step
    return bucket
