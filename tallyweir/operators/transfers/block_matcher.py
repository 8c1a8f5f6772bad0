"""Executor-side step of one-to-one matching: resolve the pairs decidable within one block."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_VOTES_SCHEMA = pa.schema(
    {
        "owner_id": pa.int64(),
        "out_txn_id": pa.string(),
        "in_txn_id": pa.string(),
        "votes": pa.int64(),
    }
)


class _Leg(NamedTuple):
    txn_id: str
    account: str
    cents: int
    day: int
    micros: int


class _CandidateRank(NamedTuple):
    elapsed: int
    gap: int
    out_txn_id: str
    in_txn_id: str


class _LegSearchIndex:
    """Legs of one amount, sorted forwards or backwards in time, with ties broken by lowest id.

    Searches cache skip pointers past matched legs and same-account runs (path compression), so
    that neither is scanned twice.
    """

    def __init__(self, legs: list[_Leg], direction: int, matched: set[_Leg]):
        self._legs = sorted(legs, key=lambda leg: (direction * leg.micros, leg.txn_id))
        self._times = [direction * leg.micros for leg in self._legs]
        self._direction = direction
        self._matched = matched
        self._past_matched: dict[int, int] = {}
        self._past_account: dict[int, int] = {}

    def nearest(self, leg: _Leg) -> _Leg | None:
        """Return the first unmatched leg in another account, searching from `leg`'s timestamp."""
        pos = self._unmatched(bisect_left(self._times, self._direction * leg.micros))
        skipped = []
        while pos < len(self._legs) and self._legs[pos].account == leg.account:
            skipped.append(pos)
            pos = self._unmatched(self._past_account.get(pos, pos + 1))
        self._past_account.update(dict.fromkeys(skipped, pos))
        return self._legs[pos] if pos < len(self._legs) else None

    def _unmatched(self, pos: int) -> int:
        skipped = []
        while pos < len(self._legs) and self._legs[pos] in self._matched:
            skipped.append(pos)
            pos = self._past_matched.get(pos, pos + 1)
        self._past_matched.update(dict.fromkeys(skipped, pos))
        return pos


class _CandidateFinder:
    """Finds each leg's nearest candidates among the legs not yet in `matched`."""

    def __init__(self, legs: list[_Leg], window_days: int, tolerance_cents: int):
        self.matched: set[_Leg] = set()
        self._window = window_days
        self._slack = tolerance_cents
        legs_by_amount = defaultdict(list)
        for leg in legs:
            legs_by_amount[leg.cents].append(leg)
        self._lanes = {
            cents: [
                _LegSearchIndex(amount_legs, direction, self.matched)
                for direction in (1, -1)
            ]
            for cents, amount_legs in legs_by_amount.items()
        }

    def of(self, leg: _Leg) -> Iterator[tuple[_CandidateRank, _Leg]]:
        """Yield the best earlier and later candidate for each opposite amount within tolerance."""
        for cents in range(-leg.cents - self._slack, -leg.cents + self._slack + 1):
            for search_index in (
                self._lanes.get(cents, ()) if cents * leg.cents < 0 else ()
            ):
                candidate = search_index.nearest(leg)
                if candidate and abs(candidate.day - leg.day) <= self._window:
                    out_leg, in_leg = (
                        (leg, candidate) if leg.cents < 0 else (candidate, leg)
                    )
                    elapsed = abs(out_leg.micros - in_leg.micros)
                    gap = abs(out_leg.cents + in_leg.cents)
                    yield _CandidateRank(
                        elapsed, gap, out_leg.txn_id, in_leg.txn_id
                    ), candidate


def match_block(block: pa.Table, window_days: int, tolerance_cents: int) -> pa.Table:
    """Find mutual best matches in a block by following nearest-neighbour chains.

    A mutual pair is final and gets two votes. If a leg's `outside` candidate outranks every
    candidate in the block, that leg and the chain leading to it are deferred to a later pass. The
    leg gives the outside pair one vote if `fits` is true, i.e. the two accounts differ.
    """
    owner_key = {"owner_id": block["owner_id"][0].as_py()}
    legs = [
        _Leg(*row) for row in zip(*(block[name].to_pylist() for name in _Leg._fields))
    ]
    outside_candidates = dict(zip(legs, block["outside"].to_pylist()))
    finder = _CandidateFinder(legs, window_days, tolerance_cents)
    visited: set[_Leg] = set()
    votes = []
    for start_leg in legs:
        chain = [] if start_leg in visited else [start_leg]
        while chain:
            leg = chain[-1]
            visited.add(leg)
            rank, best_candidate = min(finder.of(leg), default=(None, None))
            outside_candidate = outside_candidates[leg]
            if outside_candidate and (
                rank is None or _CandidateRank(**outside_candidate["rank"]) <= rank
            ):
                if outside_candidate["fits"]:
                    votes.append({**owner_key, **outside_candidate["rank"], "votes": 1})
                break
            if len(chain) > 1 and best_candidate == chain[-2]:
                votes.append({**owner_key, **rank._asdict(), "votes": 2})
                finder.matched.update((chain.pop(), chain.pop()))
            elif best_candidate is None or best_candidate in visited:
                break
            else:
                chain.append(best_candidate)
    return pa.Table.from_pylist(votes, _VOTES_SCHEMA)
