"""Executor-side greedy claim assignment for components already checked to fit in one task."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

RESULT = pa.schema(
    {
        "encounter_id": pa.int64(),
        "claim_id": pa.string(),
        "days_diff": pa.int64(),
        "same_npi": pa.bool_(),
    }
)
ROWS_PER_BATCH = 10_000

Stage = tuple[int, bool]


def settle_groups(
    batches: Iterable[pa.RecordBatch], stages: Sequence[Stage]
) -> Iterator[pa.RecordBatch]:
    """Assign claims to encounters, holding one component in memory at a time.

    Input rows must be sorted by component, encounter id and claim id.
    """
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    assignments = chain.from_iterable(
        _assign_greedily(group, stages) for _, group in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(assignments, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=RESULT)


def _assign_greedily(rows: Iterable[tuple], stages: Sequence[Stage]) -> Iterator[tuple]:
    unmatched_encounters = {}
    claim_queues = defaultdict(deque)
    assigned_claims = set()
    for _, member_id, day, npi, encounter_id, claim_id in rows:
        if claim_id is None:
            unmatched_encounters[encounter_id] = member_id, day, npi
        else:
            claim_queues[member_id, day].append(claim_id)
            if npi is not None:
                claim_queues[member_id, day, npi].append(claim_id)

    for days, same_npi in stages:
        for encounter_id, (member_id, day, npi) in list(unmatched_encounters.items()):
            candidates = []
            for claim_day in (day - days, day + days):
                queue = claim_queues.get(
                    (member_id, claim_day, npi) if same_npi else (member_id, claim_day)
                )
                while queue and queue[0] in assigned_claims:
                    queue.popleft()
                if queue:
                    candidates.append(queue[0])
            if candidates:
                assigned_claims.add(min(candidates))
                del unmatched_encounters[encounter_id]
                yield encounter_id, min(candidates), days, same_npi
