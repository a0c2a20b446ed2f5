"""Removal of re-read records from a stream, with state that grows with gaps in the offsets, not with records.

Each topic partition remembers the ranges of offsets it has delivered. A consumer
that reads on without gaps keeps a single range, however many records pass; a copy
is recognised in any later batch, and a partition that lags behind loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE = "starts array<bigint>, ends array<bigint>"


def add_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the offsets that no range ``starts <= offset < ends`` holds, once each, and the ranges with them."""
    values, places = np.unique(offsets, return_index=True)
    before = np.searchsorted(starts, values, side="right") - 1
    new = before < 0
    new[~new] = values[~new] >= ends[before[~new]]
    values, places = values[new], places[new]
    order = np.argsort(np.append(starts, values), kind="stable")
    starts, ends = np.append(starts, values)[order], np.append(ends, values + 1)[order]
    apart = starts[1:] > ends[:-1]
    return np.sort(places), starts[np.append(True, apart)[: len(starts)]], ends[np.append(apart, True)[-len(ends) :]]


def _unseen(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(ranges, np.int64) for ranges in (state.get if state.exists else ([], [])))
    for batch in batches:
        places, starts, ends = add_offsets(batch["offset"].to_numpy(np.int64), starts, ends)
        yield batch.iloc[places]
    state.update((starts.tolist(), ends.tolist()))


def unseen_records(stream: DataFrame) -> DataFrame:
    """The stream's records without copies of those that it delivered before, in this or any earlier batch.

    A record is known by topic, partition and offset. The records of a partition
    are checked in one task, in pieces, so a batch's cap on records per partition bounds its time.
    """
    return stream.groupBy("topic", "partition").applyInPandasWithState(
        _unseen, stream.schema, STATE, "append", GroupStateTimeout.NoTimeout
    )
