"""Boosting in a single barrier stage. Each task keeps its shard in memory and exchanges only histogram sums.

Spark's ``allGather`` takes a second per call, so it is only used for peer discovery. The histograms, whose size
is independent of the row count, are exchanged through small files in a shared directory.
"""

import json
import sys
import time
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
from pyspark import BarrierTaskContext, cloudpickle

from panelcast.models import histograms
from panelcast.models.histograms import Booster, Histogram

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Timeout for waiting on a peer. When it expires, the task fails and Spark retries the stage.
PATIENCE_SECONDS = 300
POLL_SECONDS = 0.0003


class FileAllReduce:
    """File-based all-reduce that sums one array per member at each step. ``member_id`` identifies this task.

    Each member alternates between two files, which is enough because no member can get two steps ahead of another.
    """

    def __init__(self, shared_dir: str, member_id: str, members: Sequence[str]) -> None:
        self.folder = Path(shared_dir)
        self.own = member_id
        self.step = 0
        self.others = [member for member in members if member != member_id]
        self._part = np.zeros(0)

    def offer(self, partial_sums: np.ndarray) -> None:
        """Start the next step by publishing this task's ``partial_sums``."""
        self.step, self._part = self.step + 1, partial_sums
        if self.others:
            payload = partial_sums.tobytes()
            path = self._path(self.own)
            with path.open("r+b" if path.exists() else "xb") as file:
                file.write(self.step.to_bytes(8) + self._checksum(payload) + payload)

    def total(self) -> np.ndarray:
        """Wait for all members to publish their arrays for this step and return the sum."""
        return sum(map(self._part_of, self.others), self._part)

    def _part_of(self, member: str) -> np.ndarray:
        deadline = time.monotonic() + PATIENCE_SECONDS
        while (payload := self._read(member)) is None:
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"No sums arrived in {self._path(member)}; can every executor reach that folder?"
                )
            time.sleep(POLL_SECONDS)
        return np.frombuffer(payload, self._part.dtype).reshape(self._part.shape)

    def _read(self, member: str) -> bytes | None:
        """Return a member's payload for this step, or None if it is not fully written yet."""
        try:
            with self._path(member).open("rb") as file:
                if file.read(8) != self.step.to_bytes(8):
                    return None
                checksum = file.read(4)
                payload = file.read(self._part.nbytes)
        except FileNotFoundError:
            return None
        return payload if checksum == self._checksum(payload) else None

    def _checksum(self, payload: bytes) -> bytes:
        return zlib.crc32(payload, self.step).to_bytes(4)

    def _path(self, member: str) -> Path:
        return self.folder / f"{member}-{self.step % 2}"


def grow_trees(
    shared_dir: str, boosters: Sequence[Booster], shard: Iterable[tuple]
) -> Iterator[tuple]:
    """Train all trees for the fits in a shard. Only the first task holding a fit yields its index, gains and trees."""
    blocks_by_fit = defaultdict(list)
    for coalesced_block in histograms.coalesce_blocks(shard):
        blocks_by_fit[coalesced_block.fit].append(coalesced_block)
    local_ids = {fit_idx: uuid.uuid4().hex for fit_idx in blocks_by_fit}
    ids_by_task = [
        dict(json.loads(msg))
        for msg in BarrierTaskContext.get().allGather(
            json.dumps(list(local_ids.items()))
        )
    ]
    members = {
        fit_idx: [ids[fit_idx] for ids in ids_by_task if fit_idx in ids]
        for fit_idx in blocks_by_fit
    }
    reducers = {
        fit_idx: FileAllReduce(shared_dir, local_ids[fit_idx], members[fit_idx])
        for fit_idx in blocks_by_fit
    }

    settings = boosters[0].settings
    for _ in range(settings.n_trees):
        for _ in range(settings.max_depth):
            for fit_idx, blocks in blocks_by_fit.items():
                histogram = Histogram(
                    boosters[fit_idx].level,
                    settings,
                    sum(len(block.key) for block in blocks),
                )
                for block in blocks:
                    histogram.add(block)
                reducers[fit_idx].offer(histogram.sums())
            for fit_idx in blocks_by_fit:
                boosters[fit_idx].split(reducers[fit_idx].total())
        for fit_idx, blocks in blocks_by_fit.items():
            blocks[:] = (block.after(boosters[fit_idx].trees[-1:]) for block in blocks)
    for fit_idx in blocks_by_fit:
        if local_ids[fit_idx] == members[fit_idx][0]:
            yield fit_idx, boosters[fit_idx].gains, list(
                map(tuple, boosters[fit_idx].trees)
            )
