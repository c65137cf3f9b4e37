"""Sequential, resumable execution of a load's stages under an exclusive lock."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import quote

from tallylake.errors import DataError, RunInProgressError
from tallylake.load import Load
from tallylake.monitoring.history import MANUAL_RUN_IDS, require_resolved_run_id
from tallylake.runtime import scratch_scope
from tallylake.storage.folder import Folder

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[Load], object]]
STARTED, FINISHED = "started", "finished"
MAX_STAGE_ATTEMPTS = 2
_CLAIMS_DIR = "runs/claims"


@contextmanager
def exclusive_run(folder: Folder, take_over: bool = False) -> Iterator[None]:
    """Lock the lakehouse by creating the next numbered lock file, which only one launch can do.

    A killed process never releases its lock. Set `take_over` only if the holder is known to be dead.
    """
    lock_files = folder.names(_CLAIMS_DIR)
    last_lock_id = max((int(name.partition(".")[0]) for name in lock_files), default=0)
    can_acquire = (
        take_over or not lock_files or f"{last_lock_id:08d}.released" in lock_files
    )
    lock_path = f"{_CLAIMS_DIR}/{last_lock_id + 1:08d}"
    if not (can_acquire and folder.claim(lock_path)):
        raise RunInProgressError(
            f"another run holds {folder.root}; take over only if it has died"
        )
    try:
        yield
    finally:
        folder.claim(f"{lock_path}.released")


class Journal:
    """Durable log of stage start and finish events for a single run."""

    def __init__(self, folder: Folder, run_id: str):
        self._folder = folder
        self._home = f"runs/journal/run={quote(run_id, safe='')}"

    def events(self) -> list[dict]:
        filenames = self._folder.names(self._home)
        return [self._folder.read_json(f"{self._home}/{name}") for name in filenames]

    def record(self, launch: int, stage: str, event: str) -> None:
        sequence_number = len(self._folder.names(self._home)) + 1
        entry = dict(
            launch=launch, stage=stage, event=event, at=datetime.now(UTC).isoformat()
        )
        self._folder.write_json(f"{self._home}/{sequence_number:06d}.json", entry)


def run_stages(load: Load, stages: Stages, take_over: bool = False) -> None:
    """Run the stages in order, skipping any that this run has already completed.

    Stages share state only through stored tables, and each overwrites or upserts its output, so
    an interrupted stage is safe to rerun. A stage's scratch files are deleted when it ends. A
    manual launch always starts a new run and logs the generated run id, so it can be resumed.
    """
    require_resolved_run_id(load.run_id)
    if load.run_id.strip(" ") in MANUAL_RUN_IDS:
        load = replace(load, run_id=f"manual-{uuid.uuid4().hex}")
        log.info("this manual run has the id %s", load.run_id)
    with exclusive_run(load.lake.folder, take_over):
        load.lake.prepare()
        journal = Journal(load.lake.folder, load.run_id)
        events = journal.events()
        launch = max((event["launch"] for event in events), default=0) + 1
        finished_stages = {
            event["stage"] for event in events if event["event"] == FINISHED
        }
        for name, stage in stages.items():
            if name in finished_stages:
                log.info(
                    "%s: stage %s is skipped, as it has finished before",
                    load.run_id,
                    name,
                )
            else:
                _run_stage(load, journal, launch, name, stage)


def _run_stage(
    load: Load, journal: Journal, launch: int, name: str, stage: Callable
) -> None:
    for attempt in range(1, MAX_STAGE_ATTEMPTS + 1):
        journal.record(launch, name, STARTED)
        log.info("%s: stage %s, attempt %d", load.run_id, name, attempt)
        try:
            with scratch_scope(load.spark):
                stage(load)
        except Exception as error:
            if isinstance(error, DataError) or attempt == MAX_STAGE_ATTEMPTS:
                raise
            log.warning(
                "%s: stage %s failed and is tried again",
                load.run_id,
                name,
                exc_info=True,
            )
        else:
            journal.record(launch, name, FINISHED)
            return
