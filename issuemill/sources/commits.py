"""Atomic writes on plain Parquet, using a commit log.

Overwriting a folder in place loses data if the job fails midway. Each write therefore goes to a new subfolder, and
becomes visible only once a versioned state file lists it as live. A hint file points to the latest version, so reads
and writes need a constant number of filesystem calls regardless of history length. Committed data is never modified
or deleted. Only one application may write to a folder at a time.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from typing import NamedTuple

from py4j.protocol import Py4JJavaError

from issuemill.sources.files import Folder, OwnedFolder

# This many appends in a tier are compacted into one in the next tier, so a row is rewritten at most ``LAST_TIER`` times.
APPENDS_PER_FOLD = 32
LAST_TIER = 2

_STATES, _HINT = "_commits", "_newest_commit"
_commit_lock = Lock()


class Commit(NamedTuple):
    """A completed write. ``label`` is the writer's idempotency key, which lets a rerun detect committed work."""

    folder_name: str
    kind: str
    label: str
    tier: int
    subfolders: Sequence[str]


class CommitLogState(NamedTuple):
    """The ``live`` commits, oldest first, and the latest commit's metadata (``notes``). ``version`` counts all commits."""

    version: int
    live: list[Commit]
    last_labels: dict[str, str]
    notes: dict

    def has_seen(self, label: str) -> bool:
        """Return whether ``label`` (WRITER.NUMBER) is its writer's latest commit, the only one that can be retried."""
        return bool(label) and label in self.last_labels.values()

    def foldable_appends(self) -> list[Commit]:
        """Return the append commits of the lowest tier that is due for compaction, if any."""
        appends = [commit for commit in self.live if commit.kind == "append"]
        tiers = (
            [commit for commit in appends if commit.tier == tier]
            for tier in range(LAST_TIER)
        )
        return next((tier for tier in tiers if len(tier) >= APPENDS_PER_FOLD), [])


@dataclass
class PendingCommit:
    """An uncommitted write: its output ``folder`` and the metadata (``notes``) to store with the commit."""

    folder: Folder
    notes: dict = field(default_factory=dict)


def read_latest_state(root: Folder) -> CommitLogState:
    """Read the latest commit log state. The hint may be stale or missing if a writer failed right after committing."""
    try:
        version = int(root.read_text(_HINT)) if root.exists(_HINT) else 0
    except (Py4JJavaError, ValueError):
        version = 0
    while root.exists(_state_file_name(version + 1)):
        version += 1
    if not version:
        return _empty_state(root)
    state = json.loads(root.read_text(_state_file_name(version)))
    return CommitLogState(
        version,
        [Commit(*commit) for commit in state["live"]],
        state["last_labels"],
        state["notes"],
    )


@contextmanager
def committing(
    root: Folder, kind: str, label: str = "", replacing: Sequence[Commit] = ()
) -> Iterator[PendingCommit]:
    """Yield a pending commit with a new output folder. Commit it on success, or discard it if the block raises.

    The folder is named like a partition, so readers see a ``commit`` column that sorts in write order.
    """
    folder = OwnedFolder(
        root, f"commit={read_latest_state(root).version:08d}-{kind}-{label}"
    )
    pending_commit = PendingCommit(folder)
    try:
        yield pending_commit
    except Exception:
        folder.remove()
        raise
    tier = max((commit.tier + 1 for commit in replacing if kind == "append"), default=0)
    with _commit_lock:
        current_state = read_latest_state(root)
        live_commits = [
            commit for commit in current_state.live if commit not in replacing
        ]
        new_state = {
            "live": [
                *live_commits,
                Commit(folder.name, kind, label, tier, folder.matching("*=*")),
            ],
            "last_labels": current_state.last_labels
            | ({label.rpartition(".")[0]: label} if label else {}),
            "notes": pending_commit.notes,
        }
        root.write_text(
            _state_file_name(current_state.version + 1), json.dumps(new_state)
        )
        root.overwrite_text(_HINT, str(current_state.version + 1))


def _empty_state(root: Folder) -> CommitLogState:
    """Return an empty state. Raise on marker files from release 0.1, so a legacy table is not treated as empty."""
    if root.matching(f"{_STATES}/commit=*"):
        raise ValueError(
            f"{root.uri} has the layout of issuemill 0.1. Export it with that release and load it anew."
        )
    return CommitLogState(0, [], {}, {})


def _state_file_name(version: int) -> str:
    return f"{_STATES}/{version:08d}.json"
