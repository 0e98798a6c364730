"""Files that appear in a folder only when the write that made them has succeeded.

Tasks write drafts below a hidden folder.  To publish them, the list of moves is
stored first and then carried out, so a publication that was interrupted can be
finished from its list and is never mixed with that of a second attempt.
"""

from __future__ import annotations

import json
import sys
import uuid

from pyarrow import fs
from pyspark import cloudpickle

# Tasks use this module where the package may not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HIDDEN = "_drafts"


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, a path or a URI, and the path within it."""
    system, path = fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")


class Drafts:
    """Files that one task attempt writes, each with the name it is to get."""

    def __init__(self, folder: str):
        self._system, self._root = located(folder)
        self._own = f"{_HIDDEN}/{uuid.uuid4().hex}"
        self.moves: list[tuple[str, str]] = []

    def create(self, name: str):
        """Open a draft of ``<folder>/<name>`` for writing bytes."""
        draft = f"{self._own}/{len(self.moves)}"
        self._system.create_dir(f"{self._root}/{self._own}", recursive=True)
        self.moves.append((draft, name))
        return self._system.open_output_stream(f"{self._root}/{draft}", compression=None)


def publish(folder: str, moves: list[tuple[str, str]], publication: str) -> None:
    """Give drafts their names, once for each ``publication``.

    If its list is stored already, an earlier attempt got that far: its moves are
    completed, and ``moves`` are left as drafts.
    """
    system, root = located(folder)
    stored = f"{root}/{_HIDDEN}/{publication}.json"
    if system.get_file_info(stored).type == fs.FileType.NotFound:
        system.create_dir(f"{root}/{_HIDDEN}", recursive=True)
        with system.open_output_stream(f"{stored}.new") as out:
            out.write(json.dumps(moves).encode())
        system.move(f"{stored}.new", stored)
    with system.open_input_stream(stored) as listed:
        moves = json.loads(listed.read())
    for parent in sorted({name.rpartition("/")[0] for _, name in moves}):
        system.create_dir(f"{root}/{parent}".rstrip("/"), recursive=True)
    for draft, name in moves:
        if system.get_file_info(f"{root}/{draft}").type != fs.FileType.NotFound:
            system.move(f"{root}/{draft}", f"{root}/{name}")


def discard(folder: str, moves: list[tuple[str, str]]) -> None:
    """Delete the drafts of a write that failed."""
    system, root = located(folder)
    for draft, _ in moves:
        if system.get_file_info(f"{root}/{draft}").type != fs.FileType.NotFound:
            system.delete_file(f"{root}/{draft}")
